"""The merge operator against a small model of SQL MERGE, on generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adega.operators.merge import merge_upsert

keys = st.one_of(st.none(), st.integers(0, 6))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


def _unique_keys(rows):
    seen, out = set(), []
    for k, v in rows:
        if k is None or k not in seen:
            out.append((k, v))
            if k is not None:
                seen.add(k)
    return out


def _model(target, source, null_safe, always):
    def match(a, b):
        return a == b if null_safe else (a is not None and b is not None and a == b)

    out, used = [], set()
    for tk, tv in target:
        hit = [i for i, (sk, _) in enumerate(source) if match(tk, sk)]
        if hit:
            i = hit[0]
            used.add(i)
            sv = source[i][1]
            if null_safe:
                changed = tv != sv
            else:
                changed = tv is not None and sv is not None and tv != sv
            out.append((tk, sv if (always or changed) else tv))
        else:
            out.append((tk, tv))
    out += [row for i, row in enumerate(source) if i not in used]
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(st.tuples(keys, values), max_size=6).map(_unique_keys),
    source=st.lists(st.tuples(keys, values), max_size=6).map(_unique_keys),
    null_safe=st.booleans(),
    always=st.booleans(),
)
def test_merge_matches_model(spark, target, source, null_safe, always):
    if null_safe:
        # With NULL-safe keys a second NULL key would be a duplicate match.
        target = [r for i, r in enumerate(target) if r[0] is not None or all(x[0] is not None for x in target[:i])]
        source = [r for i, r in enumerate(source) if r[0] is not None or all(x[0] is not None for x in source[:i])]
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    got = merge_upsert(t, s, ["k"], null_safe=null_safe, when_matched="always" if always else "changed")
    assert sorted(map(tuple, got.collect()), key=repr) == _model(target, source, null_safe, always)
    if null_safe:
        again = merge_upsert(got, s, ["k"], null_safe=True, when_matched="always" if always else "changed")
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)
