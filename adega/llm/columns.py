"""Column expressions over arrays that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab to carriage return.
WORD_GAP = r"[ \t-\r]+"

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _totals(sizes: Column) -> Column:
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(sizes, start, lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))


def running_totals(sizes: Column) -> Column:
    """Sum of the elements up to and including each one.

    Works in blocks, so that the copies of growing arrays stay short even for
    hundreds of thousands of elements.
    """

    def joined(blocks: Column) -> Column:
        before = _totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
        shift = lambda offsets: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(F.slice(b, 2, _BLOCK), lambda x: x + offsets[i]))
        )
        return let(before, shift)

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda start: _totals(F.slice(sizes, start, _BLOCK)))
    return F.when(F.size(sizes) == 0, F.array().cast("array<long>")).otherwise(let(blocks, joined))
