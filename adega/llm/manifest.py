"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are leaves of one tree per group (such as a language), and the groups' roots
are the leaves of a tree on top. Who holds the root can check a single row with
the few sibling digests on its way up, without the rest of the data.

The witness of a leaf, its list of siblings, grows while digests are appended:
subtrees stay open until their sibling is complete, and then all leaves of both
get the other's root. Rows are dealt out in aligned blocks of 4,096 places.
Each block is appended in one task; the blocks' roots are appended in the same way, level by
level, so no task sees a whole tree.

A step of a witness holds the digest ``left`` of the node, the one ``right`` of
it, or neither where the last node of a level has no partner.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.llm import tables
from adega.operators.joins import bounded_broadcast
from adega.operators.ordering import global_rank

HEIGHT = 12
PATH = "array<struct<left: string, right: string>>"
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Upper witnesses are sent to every task up to this many, about 1 KB each.
BROADCAST_ROWS = 10_000


def digest_of(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class OpenTree:
    """A tree that digests are appended to, with the witness of every leaf so far.

    ``nodes`` holds the complete subtrees that still lack a sibling, as (height, root, first leaf).
    """

    def __init__(self) -> None:
        self.nodes: list[tuple[int, str, int]] = []
        self.paths: list[list[tuple[str | None, str | None]]] = []

    def append(self, digest: str) -> None:
        self.nodes.append((0, digest, len(self.paths)))
        self.paths.append([])
        self._join()

    def close(self, height: int | None = None) -> str:
        """Complete the tree without further leaves; ``height`` says how high it must reach at least."""
        while len(self.nodes) > 1 or (height is not None and self.nodes[0][0] < height):
            level, root, first = self.nodes.pop()
            self._extend(first, len(self.paths), (None, None))
            self.nodes.append((level + 1, digest_of(root), first))
            self._join()
        return self.nodes[0][1]

    def _join(self) -> None:
        """Let neighbours of one height complete each other."""
        while len(self.nodes) > 1 and self.nodes[-1][0] == self.nodes[-2][0]:
            _, right, middle = self.nodes.pop()
            level, left, first = self.nodes.pop()
            self._extend(first, middle, (None, right))
            self._extend(middle, len(self.paths), (left, None))
            self.nodes.append((level + 1, digest_of(left, right), first))

    def _extend(self, start: int, end: int, step: tuple[str | None, str | None]) -> None:
        for path in self.paths[start:end]:
            path.append(step)


def _close_block(block: pa.Table, height: int) -> pa.Table:
    """Append the digests of one block in the order of their places; add each one's witness."""
    block = block.drop_columns("block").sort_by("place")
    tree = OpenTree()
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    tree.close(height if block["places"][0].as_py() > 1 << height else None)
    ends = [0]
    for path in tree.paths:
        ends.append(ends[-1] + len(path))
    sides = [pa.array([step[side] for path in tree.paths for step in path], pa.string()) for side in (0, 1)]
    paths = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
    return block.append_column("path", paths)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    step = lambda below, x: F.sha2(F.concat(F.coalesce(x["left"], F.lit("")), below, F.coalesce(x["right"], F.lit(""))), 256)
    return F.aggregate(path, digest, step)


def _append_all(nodes: DataFrame) -> DataFrame:
    """Add ``path``, up to the root of its tree, to rows of ``tree``, ``place``, ``places`` (in the tree) and ``digest``."""
    blocks = nodes.withColumn("block", F.shiftright("place", HEIGHT)).groupBy("tree", "block")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    height = HEIGHT
    closed = blocks.applyInArrow(lambda block: _close_block(block, height), f"{kept}, path {PATH}")
    closed = tables.stored(closed, "manifest")
    if (closed.agg(F.max("places")).first()[0] or 0) <= 1 << HEIGHT:
        return closed
    firsts = closed.where((F.col("place") % (1 << HEIGHT) == 0) & (F.col("places") > 1 << HEIGHT))
    roots = firsts.select(
        "tree",
        F.shiftright("place", HEIGHT).alias("place"),
        F.ceil(F.col("places") / (1 << HEIGHT)).cast("long").alias("places"),
        fold(F.col("digest"), F.col("path")).alias("digest"),
    )
    upper = _append_all(roots).select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("path").alias("_upper"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.shiftright("place", HEIGHT) == F.col("_block"))
    joined = closed.join(bounded_broadcast(upper, BROADCAST_ROWS), same, "left")
    path = F.concat("path", F.coalesce("_upper", F.array().cast(PATH)))
    return joined.withColumn("path", path).drop("_tree", "_block", "_upper")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each tree from 0 in the given order, and add how many it has."""
    ranked = global_rank(rows, ["tree", *order], "place")
    sizes = ranked.groupBy(F.col("tree").alias("_tree")).agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("places"))
    found = ranked.join(bounded_broadcast(sizes), F.col("tree").eqNullSafe(F.col("_tree")))
    return found.withColumn("place", F.col("place") - F.col("_first")).drop("_tree", "_first")


def witnessed(leaves: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` (the witness up to the root) to rows that carry a digest.

    Rows with equal ``tree`` form one tree, in ascending ``order``; a null is a value
    of its own and comes first. Rows equal in both follow their digests, so repeated
    rows get a witness each and the root doesn't depend on how rows were stored.
    The trees' roots are joined in ascending order of ``tree``. No rows, no root.
    Columns of these three names are replaced.
    """
    rows = leaves.drop("subroot", "root", "path")
    packed = rows.select(
        F.struct("*").alias("row"), F.col(tree).alias("tree"), F.col(order).alias("at"), F.col(digest).alias("digest")
    )
    below = _append_all(_placed(packed, ["at", "digest"]).drop("at"))
    subroots = below.where("place = 0").select(
        F.lit(0).alias("tree"), F.struct("tree").alias("group"), fold(F.col("digest"), F.col("path")).alias("digest")
    )
    above = _append_all(_placed(subroots, ["group"]))
    tops = above.select(
        "group",
        F.col("digest").alias("subroot"),
        fold(F.col("digest"), F.col("path")).alias("root"),
        F.col("path").alias("_above"),
    )
    joined = below.join(bounded_broadcast(tops, BROADCAST_ROWS), F.col("tree").eqNullSafe(F.col("group.tree")))
    return joined.select("row.*", "subroot", "root", F.concat("path", "_above").alias("path"))


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and the value, or ``-`` for a null."""
    field = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[field(v.cast("string")) for v in values]), 256)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Digest, roots and proof of every document, and whether a tampered copy is found out.

    The copy adds 1 to ``n_chars`` of the documents whose id has a checksum divisible by 7.
    ``folded_root`` is the root that follows from the copy and the document's witness.
    """
    docs = tables.documents(spark, folder)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS]
    leaves = docs.select(
        "doc_id",
        "lang",
        row_digest(*map(F.col, LEAF_COLUMNS)).alias("leaf"),
        F.when(chosen & F.col("n_chars").isNotNull(), row_digest(*changed)).alias("tampered"),
    )
    sibling = lambda x: F.concat(F.coalesce(x["left"], F.lit("")), F.coalesce(x["right"], F.lit("")))
    found = witnessed(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("path")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(F.transform("path", sibling), ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
