"""Token ids of whole documents as a stored table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.llm import tables
from adega.llm.encoding import word_encoder

ID_BYTES = 4
# About so much text is encoded at a time.
SLICE_BYTES = 8 << 20


def narrowed(tokens: bytes, id_type: str) -> bytes:
    """Unsigned 32-bit ids as another little-endian type; an error if one doesn't fit."""
    ids = np.frombuffer(tokens, dtype="<u4")
    if ids.max(initial=0) > np.iinfo(id_type).max:
        raise ValueError(f"token id {ids.max()} doesn't fit {id_type}")
    return ids.astype(id_type).tobytes()


def token_table(
    docs: DataFrame, tokenizer: str, end_id: int, id_column: str, text_column: str, id_type: str = "<u4"
) -> DataFrame:
    """Encode every text once and store the ids: ``id``, ``part``, ``row``, ``before``, ``tokens``.

    ``tokens`` holds little-endian unsigned integers of ``id_type``, ``end_id`` last; a
    null text counts as empty. ``part`` and ``row`` number the rows without gaps in each part, so
    repeated and null ids stay apart. ``before`` is the number of tokens of the part's earlier rows.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row, before = word_encoder(tokenizer), 0, 0
        part = TaskContext.get().partitionId()
        for whole in batches:
            step = max(1, min(2048, whole.num_rows * SLICE_BYTES // max(1, whole.nbytes)))
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                tokens = [ids + end for ids in encoder.encode_all(batch.column(1))]
                size = batch.num_rows
                ends = before + np.cumsum([len(t) // ID_BYTES for t in tokens])
                if id_type != "<u4":
                    tokens = [narrowed(t, id_type) for t in tokens]
                starts = np.concatenate([[before], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array([part] * size), pa.array(range(row, row + size)), pa.array(starts),
                        pa.array(tokens, pa.binary()),
                    ],
                    ["id", "part", "row", "before", "tokens"],
                )
                row, before = row + size, int(ends[-1])

    schema = docs.select(F.col(id_column).alias("id")).schema
    schema = schema.add("part", "long").add("row", "long").add("before", "long").add("tokens", "binary")
    return tables.stored(docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(encoded, schema), "tokens")
