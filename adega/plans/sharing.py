"""A copy of the sales for analysts, without names, e-mails or traceable ids.

Ids are replaced by keyed hashes: whoever lacks the secret can't compute a key from an id,
not even by trying all ids. Places stay only where enough buyers share them. The secret
is a column of a one-row table, so it appears in no plan, log or result.
"""

from __future__ import annotations

import os
import secrets
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.operators.joins import bounded_broadcast
from adega.session import work_path
from adega.sources import tables
from adega.sources.storage import write_parquet

SMALLEST_GROUP = 5
SECRET_VARIABLE = "ADEGA_SHARING_SECRET"
SHARED = ["sale_date", "city", "state", "category", "label", "price", "quantity", "status"]
_BLOCK = 64


def _pads(secret: bytes) -> tuple[bytearray, bytearray]:
    """The inner and outer key block of HMAC with SHA-256."""
    block = (sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in block), bytearray(b ^ 0x5C for b in block)


def keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of a text, in hexadecimal, from the two key blocks."""
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def share_sales(sales: DataFrame, secret: bytes, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Every sale row with keys in place of its ids, and only what may be published.

    A state stays if at least ``smallest_group`` buyers have exactly that state, a city if as many have
    that city and state together; a null state counts as a state there. Else they become null. Equal
    ids have equal keys, also in later runs with the same secret.
    """
    if not secret:
        raise ValueError("the secret is empty")
    spark = sales.sparkSession
    inner, outer = _pads(secret)
    key = F.broadcast(spark.createDataFrame([(inner, outer)], "_inner binary, _outer binary"))
    # Each buyer counts once per place; the counts are as many as there are places.
    buyers = sales.select("customer_id", "state", "city").distinct()
    enough = F.count_distinct("customer_id") >= smallest_group
    states = buyers.where("state IS NOT NULL").groupBy(F.col("state").alias("_state")).agg(enough.alias("_state_stays"))
    cities = buyers.where("city IS NOT NULL").groupBy(F.struct("city", "state").alias("_place")).agg(enough.alias("_city_stays"))
    place = F.struct(F.col("city").alias("city"), F.col("state").alias("state"))
    placed = (
        sales.join(bounded_broadcast(states), F.col("state") == F.col("_state"), "left")
        .join(bounded_broadcast(cities), place == F.col("_place"), "left")
        .join(key)
    )
    shown = {"state": F.when(F.col("_state_stays"), F.col("state")), "city": F.when(F.col("_city_stays"), F.col("city"))}
    hashed = lambda kind, c: keyed_hash(F.concat(F.lit(f"{kind}:"), F.col(c)), F.col("_inner"), F.col("_outer")).alias(f"{kind}_key")
    return placed.select(
        hashed("sale", "sale_id"), hashed("customer", "customer_id"), *[shown.get(c, F.col(c)).alias(c) for c in SHARED]
    )


def run_share_deidentified_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the shareable sales and returns them.

    The secret comes from the environment variable ``ADEGA_SHARING_SECRET``. Without it, each run makes up its
    own and forgets it, so the keys of two runs can't be linked.
    """
    secret = os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    return write_parquet(share_sales(tables.wine_sales(spark, folder), secret), work_path(spark, "shared_sales"))
