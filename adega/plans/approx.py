"""Approximate reports and sampling, cheap enough to run on every refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions.money import parse_amount
from adega.operators.latest import current_completed_sales
from adega.operators.sketches import frequent_values
from adega.session import pin
from adega.sources import tables
from adega.sources.tables import SALE_COLUMNS


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per sale month (groups exact)."""
    return sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_price_quantiles_by_category(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile unit price per category.

    Runs over current completed sales with a parsable price; ``accuracy``
    bounds the rank error at 1 / accuracy and every value returned is one of
    the category's prices.
    """
    cur = current_completed_sales(sales, ["sale_id", "category", "price"]).select(
        "category", parse_amount("price").alias("amount")
    ).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return cur.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "category",
        "rows",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_customers(sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customer ids with the most sale rows, from a one-pass sketch.

    If fewer ids stand out from the sketch's error, other ids fill the ranks;
    any of them is as good as another within that error, and their rows are counted exactly.
    """
    found = frequent_values(sales, "customer_id", top)
    ids = sales.select("customer_id").where(F.col("customer_id").isNotNull())
    if len(found) < top:
        known = F.col("customer_id").isin(*found) if found else F.lit(False)
        others = [r.customer_id for r in ids.where(~known).distinct().limit(top - len(found)).collect()]
        counted = ids.where(F.col("customer_id").isin(*others)).groupBy("customer_id").count().collect() if others else []
        found |= {r["customer_id"]: r["count"] for r in counted}
    ranked = sorted(found.items(), key=lambda item: (-item[1], item[0]))
    rows = [(rank, customer, float(count)) for rank, (customer, count) in enumerate(ranked, 1)]
    return sales.sparkSession.createDataFrame(rows, "rank int, customer_id string, estimated_rows double")


def _uniform(*cols: Column) -> Column:
    """Deterministic uniform [0, 1) draw from the hash of the given columns."""
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


# Copies of one row are expanded in blocks of at most this many.
COPY_BLOCK = 10_000


def sample_sales_by_source(
    sales: DataFrame, fraction: float = 0.01, seed: int = 7, block: int = COPY_BLOCK
) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes the seed, the row's values and, for exact copies, the copy
    number, so the sample does not depend on partitioning and each copy of a
    repeated row is its own draw. Every source table is sampled at the same
    rate, so each is represented in proportion.

    Copies are counted by an aggregation (combined map-side). A row with more
    than ``block`` copies is expanded block by block, and its blocks are
    spread over tasks, so even a group holding a large share of all rows is
    never expanded in one task or one array.
    """
    # Pinned: both branches below read the counts once instead of regrouping the sales.
    counted = pin(sales.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    small = counted.where(F.col("_copies") <= block).select(
        *SALE_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    )
    blocks = counted.where(F.col("_copies") > block).select(
        *SALE_COLUMNS,
        "_copies",
        F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / block).cast("long"))).alias("_block"),
    )
    spread = blocks.repartition(F.xxhash64(*[F.col(c) for c in SALE_COLUMNS], F.col("_block")))
    large = spread.select(
        *SALE_COLUMNS,
        F.explode(
            F.sequence(
                F.col("_block") * block + 1,
                F.least((F.col("_block") + 1) * block, F.col("_copies")),
            )
        ).alias("_copy"),
    )
    copies = small.unionByName(large)
    draw = _uniform(F.lit(seed), *[F.col(c) for c in SALE_COLUMNS], F.col("_copy"))
    return copies.where(draw < F.lit(fraction)).select(*SALE_COLUMNS)


def run_approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_by_month(tables.wine_sales(spark, folder))


def run_approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_category(tables.wine_sales(spark, folder))


def run_approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_customers(tables.wine_sales(spark, folder))


def run_sample_sales_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return sample_sales_by_source(tables.wine_sales(spark, folder))
