"""Seeded, distributed generator of synthetic wine sales.

Rows come from ``spark.range(n)``; every random draw is a hash of (seed, row
id, field), so the same parameters give the same rows however the range is
partitioned (``rand(seed)`` would depend on the partition layout). The
distributions follow the original generator: sale dates uniform over the
1,095 days up to ``as_of``, category uniform over the catalog's categories
and then label uniform within the category (so labels of small categories
are more likely), price uniform within the label's list band, 1 to 12
bottles, and the three statuses equally likely. Names, e-mails and cities are
invented from small word lists; ids are UUID-shaped text from an MD5 hash.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.functions.sales import KNOWN_STATUSES
from adega.operators.joins import bounded_broadcast
from adega.sources.csv import read_csv, write_csv
from adega.sources.tables import BUSINESS_COLUMNS

DAYS_BACK = 1095
# Generated rows per task when the caller does not choose a partition count.
ROWS_PER_PARTITION = 1_000_000

# Common Brazilian given names and surnames used for invented buyers.
FIRST_NAMES = [
    "Ana", "Beatriz", "Bruno", "Camila", "Carlos", "Daniel", "Eduarda", "Felipe", "Fernanda", "Gabriel",
    "Helena", "Igor", "Isabela", "João", "Juliana", "Larissa", "Lucas", "Luana", "Marcos", "Mariana",
    "Mateus", "Natália", "Otávio", "Paula", "Rafael", "Renata", "Sofia", "Thiago", "Vinícius", "Yasmin",
]
SURNAMES = [
    "Almeida", "Araújo", "Barbosa", "Cardoso", "Carvalho", "Castro", "Costa", "Dias", "Ferreira", "Gomes",
    "Lima", "Martins", "Melo", "Moreira", "Nascimento", "Oliveira", "Pereira", "Ribeiro", "Rocha", "Santos",
    "Silva", "Souza", "Teixeira", "Vieira",
]
# Pieces of invented city names: a prefix, a root and an optional suffix.
CITY_PREFIXES = ["São", "Santa", "Nova", "Porto", "Vila", "Campo", "Monte", "Barra", "Lagoa", "Ribeirão"]
CITY_ROOTS = ["Aurora", "Pitanga", "Jacarandá", "Cascata", "Sabiá", "Araçá", "Ipê", "Juriti", "Palmeira", "Serra"]
CITY_SUFFIXES = ["", " do Norte", " do Sul", " das Flores", " da Serra", " Alegre"]
# E-mail domains reserved for examples and tests.
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.test"]
# The 27 Brazilian federative units.
STATES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
]


def _uniform(seed: int, field: str) -> Column:
    """Uniform draw in [0, 1) from the hash of (seed, row id, field)."""
    bits = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def _pick(values: list[str], seed: int, field: str) -> Column:
    idx = F.floor(_uniform(seed, field) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _uuid_text(seed: int, kind: str) -> Column:
    h = F.md5(F.concat_ws("/", F.lit(kind), F.lit(str(seed)), F.col("id").cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def _plain(text: Column) -> Column:
    return F.translate(F.lower(text), "áàâãéêíóôõúüç", "aaaaeeiooouuc")


def _with_ids(
    spark: SparkSession, catalog: DataFrame, n: int, seed: int, as_of: dt.date, partitions: int | None
) -> DataFrame:
    labels = catalog.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("label", "variety", "origin_country", "abv", "price_min", "price_max"))).alias(
            "_labels"
        )
    )
    # One row per category: ordering them in a single task is bounded by the catalog.
    labels = labels.withColumn("_cat", (F.row_number().over(Window.orderBy("category")) - 1).cast("int"))
    n_categories = labels.count()
    if not partitions:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    rows = spark.range(0, n, numPartitions=partitions)
    drawn = rows.withColumn("_cat", F.floor(_uniform(seed, "category") * n_categories).cast("int"))
    joined = drawn.join(bounded_broadcast(labels, 1000), "_cat")
    wine = F.element_at(
        F.col("_labels"), (F.floor(_uniform(seed, "label") * F.size("_labels")) + 1).cast("int")
    )
    first, last = _pick(FIRST_NAMES, seed, "first"), _pick(SURNAMES, seed, "last")
    price = (wine["price_min"] + _uniform(seed, "price") * (wine["price_max"] - wine["price_min"]))
    return joined.select(
        F.col("id"),
        _uuid_text(seed, "sale").alias("sale_id"),
        F.date_sub(F.lit(as_of), F.floor(_uniform(seed, "date") * (DAYS_BACK + 1)).cast("int")).alias("sale_date"),
        _uuid_text(seed, "customer").alias("customer_id"),
        F.concat_ws(" ", first, last).alias("customer_name"),
        F.concat(
            _plain(first), F.lit("."), _plain(last), (F.col("id") % 10_000).cast("string"), F.lit("@"),
            _pick(EMAIL_DOMAINS, seed, "domain"),
        ).alias("customer_email"),
        F.concat(_pick(CITY_PREFIXES, seed, "city1"), F.lit(" "), _pick(CITY_ROOTS, seed, "city2"),
                 _pick(CITY_SUFFIXES, seed, "city3")).alias("city"),
        _pick(STATES, seed, "state").alias("state"),
        F.col("category"),
        wine["label"].alias("label"),
        wine["variety"].alias("variety"),
        wine["origin_country"].alias("origin_country"),
        wine["abv"].alias("abv"),
        F.round(price, 2).cast("decimal(18,2)").cast("string").alias("price"),
        (F.floor(_uniform(seed, "quantity") * 12) + 1).cast("int").alias("quantity"),
        _pick(list(KNOWN_STATUSES), seed, "status").alias("status"),
    )


def generate_sales(
    spark: SparkSession,
    catalog: DataFrame,
    n: int,
    seed: int = 0,
    as_of: dt.date | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Exactly ``n`` synthetic sales with the sale record's business columns."""
    as_of = as_of or dt.date.today()
    return _with_ids(spark, catalog, n, seed, as_of, partitions).select(*BUSINESS_COLUMNS)


def generate_batches(
    spark: SparkSession,
    catalog: DataFrame,
    path: str,
    batches: int = 10,
    rows_per_batch: int = 20_000,
    seed: int = 0,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Write ``batches`` CSV batches of generated sales in one partitioned write.

    Batch ``b`` holds generated rows ``(b-1)*rows_per_batch .. b*rows_per_batch-1``
    in folder ``batch=b``; sale ids are unique across batches. Returns the
    row count of each batch as read back from the written files.
    """
    as_of = as_of or dt.date.today()
    rows = _with_ids(spark, catalog, batches * rows_per_batch, seed, as_of, None)
    batched = rows.withColumn("batch", (F.floor(F.col("id") / rows_per_batch) + 1).cast("int")).drop("id")
    write_csv(batched, path, partition_by=["batch"])
    written = read_csv(spark, path)
    return written.groupBy(F.col("batch").cast("int").alias("batch")).agg(F.count(F.lit(1)).alias("rows"))
