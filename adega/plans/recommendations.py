"""Wines to offer each buyer next, from what buyers of the same wines also bought.

Two labels are close if many buyers have both, compared with how many have each. Buyers
with the same labels get the same offers, so labels are compared and offers scored once
for each set of labels that occurs, not for each buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.operators.joins import bounded_broadcast
from adega.operators.latest import current_completed_sales
from adega.session import pin
from adega.sources import tables

OFFERS = 3


def label_sets(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each buyer's catalog labels, once each and in order: ``customer_id``, ``labels``."""
    known = bounded_broadcast(catalog.select(F.trim("label").alias("_name"), "label").dropDuplicates(["_name"]))
    bought = current_completed_sales(sales, ["sale_id", "customer_id", "label"]).withColumn("_name", F.trim("label"))
    # The distinct pairs come first, so that a buyer with very many sales is a few rows from here on.
    pairs = bought.select("customer_id", "_name").distinct().join(known, "_name")
    return pairs.groupBy("customer_id").agg(F.array_sort(F.collect_set("label")).alias("labels"))


def label_closeness(sets: DataFrame) -> DataFrame:
    """``label``, ``other`` and ``closeness`` for labels that a buyer has both of, from ``labels`` and its number of ``buyers``."""
    pairs = sets.select("buyers", "labels", F.explode("labels").alias("label")).select(
        "buyers", "label", F.explode("labels").alias("other")
    )
    # As many rows as pairs of labels.
    both = pin(pairs.groupBy("label", "other").agg(F.sum("buyers").alias("n")))
    each = both.where(F.col("label") == F.col("other"))
    counts = lambda name: each.select(F.col("label").alias(name), F.col("n").alias(f"_n_{name}"))
    found = both.where(F.col("label") != F.col("other")).join(counts("label"), "label").join(counts("other"), "other")
    return found.select("label", "other", (F.col("n") / F.sqrt(F.col("_n_label") * F.col("_n_other"))).alias("closeness"))


def recommend_labels(sales: DataFrame, catalog: DataFrame, offers: int = OFFERS) -> DataFrame:
    """Up to ``offers`` catalog labels for each buyer, by ``rank``, that the buyer doesn't have.

    A label's ``score`` is its mean closeness to all labels of the buyer, rounded to 6 places. Labels with
    score 0 aren't offered; equal scores follow the label's text.
    """
    owned = pin(label_sets(sales, catalog))
    sets = owned.groupBy("labels").agg(F.count(F.lit(1)).alias("buyers"))
    close = bounded_broadcast(label_closeness(sets).withColumn("closeness", F.col("closeness").cast("decimal(20,18)")))
    have = sets.select("labels", F.explode("labels").alias("label"))
    candidates = have.join(close, "label").where(~F.array_contains("labels", F.col("other")))
    total = F.sum("closeness").cast("double")
    scores = candidates.groupBy("labels", "other").agg(F.round(total / F.size("labels"), 6).alias("score")).where("score > 0")
    place = F.row_number().over(Window.partitionBy("labels").orderBy(F.desc("score"), "other"))
    best = scores.withColumn("rank", place).where(F.col("rank") <= offers)
    return owned.join(best, "labels").select("customer_id", "rank", F.col("other").alias("label"), "score")


def run_recommend_labels(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_labels(tables.wine_sales(spark, folder), tables.wine_catalog(spark, folder))


RECOMMEND_LABELS_SQL = """
WITH current AS (
  SELECT * FROM wine_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) = 1),
owned AS (
  SELECT DISTINCT s.customer_id, c.label FROM current s JOIN wine_catalog c ON trim(s.label) = trim(c.label)
  WHERE s.status = 'concluída'),
each AS (SELECT label, count(*) AS n FROM owned GROUP BY 1),
close AS (
  SELECT a.label, b.label AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS closeness
  FROM owned a JOIN owned b ON a.customer_id = b.customer_id AND a.label <> b.label
  JOIN each x ON x.label = a.label JOIN each y ON y.label = b.label GROUP BY 1, 2),
sizes AS (SELECT customer_id, count(*) AS n FROM owned GROUP BY 1),
scores AS (
  SELECT o.customer_id, c.other AS label, round(sum(c.closeness) / any_value(s.n), 6) AS score
  FROM owned o JOIN close c ON c.label = o.label JOIN sizes s ON s.customer_id = o.customer_id
  WHERE NOT EXISTS (SELECT 1 FROM owned h WHERE h.customer_id = o.customer_id AND h.label = c.other)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, label) AS place FROM scores WHERE score > 0)
SELECT customer_id, place::INT AS rank, label, score FROM ranked WHERE place <= 3
"""
