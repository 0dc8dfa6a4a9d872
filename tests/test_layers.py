"""The layer chain from landing to gold on the odd-rows tables."""

from __future__ import annotations

import collections
import time

import pytest
from pyspark.sql import functions as F

from adega.functions.names import NameCollisionError
from adega.plans import layers
from adega.sources import catalog, csv, tables
from adega.sources.tables import SALE_COLUMNS
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def chain(spark, scratch, odd):
    """A lakehouse taken through landing, bronze, silver and combine."""
    lake = catalog.isolated_lakehouse(f"{scratch}/chain")
    catalog.create_layers(spark, lake)
    sales = tables.wine_sales(spark, odd)
    landed = layers.land_tables(spark, layers.source_tables(sales), lake.landing_path)
    bronze = layers.load_bronze(spark, lake)
    silver = layers.promote_silver(spark, lake)
    combined = layers.combine_silver(spark, lake)
    return lake, sales, landed, bronze, silver, combined


def test_landing_folders_and_counts(spark, chain):
    lake, sales, landed, *_ = chain
    expected = {r.source_table: r["count"] for r in sales.groupBy("source_table").count().collect()}
    got = {r.source_table: (r.folder, r.rows_written) for r in landed.collect()}
    assert {k: v[1] for k, v in got.items()} == expected
    assert got["Vendas Canal 03"][0] == "vendas_canal_03"
    counts = {r.folder: r.rows for r in layers.landing_counts(spark, lake.landing_path).collect()}
    assert counts == {layers.landing_folder(k): v for k, v in expected.items()}
    files = layers.landing_manifest(spark, lake.landing_path)
    assert files.where(F.col("size_bytes") > 0).count() >= len(expected)


def test_layer_tables_are_stored_compactly(spark, chain):
    lake, *_ = chain
    for name in (lake.table("bronze", "vendas_canal_03"), lake.table("silver", "vendas_canal_03"), lake.table("silver", layers.COMBINED_TABLE)):
        files = spark.table(name).select("_metadata.file_name").distinct().collect()
        assert files and all(r.file_name.endswith(".zstd.parquet") for r in files)


def test_colliding_folders_rejected(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(layers.LandingCollisionError):
        layers.land_tables(spark, {"Batch 10": df, "batch_10": df}, f"{scratch}/collide")
    assert layers.landing_folder('"Batch 10"') == "batch_10"


def test_csv_round_trip_is_lossless(spark, scratch, odd):
    sales = tables.wine_sales(spark, odd)
    from adega.sources.csv import read_csv, write_csv

    path = f"{scratch}/roundtrip"
    write_csv(sales, path)
    write_csv(sales, path)  # a rerun replaces the folder
    back = read_csv(spark, path)
    assert back.columns == SALE_COLUMNS
    assert back.count() == sales.count()
    text = ["sale_id", "customer_id", "customer_name", "customer_email", "city", "state", "category",
            "label", "variety", "origin_country", "price", "status", "source_table"]
    assert_same_rows(rows_of(back.select(*text)), rows_of(sales.select(*text)))
    typed = back.select(
        F.to_date("sale_date", "yyyy-MM-dd").alias("d"), F.col("quantity").cast("int").alias("q"),
        F.col("abv").cast("double").alias("a"), F.col("extracted_at").cast("timestamp").alias("t"),
    )
    assert_same_rows(rows_of(typed), rows_of(sales.select("sale_date", "quantity", "abv", "extracted_at")))


def test_bronze_keeps_rows_as_text_with_lineage(chain):
    lake, sales, _, bronze, *_ = chain
    assert bronze.columns[0] == "bronze_table"
    assert bronze.columns[-2:] == ["bronze_loaded_at", "file_name"]
    assert bronze.count() == sales.count()
    assert bronze.where(F.col("file_name").isNull() | ~F.col("file_name").endswith(".csv")).count() == 0
    assert bronze.select("bronze_loaded_at").distinct().count() == 1
    assert dict(bronze.dtypes)["quantity"] == "string"


def test_silver_names_and_counts(chain):
    _, sales, _, _, silver, combined = chain
    assert silver.columns[0] == "BRONZE_TABLE" and silver.columns[-1] == "SILVER_LOADED_AT"
    assert "SALE_ID" in silver.columns and "FILE_NAME" not in silver.columns
    assert silver.count() == sales.count() == combined.count()
    key = ["sale_id", "status", "price", "source_table"]
    assert collections.Counter(rows_of(combined.select(*[k.upper() for k in key]))) == collections.Counter(
        rows_of(sales.select(*key))
    )


def test_promote_in_place_and_collision(spark, scratch):
    lake = catalog.isolated_lakehouse(f"{scratch}/inplace")
    catalog.create_layers(spark, lake)
    name = lake.table("bronze", "t")
    # Made-up bronze table with abbreviated column names.
    spark.createDataFrame([("1", "x", "t0", "f")], "cd_x string, nm_y string, bronze_loaded_at string, file_name string") \
        .write.saveAsTable(name)
    out = layers.promote_table(spark, name)
    assert out.columns == ["CODIGO_X", "NOME_Y", "BRONZE_TABLE", "SILVER_LOADED_AT"]
    bad = lake.table("bronze", "bad")
    spark.createDataFrame([("1", "2")], "cd_x string, codigo_x string").write.saveAsTable(bad)
    with pytest.raises(NameCollisionError):
        layers.promote_table(spark, bad)


def test_combine_fails_on_missing_column(spark, scratch):
    lake = catalog.isolated_lakehouse(f"{scratch}/missing")
    catalog.create_layers(spark, lake)
    spark.createDataFrame([("1", "a")], "A string, B string").write.saveAsTable(lake.table("silver", "t1"))
    spark.createDataFrame([("2",)], "A string").write.saveAsTable(lake.table("silver", "t2"))
    with pytest.raises(Exception):
        layers.combine_silver(spark, lake, ["t1", "t2"])


def test_typed_sales_restores_types(chain, spark):
    lake, sales, *_ = chain
    typed = layers.typed_sales(spark.table(lake.table("silver", layers.COMBINED_TABLE)))
    from adega.functions.money import parse_amount

    expected = sales.select(
        "sale_id", "sale_date", "customer_id", "category", "label", "abv", parse_amount("price").alias("price"),
        "quantity", "status", "source_table", "extracted_at",
        F.when(F.col("price").isNotNull() & parse_amount("price").isNull(), 1).otherwise(0).alias("type_errors"),
    )
    assert_same_rows(rows_of(typed), rows_of(expected))


def test_layer_reconciliation_all_ok(spark, chain):
    lake, sales, *_ = chain
    rec = layers.layer_count_reconciliation(spark, lake, sales).collect()
    assert rec and all(r.ok for r in rec)
    prof = catalog.table_profile(spark, lake.table("silver", layers.COMBINED_TABLE)).first()
    assert prof.num_rows == sales.count() and prof.num_files >= 1 and prof.size_bytes > 0
    assert prof.format == "parquet"


def test_single_refresh_at_a_time(spark, scratch):
    lake = catalog.isolated_lakehouse(f"{scratch}/locked")
    catalog.make_dirs(spark, lake.root)
    lock = f"{lake.root}/_refresh.lock"
    assert catalog.acquire_lock(spark, lock)
    assert not catalog.acquire_lock(spark, lock, stale_after_seconds=3600)
    with pytest.raises(layers.RefreshInProgressError):
        layers.refresh(spark, lake, {})
    catalog.release_lock(spark, lock)


def test_lock_left_by_a_killed_run_is_taken_over(spark, scratch, data_root):
    import os
    import time

    lake = catalog.isolated_lakehouse(f"{scratch}/stale")
    os.makedirs(lake.root, exist_ok=True)
    lock = f"{lake.root}/_refresh.lock"
    with open(lock, "w") as f:
        f.write("a run that was killed")
    old = time.time() - 2 * 3600
    os.utime(lock, (old, old))
    sources = layers.source_tables(tables.wine_sales(spark, f"{data_root}/sf0.001"))
    steps = layers.refresh(spark, lake, sources, stale_lock_seconds=3600).collect()
    assert all(r.status == "succeeded" for r in steps)


def test_setup_is_idempotent(spark, scratch):
    lake = catalog.isolated_lakehouse(f"{scratch}/setup")
    first = sorted(map(tuple, catalog.create_layers(spark, lake).collect()))
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(lake.table("bronze", "kept"))
    second = sorted(map(tuple, catalog.create_layers(spark, lake).collect()))
    assert first == second == sorted((layer, True) for layer in catalog.LAYER_COMMENTS)
    assert spark.table(lake.table("bronze", "kept")).count() == 1


def test_csv_keeps_text_that_looks_like_the_null_marker(spark, scratch):
    texts = ["\\N", "\\\\N", None, "", "N", "a\\N", "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    csv.write_csv(df, f"{scratch}/markers")
    assert {int(r.i): r.t for r in csv.read_csv(spark, f"{scratch}/markers").collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("stop_before", ["DROP TABLE", "ALTER TABLE"])
def test_replacement_stopped_halfway_loses_nothing(spark, scratch, monkeypatch, stop_before):
    lake = catalog.isolated_lakehouse(f"{scratch}/stopped-{stop_before[:4]}")
    catalog.create_layers(spark, lake)
    name = lake.table("gold", "t")
    catalog.replace_table(spark.range(5), name)
    run = type(spark).sql

    def stopping(self, query, *args, **kwargs):
        if query.startswith(stop_before):
            raise KeyboardInterrupt
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(KeyboardInterrupt):
        catalog.replace_table(spark.range(7), name)
    monkeypatch.undo()
    assert catalog.create_table(spark, name, "id bigint").count() in (5, 7)
    catalog.replace_table(spark.table(name).union(spark.range(1)), name)
    assert spark.table(name).count() in (6, 8)


def test_lock_is_renewed_while_held(spark, scratch):
    path = f"{scratch}/kept.lock"
    with catalog.hold_lock(spark, path, 1.0) as held:
        assert held
        time.sleep(2.5)
        assert not catalog.acquire_lock(spark, path, stale_after_seconds=1.0)
    assert not catalog.path_exists(spark, path)


def test_combined_silver_has_every_column(chain):
    lake, sales, *_, combined = chain
    found = layers.lineage_outside(combined)
    assert found.columns == ["BRONZE_TABLE", *[c.upper() for c in SALE_COLUMNS], "SILVER_LOADED_AT"]
    assert {r[0] for r in found.select("BRONZE_TABLE").distinct().collect()} == {
        layers.landing_folder(r[0]) for r in sales.select("source_table").distinct().collect()
    }
    texts = [c for c in SALE_COLUMNS if c not in ("sale_date", "extracted_at", "quantity", "abv")]
    plain = sales.select(*texts, F.date_format("sale_date", "yyyy-MM-dd"), F.col("quantity").cast("string"))
    same = found.select(*[c.upper() for c in texts], "SALE_DATE", "QUANTITY")
    assert_same_rows(rows_of(same), rows_of(plain))
