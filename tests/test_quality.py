"""Quality jobs against their SQL statements, plus name-rule cases."""

from __future__ import annotations

import pytest

from adega.functions.names import NameCollisionError, normalize_name, normalized_names
from adega.plans import quality as q
from tests.helpers import assert_matches_sql

CASES = [
    (q.run_parse_price, q.PARSE_PRICE_SQL),
    (q.run_distinct_sales_rows, q.DISTINCT_SALES_ROWS_SQL),
    (q.run_dedupe_sales, q.DEDUPE_SALES_SQL),
    (q.run_quarantine_invalid_sales, q.QUARANTINE_INVALID_SALES_SQL),
    (q.run_sales_validation_report, q.SALES_VALIDATION_REPORT_SQL),
    (q.run_catalog_conformance, q.CATALOG_CONFORMANCE_SQL),
    (q.run_price_band_check, q.PRICE_BAND_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, run, sql):
    path = f"{data_root}/{folder}"
    assert_matches_sql(run(spark, path), path, sql)


def test_dedupe_has_one_row_per_sale(spark, sf001):
    from adega.sources import tables

    sales = tables.wine_sales(spark, sf001)
    out = q.dedupe_sales(sales)
    assert out.count() == sales.select("sale_id").distinct().count()


def test_name_rules():
    given = ["cd_item", "vl_total", "dt_envio", "nm_loja", "ds_item", "nr_nota", "sigla_uf", "lcd_size", "sale_date"]
    expected = [
        "CODIGO_ITEM", "VALOR_TOTAL", "DATA_ENVIO", "NOME_LOJA", "DESCRICAO_ITEM",
        "NUMERO_NOTA", "SIGLA_UNIDADE_FEDERATIVA", "LCODIGO_SIZE", "SALE_DATE",
    ]
    assert [normalize_name(n) for n in given] == expected


def test_name_collision_raises():
    with pytest.raises(NameCollisionError):
        normalized_names(["cd_x", "codigo_x"])


def test_normalize_column_names_job(spark, sf001):
    rows = {r.original: r.normalized for r in q.run_normalize_column_names(spark, sf001).collect()}
    assert rows["sigla_uf"] == "SIGLA_UNIDADE_FEDERATIVA"
    assert rows["sale_date"] == "SALE_DATE"
    assert len(rows) == 17 + len(q.SAMPLE_NAMES)
