"""JDBC reader pieces that need no database."""

from __future__ import annotations

import pytest

from adega.sources.jdbc import jdbc_scan, quote_identifier


def test_quote_identifier():
    assert quote_identifier("Vendas Canal 07") == '"Vendas Canal 07"'
    assert quote_identifier('"Vendas Canal 07"') == '"Vendas Canal 07"'
    assert quote_identifier('a"b') == '"a""b"'


def test_partition_options_must_come_together(spark):
    # Made-up connection details for the test; no connection is opened.
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none://example", "t", {"user": "u"}, partition_column="id", lower_bound=1)
