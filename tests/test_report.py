"""The multi-window analytics page agrees with the single-window reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradepost.operators import analytics as A


@pytest.fixture(scope="module")
def report(spark, small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("report") / "page")
    summary = A.seller_analytics_report(spark, small, target=out)
    assert summary.count() > 0
    return out


@pytest.mark.parametrize("days", [7, 30, 90, 365])
@pytest.mark.parametrize(
    "section,single",
    [("sales_by_category", A.sales_by_category), ("top_products", A.top_products), ("stock_runway", A.stock_runway)],
)
def test_section_matches_single_window(spark, small, report, days, section, single):
    want = single(spark, small, days=days)
    got = spark.read.parquet(f"{report}/{section}.parquet").where(F.col("days") == days).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
