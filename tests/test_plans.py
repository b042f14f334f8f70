"""Plan checks: no cross products, no nested-loop joins and no row-at-a-time
Python in the read queries; filters reach the Parquet scans."""

from __future__ import annotations

import re

import pytest

from tradepost.operators import analytics, carts, catalog, inventory, orders, quality, reviews
from tradepost.sources import exports

READS = [
    analytics.sales_by_category, analytics.top_products, analytics.sales_trend_daily, analytics.sales_trend_weekly,
    analytics.stock_runway, analytics.stock_health, analytics.unfulfilled_by_category, analytics.seller_dashboard,
    analytics.sales_by_category_approx, catalog.product_details, catalog.best_offers, catalog.search_products,
    catalog.products_by_price, catalog.browse_category, catalog.featured_products, catalog.available_products,
    catalog.top_expensive_products, catalog.product_overview, catalog.rating_badges, orders.order_lines,
    orders.buyer_orders, orders.seller_orders, orders.search_orders, orders.buyer_sellers, orders.buyer_products,
    orders.verified_purchases, orders.purchases_since, orders.order_seller_groups, orders.order_previews,
    orders.review_prompts, reviews.reviews_with_vote, reviews.recent_reviews, reviews.user_reviews,
    reviews.ranked_reviews, reviews.rating_summary, reviews.rating_distribution, reviews.seller_review_summary,
    inventory.inventory_details, inventory.seller_inventory, inventory.product_offers, inventory.unlisted_products,
    inventory.inventory_summary, carts.cart_contents, carts.cart_totals, carts.email_conflicts,
    quality.check_required_values, quality.check_duplicate_keys, quality.check_references,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", READS, ids=[f.__name__ for f in READS])
def test_no_forbidden_operators(spark, small, fn):
    plan = _plan(fn(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, f"{fn.__name__} plans a {op}"


def test_look_back_filter_reaches_scan(spark, small):
    plan = _plan(analytics.sales_by_category(spark, small))
    assert "GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan


def test_exported_lines_are_dealt_by_order_alone(spark, small):
    plan = _plan(exports.seller_order_documents(spark, small))
    assert not re.search(r"hashpartitioning\(order_id#\d+L, seller_id#\d+L", plan)
