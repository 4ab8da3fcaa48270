"""Jobs over a folder of tables that answer questions from the clean table.

Each job takes ``(spark, base_dir)``, reads ``listing_history`` from that
folder, and returns the operator's DataFrame with the documented columns.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import analytics, comparables, cube, distribution, history, lifetimes, measures, model, moves, premiums
from pricelens.sources.tables import read_table


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_history")


def rank_categories(spark, base_dir):
    return analytics.rank_categories(_history(spark, base_dir))


def price_quartiles(spark, base_dir):
    return analytics.price_quartiles(_history(spark, base_dir))


def quartile_price_ranges(spark, base_dir):
    return analytics.quartile_price_ranges(_history(spark, base_dir))


def daily_category_avg(spark, base_dir):
    return analytics.daily_category_avg(_history(spark, base_dir))


def daily_price_change(spark, base_dir):
    return analytics.daily_price_change(_history(spark, base_dir))


def top_n_per_category(spark, base_dir):
    return analytics.top_n_per_category(_history(spark, base_dir), n=3)


def category_price_spread(spark, base_dir):
    return analytics.category_price_spread(_history(spark, base_dir), min_rows=100)


def shipping_comparison(spark, base_dir):
    return analytics.shipping_comparison(_history(spark, base_dir))


def shipping_comparison_by_category(spark, base_dir):
    return analytics.shipping_comparison_by_category(_history(spark, base_dir))


def scan_listings(spark, base_dir, categories=("Electronics", "Toys"), start="2026-10-01", end="2026-10-15"):
    return analytics.scan_listings(_history(spark, base_dir), categories=categories, start=start, end=end)


def top_listings(spark, base_dir):
    return analytics.top_listings(_history(spark, base_dir), n=10)


def category_daily_kpis(spark, base_dir):
    return analytics.category_daily_kpis(_history(spark, base_dir))


def condition_price_by_category(spark, base_dir):
    return analytics.condition_price_by_category(_history(spark, base_dir))


def location_price_by_category(spark, base_dir):
    return analytics.location_price_by_category(_history(spark, base_dir))


def shipping_price_correlation(spark, base_dir):
    return analytics.shipping_price_correlation(_history(spark, base_dir))


def listing_age_by_category(spark, base_dir):
    return analytics.listing_age_by_category(_history(spark, base_dir))


def free_shipping_rate(spark, base_dir):
    return measures.free_shipping_rate(_history(spark, base_dir))


def new_condition_rate(spark, base_dir):
    return measures.new_condition_rate(_history(spark, base_dir))


def high_bucket_rate(spark, base_dir):
    return measures.high_bucket_rate(_history(spark, base_dir))


def price_spread(spark, base_dir):
    return measures.price_spread(_history(spark, base_dir))


def market_overview(spark, base_dir):
    return measures.market_overview(_history(spark, base_dir))


def price_growth(spark, base_dir):
    return measures.price_growth(_history(spark, base_dir))


def price_growth_by_category(spark, base_dir):
    return measures.price_growth_by_category(_history(spark, base_dir))


def top_category(spark, base_dir):
    return measures.top_category(_history(spark, base_dir))


def top_location(spark, base_dir):
    return measures.top_location(_history(spark, base_dir))


def top_location_share(spark, base_dir):
    return measures.top_location_share(_history(spark, base_dir))


def condition_mix(spark, base_dir):
    return measures.condition_mix(_history(spark, base_dir))


def location_mix(spark, base_dir):
    return measures.location_mix(_history(spark, base_dir))


def bucket_mix(spark, base_dir):
    return measures.bucket_mix(_history(spark, base_dir))


def bucket_trend(spark, base_dir):
    return measures.bucket_trend(_history(spark, base_dir))


def price_trend(spark, base_dir):
    return measures.price_trend(_history(spark, base_dir))


def shipping_trend(spark, base_dir):
    return measures.shipping_trend(_history(spark, base_dir))


def daily_market_summary(spark, base_dir):
    return measures.daily_market_summary(_history(spark, base_dir))


def category_scorecard(spark, base_dir):
    return measures.category_scorecard(_history(spark, base_dir))


def item_price_history(spark, base_dir):
    return history.item_price_history(_history(spark, base_dir))


def item_price_changes(spark, base_dir):
    return history.item_price_changes(_history(spark, base_dir))


def new_and_gone_items(spark, base_dir):
    return history.new_and_gone_items(_history(spark, base_dir))


def item_presence_runs(spark, base_dir):
    return history.item_presence_runs(_history(spark, base_dir))


def missing_snapshot_days(spark, base_dir):
    return history.missing_snapshot_days(_history(spark, base_dir))


def chained_price_index(spark, base_dir):
    return history.chained_price_index(_history(spark, base_dir))


def top_price_movers(spark, base_dir):
    return history.top_price_movers(_history(spark, base_dir), n=5)


def price_percentile_rank(spark, base_dir):
    return distribution.price_percentile_rank(_history(spark, base_dir))


def competitive_price_bands(spark, base_dir):
    return distribution.competitive_price_bands(_history(spark, base_dir))


def price_outliers(spark, base_dir):
    return distribution.price_outliers(_history(spark, base_dir), k=3.0)


def approx_price_quantiles(spark, base_dir):
    return distribution.approx_price_quantiles(_history(spark, base_dir))


def approx_daily_median_price(spark, base_dir):
    return distribution.approx_daily_median_price(_history(spark, base_dir))


def approx_distinct_items(spark, base_dir):
    return distribution.approx_distinct_items(_history(spark, base_dir))


def price_suggestion_model(spark, base_dir):
    return model.price_suggestion_model(_history(spark, base_dir))


def seller_country_price_gap(spark, base_dir):
    return analytics.seller_country_price_gap(_history(spark, base_dir))


def price_ending_mix(spark, base_dir):
    return analytics.price_ending_mix(_history(spark, base_dir))


def price_stickiness(spark, base_dir):
    return history.price_stickiness(_history(spark, base_dir))


def category_share_trend(spark, base_dir):
    return measures.category_share_trend(_history(spark, base_dir))


def relist_price_changes(spark, base_dir):
    return history.relist_price_changes(_history(spark, base_dir))


def comparable_listing_prices(spark, base_dir):
    return comparables.comparable_listing_prices(_history(spark, base_dir))


def attribute_price_premiums(spark, base_dir):
    return premiums.attribute_price_premiums(_history(spark, base_dir))


def listing_survival(spark, base_dir):
    return lifetimes.listing_survival(_history(spark, base_dir))


def price_elasticity_by_bucket(spark, base_dir):
    return moves.price_elasticity_by_bucket(_history(spark, base_dir))


def price_shift_drivers(spark, base_dir):
    return moves.price_shift_drivers(_history(spark, base_dir))


def measure_cube(spark, base_dir):
    return cube.measure_cube(_history(spark, base_dir))
