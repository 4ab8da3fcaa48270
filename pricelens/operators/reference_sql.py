"""Reference SQL (DuckDB) stating what the queries return, over the clean and the raw tables.

Each constant is an independent statement of one query over the tables
registered as views under their own names; the tests run it in DuckDB and
compare it with the Spark operator. Means are computed in integer cents so the
rounding is exact, and the raw-side statements re-implement the cleaning rules
with DuckDB's strict JSON functions. Names match the operator functions they
describe; ``ALL`` maps query names to statements.
"""

from pricelens.functions.money import mean_2dp_sql as _m

RANK_CATEGORIES_SQL = f"""
WITH g AS (
  SELECT category, {_m('price')} AS avg_price,
         sum(price) AS s, count(price) AS n
  FROM listing_history GROUP BY category)
SELECT a.category, a.avg_price,
       CAST(1 + (SELECT count(*) FROM g b
                 WHERE (a.n > 0 AND b.n = 0)
                    OR (a.n > 0 AND b.n > 0 AND b.s * a.n > a.s * b.n)) AS INTEGER) AS price_rank
FROM g a
"""

DAILY_CATEGORY_AVG_SQL = f"""
SELECT category, snapshot_date, {_m('price')} AS avg_price
FROM listing_history GROUP BY category, snapshot_date
"""

DAILY_PRICE_CHANGE_SQL = f"""
WITH d AS (
  SELECT category, snapshot_date, {_m('price')} AS avg_price
  FROM listing_history GROUP BY category, snapshot_date),
p AS (
  SELECT *, lag(avg_price) OVER (PARTITION BY category ORDER BY snapshot_date) AS previous_avg_price FROM d)
SELECT category, snapshot_date, avg_price, previous_avg_price,
  CASE WHEN previous_avg_price IS NULL OR previous_avg_price = 0 OR avg_price IS NULL THEN NULL
  ELSE (sign(CAST(avg_price * 100 AS BIGINT) - CAST(previous_avg_price * 100 AS BIGINT))
        * ((20000 * abs(CAST(avg_price * 100 AS BIGINT) - CAST(previous_avg_price * 100 AS BIGINT))
            + abs(CAST(previous_avg_price * 100 AS BIGINT)))
           // (2 * abs(CAST(previous_avg_price * 100 AS BIGINT))))
        * sign(CAST(previous_avg_price * 100 AS BIGINT)))::DECIMAL(18,0) * 0.01
  END::DECIMAL(18,2) AS pct_change
FROM p
"""

TOP_N_PER_CATEGORY_SQL = """
SELECT item_id, snapshot_date, listing_title, category, price, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY category
      ORDER BY price DESC NULLS FIRST, item_id, snapshot_date) AS position
  FROM listing_history) WHERE position <= 3
"""

CATEGORY_PRICE_SPREAD_SQL = """
SELECT category, min(price) AS min_price, max(price) AS max_price,
       CAST(max(price) - min(price) AS DECIMAL(18,2)) AS price_spread, count(*) AS total_listing
FROM listing_history GROUP BY category HAVING count(*) > 100
"""

SHIPPING_COMPARISON_SQL = f"""
SELECT CASE WHEN shipping_cost = 0 THEN 'Free Shipping' ELSE 'Paid Shipping' END AS shipping_type,
       {_m('price')} AS avg_price, count(*) AS total_listing
FROM listing_history GROUP BY 1
"""

SHIPPING_COMPARISON_BY_CATEGORY_SQL = f"""
SELECT category, CASE WHEN shipping_cost = 0 THEN 'Free Shipping' ELSE 'Paid Shipping' END AS shipping_type,
       {_m('price')} AS avg_price, count(*) AS total_listing
FROM listing_history GROUP BY 1, 2
"""

PRICE_QUARTILES_SQL = """
SELECT item_id, snapshot_date, listing_title, category, price,
       CAST(ntile(4) OVER (PARTITION BY category ORDER BY price ASC NULLS LAST, item_id, snapshot_date) AS INTEGER)
         AS price_quartile
FROM listing_history
"""

QUARTILE_PRICE_RANGES_SQL = f"""
SELECT category, price_quartile, count(*) AS listings, min(price) AS min_price, max(price) AS max_price
FROM ({PRICE_QUARTILES_SQL}) GROUP BY category, price_quartile
"""

SCAN_LISTINGS_SQL = """
SELECT * FROM listing_history
WHERE category IN ('Electronics', 'Toys') AND snapshot_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-15'
"""

TOP_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, item_id, snapshot_date) AS INTEGER) AS position,
       item_id, snapshot_date, listing_title, category, price
FROM listing_history WHERE price IS NOT NULL
ORDER BY price DESC, item_id, snapshot_date LIMIT 10
"""

CATEGORY_DAILY_KPIS_SQL = f"""
SELECT category, snapshot_date, count(*) AS listings, {_m('price')} AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE shipping_cost = 0 OR shipping_cost IS NULL) / count(*)::DOUBLE AS free_shipping_rate
FROM listing_history GROUP BY category, snapshot_date
"""

CONDITION_PRICE_BY_CATEGORY_SQL = f"""
SELECT category, condition, count(*) AS listings, {_m('price')} AS avg_price,
       count(*) / sum(count(*)) OVER (PARTITION BY category)::DOUBLE AS share
FROM listing_history GROUP BY category, condition
"""

LOCATION_PRICE_BY_CATEGORY_SQL = f"""
SELECT category, seller_location, count(*) AS listings, {_m('price')} AS avg_price,
       count(*) / sum(count(*)) OVER (PARTITION BY category)::DOUBLE AS share
FROM listing_history GROUP BY category, seller_location
"""

LISTING_AGE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS listings, count(item_creation_date) AS dated,
       avg(snapshot_date - item_creation_date)::DOUBLE AS avg_age_days,
       CAST(max(snapshot_date - item_creation_date) AS INTEGER) AS max_age_days
FROM listing_history GROUP BY category
"""

SHIPPING_PRICE_CORRELATION_SQL = """
SELECT category,
       count(*) FILTER (WHERE price IS NOT NULL AND shipping_cost IS NOT NULL) AS rows,
       CASE WHEN count(*) FILTER (WHERE price IS NOT NULL AND shipping_cost IS NOT NULL) >= 2
             AND var_pop(CASE WHEN price IS NOT NULL THEN shipping_cost::DOUBLE END) > 0
             AND var_pop(CASE WHEN shipping_cost IS NOT NULL THEN price::DOUBLE END) > 0
            THEN corr(shipping_cost::DOUBLE, price::DOUBLE) END AS correlation
FROM listing_history GROUP BY category
"""

FREE_SHIPPING_RATE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE shipping_cost = 0 OR shipping_cost IS NULL) / count(*)::DOUBLE END
       AS free_shipping_rate
FROM listing_history
"""

NEW_CONDITION_RATE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE condition = 'New') / count(*)::DOUBLE END
       AS new_condition_rate
FROM listing_history
"""

HIGH_BUCKET_RATE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE price_bucket = 'High') / count(*)::DOUBLE END
       AS high_bucket_rate
FROM listing_history
"""

PRICE_SPREAD_SQL = """
SELECT CAST(max(price) - min(price) AS DECIMAL(18,2)) AS price_spread FROM listing_history
"""

MARKET_OVERVIEW_SQL = f"""
SELECT count(*) AS total_listings, count(DISTINCT item_id) AS distinct_items, {_m('price')} AS avg_price
FROM listing_history
"""

PRICE_GROWTH_SQL = """
WITH d AS (SELECT snapshot_date, sum(price) / count(price) AS mean FROM listing_history GROUP BY snapshot_date),
l AS (SELECT max(snapshot_date) AS as_of_date FROM listing_history)
SELECT l.as_of_date, c.mean::DOUBLE AS current_avg, p.mean::DOUBLE AS previous_avg,
       CASE WHEN p.mean = 0 THEN NULL ELSE ((c.mean::DOUBLE - p.mean::DOUBLE) / p.mean::DOUBLE) END AS price_growth
FROM l LEFT JOIN d c ON c.snapshot_date = l.as_of_date
       LEFT JOIN d p ON p.snapshot_date = l.as_of_date - INTERVAL 1 DAY
"""

PRICE_GROWTH_BY_CATEGORY_SQL = """
WITH d AS (SELECT category, snapshot_date, sum(price) / count(price) AS mean
           FROM listing_history GROUP BY category, snapshot_date),
l AS (SELECT category, max(snapshot_date) AS as_of_date FROM listing_history GROUP BY category)
SELECT l.category, l.as_of_date, c.mean::DOUBLE AS current_avg, p.mean::DOUBLE AS previous_avg,
       CASE WHEN p.mean = 0 THEN NULL ELSE ((c.mean::DOUBLE - p.mean::DOUBLE) / p.mean::DOUBLE) END AS price_growth
FROM l LEFT JOIN d c ON c.category IS NOT DISTINCT FROM l.category AND c.snapshot_date = l.as_of_date
       LEFT JOIN d p ON p.category IS NOT DISTINCT FROM l.category
                    AND p.snapshot_date = l.as_of_date - INTERVAL 1 DAY
"""

TOP_CATEGORY_SQL = f"""
WITH g AS (SELECT category, sum(price) AS s, count(price) AS n, {_m('price')} AS avg_price
           FROM listing_history GROUP BY category HAVING count(price) > 0)
SELECT category, avg_price FROM g a
WHERE NOT EXISTS (SELECT 1 FROM g b WHERE b.s * a.n > a.s * b.n)
"""

TOP_LOCATION_SQL = """
WITH g AS (SELECT seller_location, count(*) AS listings FROM listing_history GROUP BY seller_location)
SELECT seller_location, listings FROM g WHERE listings = (SELECT max(listings) FROM g)
"""

TOP_LOCATION_SHARE_SQL = """
WITH g AS (SELECT seller_location, count(*) AS listings FROM listing_history GROUP BY seller_location)
SELECT CASE WHEN (SELECT sum(listings) FROM g) IS NULL THEN NULL ELSE
  (SELECT sum(listings) FROM g WHERE listings = (SELECT max(listings) FROM g))::DOUBLE
  / (SELECT sum(listings) FROM g)::DOUBLE END AS top_location_share
"""

CONDITION_MIX_SQL = """
SELECT condition, count(*) AS listings, count(*) / sum(count(*)) OVER ()::DOUBLE AS share
FROM listing_history GROUP BY condition
"""

LOCATION_MIX_SQL = """
SELECT seller_location, count(*) AS listings, count(*) / sum(count(*)) OVER ()::DOUBLE AS share
FROM listing_history GROUP BY seller_location
"""

BUCKET_MIX_SQL = """
SELECT category, price_bucket, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY category)::DOUBLE AS share
FROM listing_history GROUP BY category, price_bucket
"""

BUCKET_TREND_SQL = """
SELECT snapshot_date, price_bucket, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date)::DOUBLE AS share
FROM listing_history GROUP BY snapshot_date, price_bucket
"""

PRICE_TREND_SQL = f"""
SELECT snapshot_date, count(*) AS rows, {_m('price')} AS avg_price FROM listing_history GROUP BY snapshot_date
"""

SHIPPING_TREND_SQL = f"""
SELECT snapshot_date, count(*) AS rows, {_m('shipping_cost')} AS avg_shipping_cost,
       count(*) FILTER (WHERE shipping_cost = 0 OR shipping_cost IS NULL) / count(*)::DOUBLE AS free_shipping_rate
FROM listing_history GROUP BY snapshot_date
"""

DAILY_MARKET_SUMMARY_SQL = f"""
SELECT snapshot_date, count(*) AS listings, {_m('price')} AS avg_price, {_m('shipping_cost')} AS avg_shipping_cost,
       count(*) FILTER (WHERE shipping_cost = 0 OR shipping_cost IS NULL) / count(*)::DOUBLE AS free_shipping_rate,
       count(*) FILTER (WHERE condition = 'New') / count(*)::DOUBLE AS new_condition_rate,
       count(*) FILTER (WHERE price_bucket = 'High') / count(*)::DOUBLE AS high_bucket_rate
FROM listing_history GROUP BY snapshot_date
"""

CATEGORY_SCORECARD_SQL = f"""
WITH main AS (
  SELECT category, count(*) AS listings, count(DISTINCT item_id) AS items, {_m('price')} AS avg_price,
         min(price) AS min_price, max(price) AS max_price,
         CAST(max(price) - min(price) AS DECIMAL(18,2)) AS price_spread,
         count(*) FILTER (WHERE shipping_cost = 0 OR shipping_cost IS NULL) / count(*)::DOUBLE AS free_shipping_rate,
         count(*) FILTER (WHERE condition = 'New') / count(*)::DOUBLE AS new_condition_rate,
         count(*) FILTER (WHERE price_bucket = 'High') / count(*)::DOUBLE AS high_bucket_rate
  FROM listing_history GROUP BY category),
loc AS (
  SELECT category, seller_location, count(*) AS n,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, seller_location ASC NULLS LAST) AS r
  FROM listing_history GROUP BY category, seller_location)
SELECT m.*, l.seller_location AS top_location, l.n / m.listings::DOUBLE AS top_location_share
FROM main m LEFT JOIN loc l ON l.category IS NOT DISTINCT FROM m.category AND l.r = 1
"""

ITEM_PRICE_HISTORY_SQL = """
WITH c AS (
  SELECT *, lag(price) OVER (PARTITION BY item_id ORDER BY snapshot_date) AS prev FROM listing_history)
SELECT item_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS days_seen,
       arg_min_null(price, snapshot_date) AS first_price, arg_max_null(price, snapshot_date) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE price IS NOT NULL AND prev IS NOT NULL AND price <> prev) AS price_changes,
       arg_max_null(category, snapshot_date) AS last_category
FROM c GROUP BY item_id
"""

ITEM_PRICE_CHANGES_SQL = """
WITH c AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
  FROM listing_history WINDOW w AS (PARTITION BY item_id ORDER BY snapshot_date))
SELECT item_id, snapshot_date, category, previous_date, previous_price, price,
       CAST(price - previous_price AS DECIMAL(18,2)) AS change,
       CASE WHEN previous_price = 0 THEN NULL ELSE
         (sign(CAST((price - previous_price) * 100 AS BIGINT)) * sign(CAST(previous_price * 100 AS BIGINT))
          * ((20000 * abs(CAST((price - previous_price) * 100 AS BIGINT)) + abs(CAST(previous_price * 100 AS BIGINT)))
             // (2 * abs(CAST(previous_price * 100 AS BIGINT)))))::DECIMAL(18,0) * 0.01 END::DECIMAL(18,2) AS pct_change
FROM c WHERE price IS NOT NULL AND previous_price IS NOT NULL AND price <> previous_price
"""

NEW_AND_GONE_ITEMS_SQL = """
WITH f AS (SELECT item_id, min(snapshot_date) AS first, max(snapshot_date) AS last
           FROM listing_history GROUP BY item_id)
SELECT h.category, h.snapshot_date, count(*) AS listings,
       count(*) FILTER (WHERE h.snapshot_date = f.first) AS new_items,
       count(*) FILTER (WHERE h.snapshot_date = f.last) AS last_items
FROM listing_history h JOIN f USING (item_id) GROUP BY h.category, h.snapshot_date
"""

ITEM_PRESENCE_RUNS_SQL = """
WITH d AS (SELECT DISTINCT item_id, snapshot_date FROM listing_history),
i AS (SELECT item_id, snapshot_date,
             snapshot_date - CAST(row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date) AS INTEGER) AS island
      FROM d),
r AS (SELECT item_id, min(snapshot_date) AS run_start, max(snapshot_date) AS run_end FROM i GROUP BY item_id, island)
SELECT item_id, run_start, run_end, CAST(run_end - run_start + 1 AS INTEGER) AS days,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY run_start) AS INTEGER) AS run_no
FROM r
"""

MISSING_SNAPSHOT_DAYS_SQL = """
WITH b AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM listing_history),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM b),
cats AS (SELECT DISTINCT category FROM listing_history WHERE category IS NOT NULL)
SELECT c.category, d.missing_date FROM cats c, days d
WHERE NOT EXISTS (SELECT 1 FROM listing_history h WHERE h.category = c.category AND h.snapshot_date = d.missing_date)
"""

PRICE_PERCENTILE_RANK_SQL = """
SELECT h.item_id, h.snapshot_date, h.category, h.price,
  CASE WHEN h.price IS NULL THEN NULL
       WHEN (SELECT count(*) FROM listing_history o WHERE o.category IS NOT DISTINCT FROM h.category
               AND o.snapshot_date = h.snapshot_date AND o.price IS NOT NULL) = 1 THEN 0.0
       ELSE (SELECT count(*) FROM listing_history o WHERE o.category IS NOT DISTINCT FROM h.category
               AND o.snapshot_date = h.snapshot_date AND o.price < h.price)::DOUBLE
          / ((SELECT count(*) FROM listing_history o WHERE o.category IS NOT DISTINCT FROM h.category
               AND o.snapshot_date = h.snapshot_date AND o.price IS NOT NULL) - 1) END AS percent_rank
FROM listing_history h
"""

COMPETITIVE_PRICE_BANDS_SQL = """
WITH d AS (SELECT * FROM listing_history WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_history))
SELECT category, max(snapshot_date) AS as_of_date, count(*) AS listings,
       quantile_cont(price::DOUBLE, 0.25) AS p25, quantile_cont(price::DOUBLE, 0.5) AS median,
       quantile_cont(price::DOUBLE, 0.75) AS p75
FROM d GROUP BY category HAVING count(price) > 0
"""

PRICE_OUTLIERS_SQL = """
WITH q AS (SELECT category, snapshot_date, quantile_cont(price::DOUBLE, 0.25) AS q1,
                  quantile_cont(price::DOUBLE, 0.75) AS q3
           FROM listing_history WHERE price IS NOT NULL GROUP BY category, snapshot_date)
SELECT h.item_id, h.snapshot_date, h.category, h.price, q.q1, q.q3,
       CASE WHEN h.price::DOUBLE < q.q1 - 3 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM listing_history h JOIN q ON q.category IS NOT DISTINCT FROM h.category AND q.snapshot_date = h.snapshot_date
WHERE h.price::DOUBLE < q.q1 - 3 * (q.q3 - q.q1) OR h.price::DOUBLE > q.q3 + 3 * (q.q3 - q.q1)
"""

TOP_PRICE_MOVERS_SQL = """
WITH d AS (SELECT max(snapshot_date) AS d FROM listing_history),
cur AS (SELECT h.* FROM listing_history h, d WHERE h.snapshot_date = d.d AND h.price IS NOT NULL),
prev AS (SELECT h.item_id, arg_max(h.snapshot_date, h.snapshot_date) AS previous_date,
                arg_max(h.price, h.snapshot_date) AS previous_price
         FROM listing_history h, d WHERE h.snapshot_date < d.d AND h.price IS NOT NULL GROUP BY h.item_id),
m AS (SELECT c.category, c.item_id, p.previous_date, p.previous_price, c.price,
             CAST(c.price - p.previous_price AS DECIMAL(18,2)) AS change
      FROM cur c JOIN prev p USING (item_id) WHERE c.price <> p.previous_price),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY abs(change) DESC, item_id) AS position FROM m)
SELECT category, CAST(position AS INTEGER) AS position, item_id, previous_date, previous_price, price, change,
       CASE WHEN previous_price = 0 THEN NULL ELSE
         (sign(CAST(change * 100 AS BIGINT)) * sign(CAST(previous_price * 100 AS BIGINT))
          * ((20000 * abs(CAST(change * 100 AS BIGINT)) + abs(CAST(previous_price * 100 AS BIGINT)))
             // (2 * abs(CAST(previous_price * 100 AS BIGINT)))))::DECIMAL(18,0) * 0.01 END::DECIMAL(18,2) AS pct_change
FROM r WHERE position <= 5
"""

CHECK_CONSTRAINTS_SQL = """
SELECT id, item_id, snapshot_date, 'null_key' AS problem FROM listing_history
WHERE item_id IS NULL OR snapshot_date IS NULL
UNION ALL
SELECT id, item_id, snapshot_date, 'duplicate_key' AS problem FROM listing_history h
WHERE item_id IS NOT NULL AND snapshot_date IS NOT NULL
  AND (SELECT count(*) FROM listing_history o WHERE o.item_id = h.item_id AND o.snapshot_date = h.snapshot_date) > 1
"""

CHAINED_PRICE_INDEX_SQL = """
WITH dates AS (
  SELECT category, snapshot_date, lag(snapshot_date) OVER (PARTITION BY category ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT category, snapshot_date FROM listing_history)),
p AS (SELECT category, item_id, snapshot_date, min(price)::DOUBLE AS p FROM listing_history WHERE price > 0
      GROUP BY category, item_id, snapshot_date),
rel AS (
  SELECT d.category, d.snapshot_date, count(*) AS matched_items, avg(ln(c.p / q.p)) AS log_rel
  FROM dates d
  JOIN p c ON c.category IS NOT DISTINCT FROM d.category AND c.snapshot_date = d.snapshot_date
  JOIN p q ON q.category IS NOT DISTINCT FROM d.category AND q.snapshot_date = d.prev_date AND q.item_id = c.item_id
  GROUP BY d.category, d.snapshot_date)
SELECT d.category, d.snapshot_date, coalesce(r.matched_items, 0) AS matched_items,
       100 * exp(sum(coalesce(r.log_rel, 0)) OVER (PARTITION BY d.category ORDER BY d.snapshot_date
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index
FROM dates d LEFT JOIN rel r ON r.category IS NOT DISTINCT FROM d.category AND r.snapshot_date = d.snapshot_date
"""

ALL = {
    "rank_categories": RANK_CATEGORIES_SQL,
    "daily_category_avg": DAILY_CATEGORY_AVG_SQL,
    "daily_price_change": DAILY_PRICE_CHANGE_SQL,
    "top_n_per_category": TOP_N_PER_CATEGORY_SQL,
    "category_price_spread": CATEGORY_PRICE_SPREAD_SQL,
    "shipping_comparison": SHIPPING_COMPARISON_SQL,
    "shipping_comparison_by_category": SHIPPING_COMPARISON_BY_CATEGORY_SQL,
    "price_quartiles": PRICE_QUARTILES_SQL,
    "quartile_price_ranges": QUARTILE_PRICE_RANGES_SQL,
    "scan_listings": SCAN_LISTINGS_SQL,
    "top_listings": TOP_LISTINGS_SQL,
    "category_daily_kpis": CATEGORY_DAILY_KPIS_SQL,
    "condition_price_by_category": CONDITION_PRICE_BY_CATEGORY_SQL,
    "location_price_by_category": LOCATION_PRICE_BY_CATEGORY_SQL,
    "listing_age_by_category": LISTING_AGE_BY_CATEGORY_SQL,
    "shipping_price_correlation": SHIPPING_PRICE_CORRELATION_SQL,
    "free_shipping_rate": FREE_SHIPPING_RATE_SQL,
    "new_condition_rate": NEW_CONDITION_RATE_SQL,
    "high_bucket_rate": HIGH_BUCKET_RATE_SQL,
    "price_spread": PRICE_SPREAD_SQL,
    "market_overview": MARKET_OVERVIEW_SQL,
    "price_growth": PRICE_GROWTH_SQL,
    "price_growth_by_category": PRICE_GROWTH_BY_CATEGORY_SQL,
    "top_category": TOP_CATEGORY_SQL,
    "top_location": TOP_LOCATION_SQL,
    "top_location_share": TOP_LOCATION_SHARE_SQL,
    "condition_mix": CONDITION_MIX_SQL,
    "location_mix": LOCATION_MIX_SQL,
    "bucket_mix": BUCKET_MIX_SQL,
    "bucket_trend": BUCKET_TREND_SQL,
    "price_trend": PRICE_TREND_SQL,
    "shipping_trend": SHIPPING_TREND_SQL,
    "daily_market_summary": DAILY_MARKET_SUMMARY_SQL,
    "category_scorecard": CATEGORY_SCORECARD_SQL,
    "item_price_history": ITEM_PRICE_HISTORY_SQL,
    "item_price_changes": ITEM_PRICE_CHANGES_SQL,
    "new_and_gone_items": NEW_AND_GONE_ITEMS_SQL,
    "item_presence_runs": ITEM_PRESENCE_RUNS_SQL,
    "missing_snapshot_days": MISSING_SNAPSHOT_DAYS_SQL,
    "price_percentile_rank": PRICE_PERCENTILE_RANK_SQL,
    "competitive_price_bands": COMPETITIVE_PRICE_BANDS_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "top_price_movers": TOP_PRICE_MOVERS_SQL,
    "chained_price_index": CHAINED_PRICE_INDEX_SQL,
}

# Raw payloads decoded and validated by the cleaning rules, as a DuckDB CTE
# body: unwrap one layer of JSON string, check for an object, parse money
# with a strict number pattern, check dates by shape and calendar.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_DT = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?"
)


def _money(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{_NUMBER}') THEN TRY_CAST(trim({x}) AS DECIMAL(18,2)) END)"


DECODED_RAW_SQL = f"""
SELECT r.*, p.payload, p.is_obj,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.item_id') END AS p_item_id,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.listing_title') END AS p_title,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.category') END AS p_category,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.price') END AS p_price,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.currency') END AS p_currency,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.shipping_cost') END AS p_shipping,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.condition') END AS p_condition,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.seller_location') END AS p_location,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.item_creation_date') END AS p_created,
  CASE WHEN p.is_obj THEN json_extract_string(p.payload, '$.snapshot_date') END AS p_snapshot
FROM raw_listings r,
LATERAL (SELECT q.payload, (CASE WHEN json_valid(q.payload) THEN json_type(q.payload) = 'OBJECT' ELSE false END) AS is_obj
         FROM (SELECT CASE WHEN ltrim(r.raw_json) LIKE '"%' THEN json_extract_string(r.raw_json, '$')
                      ELSE r.raw_json END AS payload) q) p
"""

VALIDATED_RAW_SQL = f"""
SELECT *,
  {_money('p_price')} AS v_price,
  CASE WHEN regexp_full_match(p_snapshot, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(p_snapshot AS DATE) END AS v_snapshot,
  CASE WHEN NOT is_obj THEN 'bad_payload'
       WHEN coalesce(p_item_id, '') = '' THEN 'missing_item_id'
       WHEN {_money('p_price')} IS NULL THEN 'bad_price'
       WHEN NOT coalesce(regexp_full_match(p_snapshot, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         AND TRY_CAST(p_snapshot AS DATE) IS NOT NULL, false) THEN 'bad_snapshot_date'
  END AS reason
FROM ({DECODED_RAW_SQL})
"""

CLEAN_LISTINGS_SQL = f"""
WITH v AS ({VALIDATED_RAW_SQL}),
c AS (
  SELECT id, p_item_id AS item_id, p_title AS listing_title, p_category AS category, v_price AS price,
         coalesce({_money('p_shipping')}, 0)::DECIMAL(18,2) AS shipping_cost,
         CASE WHEN coalesce(p_condition, '') = '' THEN 'Unknown'
              WHEN lower(p_condition) LIKE '%new%' THEN 'New'
              WHEN lower(p_condition) LIKE '%refurb%' THEN 'Refurbished'
              WHEN lower(p_condition) LIKE '%used%' THEN 'Used'
              ELSE p_condition END AS condition,
         p_location AS seller_location,
         CASE WHEN regexp_full_match(p_created, '{_ISO_DT}')
               AND (NOT contains(p_created, 'T') OR TRY_CAST(p_created AS TIMESTAMPTZ) IS NOT NULL)
              THEN TRY_CAST(substr(p_created, 1, 10) AS DATE) END AS item_creation_date,
         v_snapshot AS snapshot_date,
         row_number() OVER (PARTITION BY p_item_id, v_snapshot ORDER BY id) AS rn
  FROM v WHERE reason IS NULL)
SELECT id, item_id, listing_title, category, price, shipping_cost,
       CAST(price + shipping_cost AS DECIMAL(18,2)) AS total_price, condition, seller_location,
       item_creation_date, snapshot_date,
       CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Mid' ELSE 'High' END AS price_bucket
FROM c WHERE rn = 1
"""

QUARANTINE_REPORT_SQL = f"""
WITH v AS ({VALIDATED_RAW_SQL}),
t AS (SELECT load_date, count(*) AS n FROM raw_listings GROUP BY load_date)
SELECT v.load_date, v.reason, count(*) AS rejected_rows, count(*) / any_value(t.n)::DOUBLE AS share
FROM v JOIN t USING (load_date) WHERE v.reason IS NOT NULL GROUP BY v.load_date, v.reason
"""

AUDIT_UNLOADED_SQL = f"""
WITH d AS ({DECODED_RAW_SQL})
SELECT d.item_id AS raw_item_id,
       CASE WHEN d.is_obj THEN json_extract_string(d.payload, '$.price') END AS raw_price,
       NULL::VARCHAR AS clean_item_id, NULL::DECIMAL(18,2) AS clean_price
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM listing_history h
  WHERE h.item_id = d.item_id AND strftime(h.snapshot_date, '%Y-%m-%d') = d.p_snapshot)
"""

RECONCILE_COUNTS_SQL = f"""
WITH v AS ({VALIDATED_RAW_SQL}),
r AS (SELECT v_snapshot AS snapshot_date, count(*) AS raw_rows FROM v GROUP BY 1),
c AS (SELECT snapshot_date, count(*) AS clean_rows FROM listing_history GROUP BY 1)
SELECT coalesce(r.snapshot_date, c.snapshot_date) AS snapshot_date, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(clean_rows, 0) AS clean_rows, coalesce(raw_rows, 0) - coalesce(clean_rows, 0) AS difference
FROM r FULL OUTER JOIN c ON r.snapshot_date IS NOT DISTINCT FROM c.snapshot_date
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH v AS ({VALIDATED_RAW_SQL})
SELECT v_snapshot AS snapshot_date, CAST(load_date - v_snapshot AS INTEGER) AS lag_days, count(*) AS rows,
       count(*) FILTER (WHERE reason IS NULL) AS valid_rows
FROM v WHERE v_snapshot IS NOT NULL GROUP BY 1, 2
"""

CURRENCY_AUDIT_SQL = f"""
WITH v AS ({VALIDATED_RAW_SQL})
SELECT p_currency AS currency, count(*) AS rows, count(DISTINCT p_item_id) AS items,
       {_m('v_price')} AS avg_price
FROM v WHERE reason IS NULL GROUP BY 1
"""

RAW_SQL = {
}
ALL.update(RAW_SQL)

# A text is one JSON object when it parses whole and its top-level value is an object.
_IS_OBJECT = "(CASE WHEN json_valid({x}) THEN json_type({x}) = 'OBJECT' ELSE false END)"

STAGED_LINE_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (run_id, line_no) run_id, line_no, line FROM staged_lines),
f AS (SELECT run_id, line_no, line, regexp_full_match(coalesce(line, ''), '\\s*') AS blank,
             {_IS_OBJECT.format(x='line')} AS obj FROM d),
t AS (SELECT run_id, count(*) AS all_rows FROM staged_lines GROUP BY run_id)
SELECT f.run_id, count(*) AS lines, any_value(t.all_rows) - count(*) AS repeated_lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND NOT obj) AS bad_lines,
       count(*) FILTER (WHERE obj) AS records,
       count(*) FILTER (WHERE obj AND coalesce(CASE WHEN obj THEN json_extract_string(line, '$.item_id') END, '') = '')
         AS records_without_item_id
FROM f JOIN t USING (run_id) GROUP BY f.run_id
"""

PAYLOAD_FIELD_AUDIT_SQL = f"""
WITH d AS ({DECODED_RAW_SQL}),
k AS (SELECT payload, unnest(list_distinct(json_keys(payload))) AS field FROM d WHERE is_obj)
SELECT field, count(*) AS rows,
       count(*) FILTER (WHERE json_type(payload, '$."' || field || '"') = 'NULL') AS null_rows,
       field IN ('item_id', 'listing_title', 'category', 'price', 'currency', 'shipping_cost', 'condition',
                 'seller_location', 'item_creation_date', 'snapshot_date', 'scraped_at') AS expected
FROM k GROUP BY field
"""

CROSS_CATEGORY_ITEMS_SQL = f"""
WITH v AS ({VALIDATED_RAW_SQL})
SELECT p_item_id AS item_id, v_snapshot AS snapshot_date,
       list_sort(list(DISTINCT p_category) FILTER (WHERE p_category IS NOT NULL)) AS categories,
       count(*) AS rows, arg_min_null(p_category, id) AS kept_category
FROM v WHERE reason IS NULL GROUP BY 1, 2
HAVING count(DISTINCT p_category) >= 2
"""

ALL.update(
    {
    }
)

CATEGORY_SHARE_TREND_SQL = """
SELECT snapshot_date, category, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date)::DOUBLE AS share
FROM listing_history GROUP BY snapshot_date, category
"""

ALL["category_share_trend"] = CATEGORY_SHARE_TREND_SQL

PRICE_ENDING_MIX_SQL = """
WITH p AS (
  SELECT category,
         CASE CAST(abs(price) * 100 AS BIGINT) % 100 WHEN 99 THEN '.99' WHEN 95 THEN '.95' WHEN 0 THEN '.00'
              ELSE 'other' END AS ending
  FROM listing_history WHERE price IS NOT NULL)
SELECT category, ending, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY category)::DOUBLE AS share
FROM p GROUP BY category, ending
"""

# Means and their gap in integer cents: a / b rounded half away from zero is
# sign(a) * sign(b) * ((2 * |a| + |b|) // (2 * |b|)).
_ROUND_DIV = "(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"

SELLER_COUNTRY_PRICE_GAP_SQL = f"""
WITH g AS (
  SELECT category, snapshot_date, seller_location, count(*) AS listings,
         sum(CAST(price * 100 AS BIGINT))::HUGEINT AS s, count(price)::HUGEINT AS n
  FROM listing_history GROUP BY category, snapshot_date, seller_location),
c AS (SELECT *, sum(s) OVER w AS cs, sum(n) OVER w AS cn FROM g
      WINDOW w AS (PARTITION BY category, snapshot_date))
SELECT category, snapshot_date, seller_location, listings,
       CASE WHEN n > 0 THEN ({_ROUND_DIV.format(a='s', b='n')})::DECIMAL(18,0) * 0.01 END::DECIMAL(18,2) AS avg_price,
       CASE WHEN cn > 0 THEN ({_ROUND_DIV.format(a='cs', b='cn')})::DECIMAL(18,0) * 0.01 END::DECIMAL(18,2)
         AS category_avg_price,
       CASE WHEN n > 0 AND cn > 0 THEN ({_ROUND_DIV.format(a='(s * cn - cs * n)', b='(n * cn)')})::DECIMAL(18,0) * 0.01
       END::DECIMAL(18,2) AS price_gap
FROM c
"""

ALL["price_ending_mix"] = PRICE_ENDING_MIX_SQL
ALL["seller_country_price_gap"] = SELLER_COUNTRY_PRICE_GAP_SQL

RELIST_PRICE_CHANGES_SQL = """
WITH d AS (
  SELECT item_id, snapshot_date, arg_min_null(price, id) AS price, arg_min_null(category, id) AS category
  FROM listing_history GROUP BY item_id, snapshot_date),
i AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date) AS INTEGER) AS island
      FROM d),
r AS (SELECT item_id, min(snapshot_date) AS run_start, max(snapshot_date) AS run_end,
             arg_min_null(price, snapshot_date) AS start_price, arg_max_null(price, snapshot_date) AS end_price,
             arg_min_null(category, snapshot_date) AS start_category
      FROM i GROUP BY item_id, island),
p AS (SELECT *, lead(run_start) OVER w AS back_date, lead(start_price) OVER w AS price_after,
             lead(start_category) OVER w AS next_category
      FROM r WINDOW w AS (PARTITION BY item_id ORDER BY run_start))
SELECT item_id, next_category AS category, run_end AS gone_after, back_date,
       CAST(back_date - run_end - 1 AS INTEGER) AS gap_days, end_price AS price_before, price_after,
       CAST(price_after - end_price AS DECIMAL(18,2)) AS change,
       CASE WHEN end_price = 0 THEN NULL ELSE
         (sign(CAST((price_after - end_price) * 100 AS BIGINT)) * sign(CAST(end_price * 100 AS BIGINT))
          * ((20000 * abs(CAST((price_after - end_price) * 100 AS BIGINT)) + abs(CAST(end_price * 100 AS BIGINT)))
             // (2 * abs(CAST(end_price * 100 AS BIGINT)))))::DECIMAL(18,0) * 0.01 END::DECIMAL(18,2) AS pct_change
FROM p WHERE back_date IS NOT NULL
"""

ALL["relist_price_changes"] = RELIST_PRICE_CHANGES_SQL

LISTING_SURVIVAL_SQL = """
WITH i AS (
  SELECT item_id, min(snapshot_date) AS first, max(snapshot_date) AS last,
         arg_min(struct_pack(c := category, b := price_bucket), struct_pack(d := snapshot_date, i := id)) AS g
  FROM listing_history GROUP BY item_id),
e AS (SELECT g.c AS category, g.b AS price_bucket, last - first AS days,
             last < (SELECT max(snapshot_date) FROM listing_history) AS gone FROM i),
r AS (SELECT a.category, a.price_bucket, a.days, count(*) FILTER (b.days >= a.days) AS at_risk,
             count(*) FILTER (b.days = a.days AND b.gone) AS gone
      FROM (SELECT DISTINCT category, price_bucket, days FROM e WHERE gone) a
      JOIN e b ON a.category IS NOT DISTINCT FROM b.category AND a.price_bucket IS NOT DISTINCT FROM b.price_bucket
      GROUP BY ALL)
SELECT category, price_bucket, CAST(days AS INTEGER) AS days, at_risk, gone,
       (SELECT product(1 - s.gone / s.at_risk) FROM r s
        WHERE s.category IS NOT DISTINCT FROM r.category AND s.price_bucket IS NOT DISTINCT FROM r.price_bucket
          AND s.days <= r.days) AS survival
FROM r
"""

PRICE_SHIFT_DRIVERS_SQL = """
WITH h AS (
  SELECT DISTINCT ON (item_id, snapshot_date) item_id, snapshot_date, category, price
  FROM listing_history ORDER BY item_id, snapshot_date, id),
p AS (SELECT coalesce(category, chr(1)) AS g, category, item_id, snapshot_date AS t, price FROM h WHERE price IS NOT NULL),
d AS (SELECT g, t, lag(t) OVER (PARTITION BY g ORDER BY t) AS s FROM (SELECT DISTINCT g, t FROM p)),
b AS (SELECT d.g, d.t, d.s, n.price AS now, o.price AS before
      FROM d JOIN p n ON n.g = d.g AND n.t = d.t LEFT JOIN p o ON o.g = d.g AND o.t = d.s AND o.item_id = n.item_id
      WHERE d.s IS NOT NULL),
o AS (SELECT g, t, count(*) AS n, avg(price::DOUBLE) AS m FROM p GROUP BY g, t)
SELECT nullif(b.g, chr(1)) AS category, b.t AS snapshot_date, b.s AS previous_date, count(before) AS stayed_items,
       count(*) - count(before) AS new_items, any_value(o.n) - count(before) AS gone_items,
       avg(now::DOUBLE) - any_value(o.m) AS total_change,
       avg(now::DOUBLE) FILTER (before IS NOT NULL) - avg(before::DOUBLE) AS repricing_effect,
       avg(now::DOUBLE) - avg(now::DOUBLE) FILTER (before IS NOT NULL) AS new_effect,
       avg(before::DOUBLE) - any_value(o.m) AS gone_effect
FROM b JOIN o ON o.g = b.g AND o.t = b.s GROUP BY b.g, b.t, b.s
"""

PRICE_ELASTICITY_BY_BUCKET_SQL = f"""
WITH d AS ({DAILY_PRICE_CHANGE_SQL}),
m AS (SELECT category, snapshot_date AS t, pct_change::DOUBLE AS p,
             lag(snapshot_date) OVER (PARTITION BY category ORDER BY snapshot_date) AS s FROM d),
b AS (SELECT DISTINCT category, price_bucket FROM listing_history),
c AS (SELECT b.category, b.price_bucket, m.p,
        (SELECT count(*) FROM listing_history h WHERE h.category IS NOT DISTINCT FROM b.category
           AND h.price_bucket IS NOT DISTINCT FROM b.price_bucket AND h.snapshot_date = m.t) AS now,
        (SELECT count(*) FROM listing_history h WHERE h.category IS NOT DISTINCT FROM b.category
           AND h.price_bucket IS NOT DISTINCT FROM b.price_bucket AND h.snapshot_date = m.s) AS before
      FROM b LEFT JOIN m ON m.category IS NOT DISTINCT FROM b.category AND m.p IS NOT NULL)
SELECT category, price_bucket, count(*) FILTER (p > 0) AS rises, count(*) FILTER (p < 0) AS falls,
       avg(now - before) FILTER (p > 0) AS avg_change_on_rise, avg(now - before) FILTER (p < 0) AS avg_change_on_fall,
       CASE WHEN count(DISTINCT p) FILTER (before > 0) > 1
            THEN regr_slope(100.0::DOUBLE * (now - before) / before, p) FILTER (before > 0) END AS elasticity
FROM c GROUP BY category, price_bucket
"""

COMPARABLE_LISTING_PRICES_SQL = """
WITH i AS (
  SELECT DISTINCT ON (item_id) item_id, category, price,
         list_distinct(list_transform(regexp_extract_all(listing_title, '[\\p{L}\\p{N}]+'), lambda w: lower(w))) AS words
  FROM listing_history WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_history) ORDER BY item_id, id)
SELECT a.item_id, a.category, a.price, count(b.price) AS comparables,
       CASE WHEN a.price IS NOT NULL THEN count(*) FILTER (b.price < a.price) END AS cheaper,
       median(b.price::DOUBLE) AS median_price
FROM i a LEFT JOIN i b ON a.item_id <> b.item_id AND a.category IS NOT DISTINCT FROM b.category AND len(b.words) > 0
  AND 3 * len(list_intersect(a.words, b.words)) >= len(a.words) + len(b.words)
GROUP BY a.item_id, a.category, a.price
"""

_COMPARED = ["category", "condition", "item_creation_date", "listing_title", "price", "price_bucket", "seller_location",
             "shipping_cost", "total_price"]
_DIFFERING = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _COMPARED)

REPLAY_PREVIEW_SQL = f"""
WITH s AS (SELECT DISTINCT ON (item_id, snapshot_date) * FROM listing_history ORDER BY item_id, snapshot_date, id),
r AS ({CLEAN_LISTINGS_SQL}),
b AS (SELECT coalesce(s.item_id, r.item_id) AS item_id, coalesce(s.snapshot_date, r.snapshot_date) AS snapshot_date,
             s.id AS stored_id, r.id AS rebuilt_id, s.price AS stored_price, r.price AS rebuilt_price,
             list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS changed
      FROM s FULL JOIN r ON s.item_id = r.item_id AND s.snapshot_date = r.snapshot_date)
SELECT item_id, snapshot_date,
       CASE WHEN stored_id IS NULL THEN 'added' WHEN rebuilt_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN stored_id IS NULL OR rebuilt_id IS NULL THEN [] ELSE changed END AS changed_columns,
       stored_price, rebuilt_price
FROM b WHERE stored_id IS NULL OR rebuilt_id IS NULL OR len(changed) > 0
"""

ALL.update(
    {
        "listing_survival": LISTING_SURVIVAL_SQL,
        "price_shift_drivers": PRICE_SHIFT_DRIVERS_SQL,
        "price_elasticity_by_bucket": PRICE_ELASTICITY_BY_BUCKET_SQL,
        "comparable_listing_prices": COMPARABLE_LISTING_PRICES_SQL,
    }
)
