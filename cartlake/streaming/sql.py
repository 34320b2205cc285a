"""Reference DuckDB SQL that computes each stream's final result in batch. Tests compare the queries against it."""

from cartlake.incremental.sql import PRODUCT_VERSIONS
from cartlake.plans.sql import (
    ITEM_COLUMNS,
    LANDED_DOCUMENTS,
    RUN_DATE,
    distinct_fetches,
    select_fact_orders,
    latest_fetch,
    unnest_cart_lines,
    round_to_cents,
    to_utc,
)
from cartlake.reports.sql import GROSS, NET, UNITS

STREAM_RESPONSES_TO_LANDING = f"""
    SELECT entity, id, fetch_seq, {to_utc("fetched_at")} AS fetched_at, check_value, versions FROM ({LANDED_DOCUMENTS})"""

STREAM_CARTS_TO_BRONZE = f"""
    SELECT fetch_seq, line_no, {RUN_DATE} AS run_date, {ITEM_COLUMNS} FROM {unnest_cart_lines(distinct_fetches("cart_feed"))}"""

STREAM_MASKED_PROFILES = f"""
    SELECT id AS user_id, fetch_seq, versions, firstName AS first_name, lastName AS last_name,
           sha256(email) AS email_address, sha256(phone) AS phone_number, sha256(ip) AS ip_address,
           company.name AS company_name, company.title AS job_title, address.city AS home_city,
           address.country AS country
    FROM {latest_fetch("user_feed")}
    JOIN (SELECT id, count(DISTINCT fetch_seq) AS versions FROM user_feed GROUP BY id) USING (id)"""

STREAM_HOURLY_CARTS = f"""
    SELECT date_trunc('hour', {to_utc("fetched_at")}) AS hour_start, count(*) AS documents, count(DISTINCT id) AS carts,
           count(DISTINCT userId) AS shoppers, {NET} AS cart_value,
           count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_documents
    FROM (SELECT *, {round_to_cents("discountedTotal")} AS paid FROM {distinct_fetches("cart_feed")}) GROUP BY hour_start"""

STREAM_CATEGORY_REVENUE = f"""
    SELECT category, count(*) AS lines, count(DISTINCT cart_id) AS carts, {UNITS} AS units, {GROSS} AS gross,
           {NET} AS net
    FROM (SELECT *, quantity AS sold, coalesce({round_to_cents("line_total")}, 0) AS listed, {round_to_cents("discounted_total")} AS paid
          FROM ({select_fact_orders(latest_fetch("cart_feed"))}))
    GROUP BY category"""

STREAM_STOCK_ALERTS = f"""
    SELECT id AS product_id, fetch_seq, {to_utc("fetched_at")} AS fetched_at,
           CASE WHEN stock > 0 THEN 'restocked' ELSE 'sold_out' END AS alert,
           lag(stock) OVER (PARTITION BY id ORDER BY fetch_seq NULLS FIRST) AS previous_stock, stock
    FROM {PRODUCT_VERSIONS} WHERE stock IS NOT NULL QUALIFY (stock > 0) <> (previous_stock > 0)"""

STREAM_SHOPPER_SESSIONS = f"""
    WITH events AS (
        SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY userId ORDER BY fetched_at) + INTERVAL 30 MINUTE
                      AS after_pause
        FROM {distinct_fetches("cart_feed")} WHERE userId IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userId ORDER BY fetched_at) AS pauses FROM events)
    SELECT userId AS user_id, {to_utc("min(fetched_at)")} AS session_start, {to_utc("max(fetched_at)")} AS session_end,
           count(*) AS documents, count(DISTINCT id) AS carts,
           arg_max_null(discountedTotal, fetch_seq) AS last_cart_value
    FROM numbered GROUP BY userId, pauses"""
