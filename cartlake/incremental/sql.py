"""Reference DuckDB SQL over the full feeds. Tests use it as the expected output of the incremental jobs."""

from cartlake.plans.sql import (
    GOLD_DIM_USERS,
    RUN_DATE,
    select_dim_products,
    select_dim_users,
    distinct_fetches,
    select_fact_orders,
    latest_fetch,
    unnest_cart_lines,
    round_to_cents,
    unnest_reviews,
    to_double,
    to_utc,
)


def all_versions(landing_table: str, feed_table: str) -> str:
    return f"(SELECT * FROM {distinct_fetches(feed_table)} UNION ALL BY NAME SELECT * FROM {landing_table})"


BRONZE_APPEND_PARTITION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {RUN_DATE} AS run_date, count(*) AS row_count, count(DISTINCT id) AS id_count
        FROM {source_sql} GROUP BY run_date"""
    for table, source_sql in (
        ("bronze_cart_header", distinct_fetches("cart_feed")),
        ("bronze_cart_items", unnest_cart_lines(distinct_fetches("cart_feed"))),
        ("bronze_products", distinct_fetches("product_feed")),
        ("bronze_reviews", unnest_reviews(distinct_fetches("product_feed"))),
        ("bronze_users", distinct_fetches("user_feed")),
        ("bronze_user_companies", distinct_fetches("user_feed")),
        ("bronze_user_locations", distinct_fetches("user_feed")),
    )
)

_CART_VERSIONS = all_versions("landing_carts", "cart_feed")
PRODUCT_VERSIONS = all_versions("landing_products", "product_feed")

BRONZE_SNAPSHOT_AS_OF = f"""
    WITH visible AS (
        SELECT *, coalesce({RUN_DATE}, 20251231) AS run_date FROM {_CART_VERSIONS} WHERE run_date <= 20260115)
    SELECT id AS cart_id, run_date, fetch_seq, userId AS user_id, discountedTotal, coalesce(len(products), 0) AS lines,
           coalesce(list_sum([try_cast(line.quantity AS INT) FOR line IN products]), 0)::BIGINT AS units
    FROM {latest_fetch("visible")}"""

DIM_USERS_UPSERT = f"""
    WITH after AS ({select_dim_users(latest_fetch(all_versions("landing_users", "user_feed")), ", fetch_seq")}),
    same AS (SELECT * EXCLUDE (fetch_seq) FROM after INTERSECT {GOLD_DIM_USERS})
    SELECT *, CASE WHEN user_id NOT IN (SELECT id FROM landing_users) THEN 'inserted'
                   WHEN user_id IN (SELECT user_id FROM same) THEN 'unchanged' ELSE 'updated' END AS change_kind
    FROM after"""

DIM_PRODUCTS_UPSERT = select_dim_products(latest_fetch(PRODUCT_VERSIONS), ", fetch_seq")

FACT_ORDERS_MERGE = select_fact_orders(latest_fetch(_CART_VERSIONS), ", fetch_seq")

LATE_PRODUCT_BACKFILL = f"""
    SELECT c.id AS cart_id, line_no, userId AS user_id, line.id AS product_id, line.quantity AS quantity,
           line.discountedTotal AS discounted_total, category, brand, {to_utc("landed_at")} AS released_at
    FROM {unnest_cart_lines()} c
    LEFT JOIN (SELECT DISTINCT ON (id) * FROM product_feed ORDER BY id, landed_at, fetch_seq) p ON p.id = line.id
    WHERE userId IS NOT NULL AND line.id IS NOT NULL AND line.id NOT IN (SELECT id FROM landing_products)"""

PRODUCT_CHANGE_HISTORY = f"""
    WITH openings AS (
        SELECT id, fetch_seq, price, category, brand, {to_utc("fetched_at")} AS valid_from FROM {PRODUCT_VERSIONS}
        WINDOW own AS (PARTITION BY id ORDER BY fetch_seq NULLS FIRST)
        QUALIFY row_number() OVER own = 1 OR price IS DISTINCT FROM lag(price) OVER own
             OR category IS DISTINCT FROM lag(category) OVER own OR brand IS DISTINCT FROM lag(brand) OVER own)
    SELECT id AS product_id, (row_number() OVER own)::INT AS period_no, price, category, brand, valid_from,
           lead(valid_from) OVER own AS valid_to, lead(id) OVER own IS NULL AS is_current
    FROM openings WINDOW own AS (PARTITION BY id ORDER BY fetch_seq NULLS FIRST)"""

CART_PRICE_AS_OF = f"""
    WITH prices AS (
        SELECT DISTINCT ON (id, fetched_at) id, fetched_at, price FROM product_feed
        ORDER BY id, fetched_at, fetch_seq DESC)
    SELECT c.fetch_seq, line_no, c.id AS cart_id, line.id AS product_id, line.price AS price,
           CASE WHEN f.id IS NOT NULL THEN f.price ELSE l.price END AS list_price,
           CASE WHEN f.id IS NOT NULL THEN 'feed' WHEN l.id IS NOT NULL THEN 'landing' ELSE 'none' END AS price_source,
           coalesce(abs(line.price - list_price) > 0.005, false) AS mismatch
    FROM {unnest_cart_lines(distinct_fetches("cart_feed"))} c
    ASOF LEFT JOIN prices f ON f.id = line.id AND f.fetched_at <= c.fetched_at
    LEFT JOIN landing_products l ON l.id = line.id"""


def _latest_versions_sql(landing_table: str, feed_table: str, cut_off: str) -> str:
    versions = f"(FROM {feed_table} WHERE {to_utc('landed_at')} < TIMESTAMP '{cut_off}' UNION ALL BY NAME FROM {landing_table})"
    return latest_fetch(versions)


LAKEHOUSE_INCREMENTAL = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, p.category, u.address.country AS country, count(*) AS lines,
               count(DISTINCT c.id) AS carts, count(*) FILTER (len(p.reviews) > 0) AS reviewed_lines,
               {to_double(f"coalesce(sum({round_to_cents('line.discountedTotal')}), 0)")} AS net
        FROM {unnest_cart_lines(_latest_versions_sql("landing_carts", "cart_feed", cut_off))} c
        JOIN {_latest_versions_sql("landing_products", "product_feed", cut_off)} p ON p.id = line.id
        LEFT JOIN {_latest_versions_sql("landing_users", "user_feed", cut_off)} u ON u.id = c.userId
        WHERE c.userId IS NOT NULL GROUP BY p.category, u.address.country"""
    for run_no, cut_off in enumerate(
        ["-infinity", "2026-01-11", "2026-01-21", "infinity"]
    )
)
