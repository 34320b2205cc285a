"""DuckDB reference SQL over the raw tables. Tests use it to validate the exact (non-approximate) reports."""

from cartlake.plans.sql import (
    BRONZE_REVIEWS,
    GOLD_FACT_ORDERS,
    unnest_cart_lines,
    round_to_cents,
    unnest_reviews,
    to_double,
    to_utc,
)

SALES = f"""
    sales AS (
        SELECT *, coalesce(quantity, 0) AS sold, coalesce({round_to_cents("line_total")}, 0) AS listed,
               coalesce({round_to_cents("discounted_total")}, 0) AS paid
        FROM ({GOLD_FACT_ORDERS}))"""

_ORDER_TIMES = f"""
    order_times AS (
        SELECT cart_id, {to_utc("min(order_date)")} AS ordered_at, ordered_at::DATE AS order_day,
               date_trunc('month', ordered_at)::DATE AS order_month
        FROM cart_dates WHERE order_date IS NOT NULL GROUP BY cart_id)"""

DATED_SALES = f"{SALES}, {_ORDER_TIMES}, dated AS (SELECT * FROM sales JOIN order_times USING (cart_id))"

UNITS = "coalesce(sum(sold), 0)::BIGINT"
GROSS = to_double("sum(listed)")
DISCOUNT = to_double("sum(listed) - sum(paid)")
NET = to_double("coalesce(sum(paid), 0)")

SALES_BY_PRODUCT = f"""
    WITH {SALES}
    SELECT product_id, {UNITS} AS units, {GROSS} AS gross, {NET} AS net, count(DISTINCT cart_id) AS carts
    FROM sales GROUP BY product_id"""

REVENUE_BY_CATEGORY = f"""
    WITH {SALES}
    SELECT category, {UNITS} AS units, {GROSS} AS gross, {DISCOUNT} AS discount, {NET} AS net
    FROM sales GROUP BY category"""

DISCOUNT_BAND_ANALYSIS = f"""
    WITH {SALES}
    SELECT category, (floor(discount_pct / 5) * 5)::BIGINT AS band, count(*) AS lines, {UNITS} AS units,
           {GROSS} AS gross, {DISCOUNT} AS discount, {NET} AS net, {UNITS} / count(*) AS units_per_line
    FROM sales GROUP BY category, band"""

SALES_TREND = f"""
    WITH {DATED_SALES}
    SELECT grain, date_trunc(grain, order_day)::DATE AS period_start, count(DISTINCT cart_id) AS carts, {NET} AS net,
           {to_double("sum(paid) - lag(sum(paid)) OVER (PARTITION BY grain ORDER BY period_start)")} AS net_change
    FROM dated, (VALUES ('day'), ('week'), ('month')) grains(grain)
    GROUP BY grain, period_start"""

_CALENDAR = """
    calendar AS (
        SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS today FROM dated)"""

UNUSUAL_SALES_DAYS = f"""
    WITH {DATED_SALES}, {_CALENDAR},
    days AS (
        SELECT today, count(DISTINCT cart_id) AS n FROM calendar LEFT JOIN dated ON order_day = today GROUP BY today),
    compared AS (
        SELECT own.today AS order_day, own.n AS carts, median(near.n) AS usual_carts
        FROM days own JOIN days near ON abs(own.today - near.today) IN (0, 7, 14, 21) GROUP BY own.today, own.n)
    SELECT *, CASE WHEN carts > usual_carts THEN 'surge' ELSE 'slump' END AS kind FROM compared
    WHERE greatest(carts, usual_carts) >= 2 * least(carts, usual_carts)
      AND abs(carts - usual_carts) > 4 * sqrt(usual_carts + 1)"""

DAILY_SALES_DASHBOARD = f"""
    WITH {DATED_SALES}, {_CALENDAR},
    recent AS (
        SELECT *, today - order_day AS age
        FROM calendar
        LEFT JOIN (SELECT cart_id, user_id, paid, order_day, min(order_day) OVER (PARTITION BY user_id) AS first_day
                   FROM dated) ON order_day BETWEEN today - 27 AND today)
    SELECT today AS order_day, count(DISTINCT cart_id) FILTER (age = 0) AS carts,
           count(DISTINCT user_id) FILTER (age = 0) AS buyers,
           count(DISTINCT user_id) FILTER (first_day = today) AS new_buyers,
           {to_double("coalesce(sum(paid) FILTER (age = 0), 0)")} AS net, net / nullif(carts, 0) AS avg_cart_net,
           {to_double("coalesce(sum(paid) FILTER (age < 7), 0)")} AS net_7d, count(DISTINCT user_id) AS buyers_28d
    FROM recent GROUP BY today"""

SALES_CUBE = f"""
    WITH {SALES}, {_ORDER_TIMES}
    SELECT grouping(category) = 0 AS by_category, grouping(country) = 0 AS by_country,
           grouping(order_month) = 0 AS by_month, category, country, order_month, count(DISTINCT cart_id) AS carts,
           count(DISTINCT user_id) AS buyers, {UNITS} AS units, {NET} AS net
    FROM sales
    LEFT JOIN order_times USING (cart_id)
    LEFT JOIN (SELECT id AS user_id, address.country AS country FROM landing_users) USING (user_id)
    GROUP BY CUBE (category, country, order_month) HAVING count(*) > 0"""

SALES_BY_MAP_CELL = f"""
    WITH {SALES},
    placed AS (
        SELECT id, floor(lat)::INT AS cell_lat, floor(lng)::INT AS cell_lng, user_id, category, paid
        FROM (SELECT id, address.coordinates.lat AS lat, address.coordinates.lng AS lng FROM landing_users)
        LEFT JOIN sales ON user_id = id
        WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
    leaders AS (
        SELECT cell_lat, cell_lng, category AS top_category FROM placed WHERE category IS NOT NULL
        GROUP BY cell_lat, cell_lng, category
        QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lng ORDER BY sum(paid) DESC, category) = 1)
    SELECT cell_lat, cell_lng, count(DISTINCT id) AS users, count(DISTINCT user_id) AS buyers, {NET} AS net,
           top_category
    FROM placed LEFT JOIN leaders USING (cell_lat, cell_lng) GROUP BY cell_lat, cell_lng, top_category"""

TOP_CUSTOMERS = f"""
    WITH {SALES}
    SELECT (row_number() OVER (ORDER BY sum(paid) DESC, user_id))::INT AS rank, user_id,
           firstName || ' ' || lastName AS full_name, address.country AS country, count(DISTINCT cart_id) AS carts,
           {NET} AS net
    FROM sales JOIN landing_users ON id = user_id GROUP BY user_id, full_name, country QUALIFY rank <= 25"""

CUSTOMER_ORDER_HISTORY = f"""
    WITH {DATED_SALES}
    SELECT cart_id, user_id, ordered_at, row_number() OVER own AS order_no,
           (epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER own)) // 1000000 AS gap_seconds, {NET} AS net,
           {to_double("sum(sum(paid)) OVER own")} AS lifetime_net
    FROM dated GROUP BY cart_id, user_id, ordered_at
    WINDOW own AS (PARTITION BY user_id ORDER BY ordered_at, cart_id)"""

CUSTOMER_RFM_SCORES = f"""
    WITH {DATED_SALES},
    buyers AS (
        SELECT user_id, (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
               count(DISTINCT cart_id) AS carts, {NET} AS net
        FROM dated GROUP BY user_id)
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY carts) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT AS m_score
    FROM buyers"""

COHORT_RETENTION = f"""
    WITH {DATED_SALES},
    members AS (SELECT *, min(order_month) OVER (PARTITION BY user_id) AS cohort_month FROM dated),
    sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY cohort_month)
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
           count(DISTINCT user_id) AS buyers, buyers / cohort_size AS retention, {NET} AS net
    FROM members JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

SALES_BY_DEMOGRAPHICS = f"""
    WITH {SALES},
    spend AS (SELECT user_id, count(DISTINCT cart_id) AS own_carts, sum(paid) AS paid FROM sales GROUP BY user_id)
    SELECT gender, CASE WHEN age BETWEEN 0 AND 120 THEN age // 10 * 10 END::INT AS age_band, count(*) AS users,
           count(user_id) AS buyers, coalesce(sum(own_carts), 0)::BIGINT AS carts, {NET} AS net,
           median((paid * 100)::BIGINT) / 100 AS median_buyer_net
    FROM landing_users LEFT JOIN spend ON user_id = id GROUP BY gender, age_band"""

LINKED_ACCOUNTS = """
    WITH RECURSIVE
    holdings AS (UNPIVOT (SELECT id, email, phone, macAddress FROM landing_users) ON email, phone, macAddress),
    spokes AS (SELECT id, min(id) OVER (PARTITION BY name, value) AS hub FROM holdings WHERE value <> ''),
    links AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
    reached(user_id, origin) AS (
        SELECT id, id FROM landing_users
        UNION
        SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b)
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY user_id"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    WITH {SALES}
    SELECT p.category, (row_number() OVER (PARTITION BY p.category ORDER BY sum(paid) DESC, product_id))::INT AS rank,
           product_id, p.title, {UNITS} AS units, {NET} AS net,
           (sum(paid) * 100)::BIGINT / nullif((sum(sum(paid)) OVER (PARTITION BY p.category) * 100)::BIGINT, 0)
               AS category_share
    FROM sales JOIN landing_products p ON id = product_id
    GROUP BY p.category, product_id, p.title QUALIFY rank <= 5"""

PRODUCT_REVENUE_PARETO = f"""
    WITH {SALES},
    earners AS (SELECT product_id, (sum(paid) * 100)::BIGINT AS own FROM sales GROUP BY product_id HAVING own > 0),
    ranked AS (
        SELECT *, row_number() OVER best AS rank, sum(own) OVER best AS so_far, sum(own) OVER () AS whole
        FROM earners WINDOW best AS (ORDER BY own DESC, product_id))
    SELECT product_id, rank, own / 100 AS net, so_far / whole AS cumulative_share,
           CASE WHEN so_far - own < 0.80 * whole THEN 'A' WHEN so_far - own < 0.95 * whole THEN 'B' ELSE 'C' END
               AS abc_class
    FROM ranked"""

STOCK_COVER = f"""
    WITH {DATED_SALES}
    SELECT id AS product_id, stock AS quantity_in_stock,
           coalesce(sum(sold) FILTER (order_day > (SELECT max(order_day) - 30 FROM dated)), 0)::BIGINT AS units_30d,
           max(order_day) AS last_sold,
           CASE WHEN stock > 0 AND units_30d > 0 THEN 30 * stock::DOUBLE / units_30d END AS days_of_cover,
           CASE WHEN stock IS NULL THEN 'unknown' WHEN stock <= 0 THEN 'sold_out' WHEN units_30d <= 0 THEN 'idle'
                ELSE 'selling' END AS stock_state
    FROM landing_products LEFT JOIN dated ON dated.product_id = id GROUP BY id, stock"""

PRODUCT_RATING_ANALYSIS = f"""
    SELECT category, brand, count(DISTINCT id) AS products, count(product_rating) AS reviews,
           avg(product_rating) AS mean_rating, min(own_mean) AS lowest_rating, max(own_mean) AS highest_rating
    FROM (SELECT *, avg(product_rating) OVER (PARTITION BY product_id) AS own_mean FROM ({BRONZE_REVIEWS}))
    JOIN landing_products ON id = product_id GROUP BY category, brand"""

REVIEW_RATING_TREND = f"""
    SELECT category, date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
           count(*) FILTER (product_rating <= 2) AS low_reviews, count(*) FILTER (product_rating >= 4) AS high_reviews,
           avg(product_rating) AS avg_rating,
           sum(sum(product_rating)) OVER so_far / sum(count(*)) OVER so_far AS running_avg_rating
    FROM ({BRONZE_REVIEWS}) JOIN landing_products ON id = product_id
    WHERE product_rating IS NOT NULL AND review_date IS NOT NULL
    GROUP BY category, review_month WINDOW so_far AS (PARTITION BY category ORDER BY review_month)"""

VERIFIED_PURCHASE_RATINGS = f"""
    WITH members AS (SELECT id, email FROM landing_users WHERE email <> ''),
    purchases AS (SELECT email, line.id AS bought FROM {unnest_cart_lines()} c JOIN members ON members.id = c.userId),
    sorted_reviews AS (
        SELECT r.id AS product_id, try_cast(review.rating AS INT) AS stars,
               CASE WHEN EXISTS (FROM purchases WHERE email = review.reviewerEmail AND bought = r.id) THEN 'buyer'
                    WHEN review.reviewerEmail IN (SELECT email FROM members) THEN 'member'
                    ELSE 'visitor' END AS reviewer_kind
        FROM {unnest_reviews()} r)
    SELECT product_id, reviewer_kind, count(*) AS reviews, avg(stars) AS avg_rating
    FROM sorted_reviews GROUP BY product_id, reviewer_kind"""

_BASKETS = f"""
    {SALES}, members AS (SELECT DISTINCT cart_id, product_id FROM sales),
    overall AS (SELECT count(DISTINCT cart_id) AS n FROM members)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH {_BASKETS}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together, a.baskets AS baskets_a,
           b.baskets AS baskets_b, together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
           together * n / (baskets_a * baskets_b) AS lift
    FROM counted a JOIN counted b ON a.cart_id = b.cart_id AND a.product_id < b.product_id, overall
    GROUP BY product_a, product_b, baskets_a, baskets_b, n HAVING together >= 3"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE {_BASKETS},
    found(cart_id, ids, highest) AS (
        SELECT cart_id, [product_id], product_id FROM members, overall
        QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(10, n / 1000)
        UNION ALL
        SELECT f.cart_id, list_append(ids, product_id), product_id
        FROM found f JOIN members m ON m.cart_id = f.cart_id AND product_id > highest, overall
        QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(10, n / 1000))
    SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
           count(*) / n AS support
    FROM found, overall WHERE len(ids) > 1 GROUP BY ids, n"""
