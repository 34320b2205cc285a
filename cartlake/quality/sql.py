"""DuckDB reference SQL for the data quality checks and audits on the raw tables, used to verify queries in tests."""

from cartlake.jobs.sql import PARSED_FILES
from cartlake.plans.sql import (
    GOLD_FACT_ORDERS,
    LANDED_DOCUMENTS,
    RESPONSE_DOCUMENTS,
    RESPONSES,
    RUN_DATE,
    parse_iso_timestamp,
    unnest_cart_lines,
    round_to_cents,
    unnest_reviews,
    to_utc,
    parse_ymd_date,
)
from cartlake.reports.sql import GROSS, NET, UNITS

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS occurrences
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"""
    for table, column in (
        ("landing_carts", "id"),
        ("landing_products", "sku"),
        ("landing_users", "username"),
        ("cart_dates", "cart_id"),
        ("cart_feed", "id"),
    )
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {id_column} AS record_id, count(*) AS null_rows
        FROM {table} WHERE {column} IS NULL GROUP BY {id_column}"""
    for table, id_column, columns in (
        ("landing_carts", "id", ["id", "userId", "products", "total"]),
        ("landing_products", "id", ["title", "category", "brand", "price"]),
        ("landing_users", "id", ["email", "lastName", "address.country"]),
        ("cart_dates", "cart_id", ["order_date"]),
    )
    for column in columns
)

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, {foreign_key} AS missing_id, count(*) AS occurrences
        FROM {child} WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT id FROM {parent}) GROUP BY missing_id"""
    for rule, foreign_key, child, parent in (
        ("cart_user", "userId", "landing_carts", "landing_users"),
        ("line_product", "line.id", unnest_cart_lines(), "landing_products"),
        (
            "fact_dim_product",
            "product_id",
            f"({GOLD_FACT_ORDERS})",
            "landing_products WHERE len(reviews) > 0",
        ),
        ("date_cart", "cart_id", "cart_dates", "landing_carts"),
    )
)

VALIDATE_CARTS = f"""
    WITH contents AS (
        SELECT id, count(*) AS lines, sum(line.total) AS gross, sum(line.discountedTotal) AS net,
               sum(line.quantity) AS units,
               bool_or(line.id IS NULL OR line.price IS NULL OR line.quantity IS NULL OR line.total IS NULL
                       OR line.discountPercentage IS NULL OR line.discountedTotal IS NULL) AS has_gap,
               max(abs(line.total - line.price * line.quantity)) AS total_error,
               max(abs(line.discountedTotal - line.total * (1 - line.discountPercentage / 100))) AS discount_error
        FROM {unnest_cart_lines()} GROUP BY id),
    verdicts AS (
        SELECT id AS cart_id, userId IS NULL AS no_user, lines IS NULL AS no_lines,
               has_gap OR total + discountedTotal + totalProducts + totalQuantity IS NULL AS missing_value,
               total_error > 0.015 AS line_total, discount_error > 0.015 AS line_discount,
               abs(total - coalesce(gross, 0)) > 0.015 AS cart_total,
               abs(discountedTotal - coalesce(net, 0)) > 0.015 AS cart_discounted,
               totalQuantity <> coalesce(units, 0) AS cart_quantity, totalProducts <> coalesce(lines, 0) AS cart_count
        FROM landing_carts LEFT JOIN contents USING (id))
    SELECT cart_id, name AS rule FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (cart_id))) WHERE value"""

INGEST_RESPONSE_AUDIT = f"""
    WITH usable AS (SELECT fetch_seq, count(*) AS n FROM ({RESPONSE_DOCUMENTS}) GROUP BY fetch_seq),
    won AS (SELECT fetch_seq, count(*) AS n FROM ({LANDED_DOCUMENTS}) GROUP BY fetch_seq)
    SELECT fetch_seq, entity, outcome, coalesce(len(r.elements), 0) AS elements,
           coalesce(len(r.elements), 0) - coalesce(usable.n, 0) AS rejected,
           coalesce(usable.n, 0) - coalesce(won.n, 0) AS replaced, coalesce(won.n, 0) AS landed
    FROM ({RESPONSES}) r LEFT JOIN usable USING (fetch_seq) LEFT JOIN won USING (fetch_seq)"""

LAYER_RECONCILIATION = f"""
    WITH fates AS (
        SELECT c.id AS cart_id, line.quantity AS sold, coalesce({round_to_cents("line.total")}, 0) AS listed,
               {round_to_cents("line.discountedTotal")} AS paid,
               CASE WHEN c.userId IS NULL THEN 'no_user' WHEN line.id IS NULL THEN 'no_product_id'
                    WHEN p.id IS NULL THEN 'unknown_product' WHEN u.id IS NULL THEN 'unknown_user'
                    WHEN coalesce(len(p.reviews), 0) = 0 THEN 'unreviewed_product' ELSE 'complete' END AS fate,
               c.userId IS NOT NULL AND p.id IS NOT NULL AS in_fact
        FROM {unnest_cart_lines()} c
        LEFT JOIN landing_products p ON p.id = line.id LEFT JOIN landing_users u ON u.id = c.userId)
    SELECT fate, in_fact, count(*) AS lines, count(DISTINCT cart_id) AS carts, {UNITS} AS units, {GROSS} AS gross,
           {NET} AS net
    FROM fates GROUP BY fate, in_fact"""

DATE_PARSE_AUDIT = f"""
    WITH texts(field, written) AS (
        SELECT 'createdAt', meta.createdAt FROM landing_products
        UNION ALL SELECT 'updatedAt', meta.updatedAt FROM landing_products
        UNION ALL SELECT 'reviewDate', review.date FROM {unnest_reviews()}),
    dates(field, written, instant) AS (
        SELECT *, {parse_iso_timestamp("written")} FROM texts
        UNION ALL SELECT 'birthDate', birthDate, {parse_ymd_date("birthDate")} FROM landing_users)
    SELECT field,
           CASE WHEN written IS NULL THEN 'missing' WHEN instant IS NULL THEN 'failed' ELSE 'parsed' END AS outcome,
           CASE WHEN instant IS NULL THEN written END AS bad_text, count(*) AS occurrences, min(instant) AS earliest,
           max(instant) AS latest
    FROM dates GROUP BY field, outcome, bad_text"""

PII_EXPOSURE_AUDIT = f"""
    SELECT u.id AS user_id, sha256(email) AS email_address, count(*) AS reviews, count(DISTINCT r.id) AS products,
           accounts
    FROM (SELECT id, email, count(*) OVER (PARTITION BY email) AS accounts FROM landing_users WHERE email <> '') u
    JOIN {unnest_reviews()} r ON review.reviewerEmail = email GROUP BY u.id, email, accounts"""

LABEL_VARIANTS = r"""
    SELECT name AS field, value AS spelling,
           first_value(value) OVER (PARTITION BY name, lower(trim(regexp_replace(value, '\s+', ' ', 'g')))
                                    ORDER BY count(*) DESC, value) AS usual_spelling,
           count(*) AS products
    FROM (UNPIVOT (SELECT category, brand FROM landing_products) ON category, brand)
    GROUP BY name, value QUALIFY spelling <> usual_spelling"""

FEED_DELIVERY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{entity}s' AS entity, {RUN_DATE} AS run_date, count(DISTINCT fetch_seq) AS documents,
               count(*) - documents AS repeats,
               count(DISTINCT fetch_seq) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_documents,
               floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS longest_delay_seconds
        FROM {entity}_feed GROUP BY run_date"""
    for entity in ("cart", "product", "user")
)

_NUMERIC_STATS = "min({0})::DOUBLE AS min_value, max({0})::DOUBLE AS max_value, avg({0}) AS mean_value, NULL::INT"
_TEXT_STATS = "NULL, NULL, NULL, max(length({0}))::INT"

FACT_COLUMN_PROFILE = f"WITH fact AS MATERIALIZED ({GOLD_FACT_ORDERS}) " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
               count(DISTINCT {column}) AS distinct_count, {stats_template.format(column)} AS max_length
        FROM fact"""
    for stats_template, columns in (
        (
            _NUMERIC_STATS,
            "cart_id user_id product_id totalproducts totalquantity quantity",
        ),
        (
            _NUMERIC_STATS,
            "price discount_pct discounted_total discountedtotal line_total total",
        ),
        (_TEXT_STATS, "title category brand"),
    )
    for column in columns.split()
)

LANDING_INFER_SCHEMA = rf"""
    WITH found AS (
        SELECT entity, object_key, modified_at, regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
               CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                              WHEN 'DOUBLE' THEN 'number' ELSE lower(node.type) END AS kind
        FROM (SELECT entity, object_key, modified_at, document FROM ({PARSED_FILES}) WHERE document IS NOT NULL),
             json_tree(document) node
        WHERE node.fullkey <> '$')
    SELECT entity, path, kind, count(*) AS occurrences, count(DISTINCT object_key) AS files,
           {to_utc("min(modified_at)")} AS first_seen,
           count(*) FILTER (kind <> 'null') OVER (PARTITION BY entity, path) > 1 AS mixed
    FROM found GROUP BY entity, path, kind"""
