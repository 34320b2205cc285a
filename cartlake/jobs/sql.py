"""DuckDB reference queries over the raw tables, used by tests as the expected output of the batch jobs."""

from cartlake.plans.sql import (
    DOCUMENT_ID,
    LANDED_DOCUMENTS,
    RUN_DATE,
    distinct_fetches,
    round_to_cents,
    to_double,
)

SOURCE_TO_LANDING = f"SELECT entity, id, fetch_seq, document, key_count, check_value FROM ({LANDED_DOCUMENTS})"

LANDING_WRITE_JSON = f"SELECT entity, id, key_count FROM ({LANDED_DOCUMENTS})"

PARSED_FILES = f"""
    SELECT *, {DOCUMENT_ID} AS id
    FROM (SELECT *, CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body::JSON END
                        AS document
          FROM landing_files)"""


def _extract_by_entity_sql(products: str, users: str, carts: str) -> str:
    path = f"CASE entity WHEN 'products' THEN '$.{products}' WHEN 'users' THEN '$.{users}' ELSE '$.{carts}' END"
    return f"json_extract_string(readable, {path})"


LANDING_READ_JSON = f"""
    SELECT object_key, entity,
           CASE WHEN document IS NULL THEN 'malformed' WHEN id IS NULL THEN 'no_id' ELSE 'ok' END AS outcome, id,
           {_extract_by_entity_sql("title", "username", "products[0].title")} AS label,
           try_cast({_extract_by_entity_sql("price", "age", "total")} AS DOUBLE) AS amount,
           try_cast({_extract_by_entity_sql("dimensions.width", "company.address.coordinates.lat", "products[0].price")} AS DOUBLE)
               AS nested_value,
           CASE WHEN entity <> 'users' THEN json_array_length({_extract_by_entity_sql("reviews", "id", "products")}) END::INT
               AS children
    FROM (SELECT * EXCLUDE (id), own_id AS id, CASE WHEN own_id IS NOT NULL THEN document END AS readable
          FROM (SELECT *, try_cast(regexp_extract(document ->> 'id', '^-?(0|[1-9][0-9]*)$') AS BIGINT) AS own_id
                FROM ({PARSED_FILES})))"""

LANDING_COMPACTION = f"""
    SELECT entity, id, object_key, count(*) OVER (PARTITION BY entity, id) AS copies, document,
           len(json_keys(document))::INT AS key_count
    FROM ({PARSED_FILES}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY modified_at DESC, object_key DESC) = 1"""

LANDING_INFERRED_LOAD = rf"""
    WITH nodes AS (
        SELECT entity, documents, regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS path, node.type AS kind,
               CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN node.value::DOUBLE END AS number
        FROM (SELECT entity, document, count(*) OVER (PARTITION BY entity) AS documents
              FROM ({PARSED_FILES}) WHERE document IS NOT NULL), json_tree(document) node
        WHERE node.fullkey <> '$' AND node.type <> 'NULL'),
    fields AS (
        SELECT entity, path, documents, count(*) AS value_count, min(number) AS lowest, max(number) AS highest,
               CASE WHEN count(number) = count(*) THEN IF(bool_or(kind = 'DOUBLE'), 'double', 'integer')
                    WHEN min(kind) = max(kind) AND min(kind) <> 'VARCHAR' THEN lower(min(kind))
                    ELSE 'string' END AS data_type
        FROM nodes GROUP BY entity, path, documents)
    SELECT entity, path, data_type, documents, value_count, IF(data_type = 'string', NULL, lowest) AS min_value,
           IF(data_type = 'string', NULL, highest) AS max_value
    FROM fields leaf
    WHERE data_type NOT IN ('object', 'array') AND NOT EXISTS (
        FROM fields above WHERE above.entity = leaf.entity AND above.data_type = 'string'
            AND (starts_with(leaf.path, above.path || '.') OR starts_with(leaf.path, above.path || '[]')))"""

LAKEHOUSE_REFRESH = f"""
    WITH landed AS ({LANDED_DOCUMENTS}),
    lines AS (
        SELECT id AS cart_id, json_extract_string(document, 'userId')::BIGINT AS user_id,
               unnest(json_extract(document, '$.products[*]')) AS line
        FROM landed WHERE entity = 'carts' AND user_id IS NOT NULL)
    SELECT json_extract_string(p.document, 'category') AS category,
           json_extract_string(u.document, '$.address.country') AS country, count(*) AS lines,
           count(DISTINCT cart_id) AS carts,
           count(*) FILTER (json_array_length(p.document, 'reviews') > 0) AS reviewed_lines,
           coalesce(sum(try_cast(json_extract_string(line, 'quantity') AS INT)), 0)::BIGINT AS units,
           coalesce(sum({round_to_cents("json_extract_string(line, 'discountedTotal')")}) * 100, 0)::BIGINT / 100 AS net
    FROM lines
    JOIN landed p ON p.entity = 'products' AND p.id = json_extract_string(line, 'id')::BIGINT
    LEFT JOIN landed u ON u.entity = 'users' AND u.id = user_id
    GROUP BY category, country"""

CATALOG_EXTERNAL_TABLE = f"""
    SELECT {RUN_DATE} AS run_date, count(*) AS row_count, count(DISTINCT id) AS carts,
           count(DISTINCT userId) AS users, {to_double(f"coalesce(sum({round_to_cents('discountedTotal')}), 0)")} AS net
    FROM {distinct_fetches("cart_feed")} GROUP BY run_date"""

MODEL_UNION_ALL = (
    "SELECT userId AS id FROM landing_carts UNION ALL SELECT userId FROM cart_feed"
)

MODEL_FILTER_VIEW = f"SELECT id FROM ({MODEL_UNION_ALL}) WHERE id = 1"

SQL_MODELS_BUILD = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{test}' AS test, '{stored_as}' AS stored_as,
               (SELECT count(*) FROM ({model_sql})) AS row_count, count(*) AS failures, count(*) = 0 AS passed
        FROM (SELECT id FROM ({model_sql}) {failure_clause})"""
    for model, stored_as, model_sql in (
        ("first_model", "table", MODEL_UNION_ALL),
        ("second_model", "view", MODEL_FILTER_VIEW),
    )
    for test, failure_clause in (
        ("unique", "WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"),
        ("not_null", "WHERE id IS NULL"),
    )
)
