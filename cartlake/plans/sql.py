"""Independent DuckDB SQL definitions of the layer tables over the raw tables, used as a reference in tests."""

_ISO = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds an amount half-up to cents, based on its decimal string representation."""
    return f"({amount})::VARCHAR::DECIMAL(18, 2)"


def to_double(amount: str) -> str:
    return f"(({amount}) * 100)::BIGINT / 100"


def to_utc(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def parse_iso_timestamp(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(trim({text}), '{_ISO}') THEN try_cast(trim({text}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({text}), '{_ISO}(Z|[+-]\d\d:\d\d)')
            THEN {to_utc(f"try_cast(trim({text}) AS TIMESTAMPTZ)")} END"""


def parse_ymd_date(text: str) -> str:
    return rf"CASE WHEN regexp_matches({text}, '^\s*\d{{4}}-') THEN try_cast(trim({text}) AS DATE) END"


RUN_DATE = f"strftime({to_utc('landed_at')}, '%Y%m%d')::INT"


def distinct_fetches(feed: str) -> str:
    return f"(SELECT DISTINCT ON (fetch_seq) * FROM {feed})"


def latest_fetch(feed: str) -> str:
    return f"(SELECT * FROM {feed} QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1)"


def unnest_cart_lines(carts: str = "landing_carts") -> str:
    return f"""(
        SELECT * EXCLUDE (products), unnest(products) AS line, generate_subscripts(products, 1)::INT AS line_no
        FROM {carts})"""


def unnest_reviews(products: str = "landing_products") -> str:
    return f"""(
        SELECT * EXCLUDE (reviews), unnest(reviews) AS review, generate_subscripts(reviews, 1)::INT AS review_no
        FROM {products})"""


ITEM_COLUMNS = """
    id AS cart_id, userId AS user_id, line.id AS product_id, line.title AS title, line.price AS price,
    try_cast(line.quantity AS INT) AS quantity, line.total AS line_total,
    line.discountedTotal AS discounted_total, line.discountPercentage AS discount_pct"""

REVIEW_COLUMNS = f"""
    id AS product_id, try_cast(review.rating AS INT) AS product_rating, review.comment AS comment,
    {parse_iso_timestamp("review.date")} AS review_date, review.reviewerName AS reviewer_name,
    review.reviewerEmail AS reviewer_email"""


def select_dim_users(users: str, extra: str = "") -> str:
    return f"""
        SELECT id AS user_id, firstName || ' ' || lastName AS full_name, try_cast(age AS INT) AS age, gender, role,
               company.name AS company_name, company.title AS job_title, address.city AS home_city,
               address.country AS country, address.coordinates.lat AS lat, address.coordinates.lng AS lng{extra}
        FROM {users}"""


def select_dim_products(products: str, extra: str = "") -> str:
    ratings = "[try_cast(review.rating AS INT) FOR review IN reviews]"
    return f"""
        SELECT id AS product_id, title, category, brand, price, try_cast(stock AS INT) AS quantity_in_stock,
               list_avg({ratings}) AS avg_rating, list_count({ratings})::BIGINT AS review_count,
               sku AS product_sku{extra}
        FROM {products} WHERE len(reviews) > 0"""


def select_fact_orders(carts: str, extra: str = "") -> str:
    return f"""
        SELECT c.id AS cart_id, c.userId AS user_id, p.id AS product_id,
               try_cast(c.totalProducts AS INT) AS totalproducts, try_cast(c.totalQuantity AS INT) AS totalquantity,
               line.title AS title, p.category, p.brand, try_cast(line.quantity AS INT) AS quantity,
               line.price AS price, line.discountPercentage AS discount_pct,
               line.discountedTotal AS discounted_total, c.discountedTotal AS discountedtotal,
               line.total AS line_total, c.total{extra}
        FROM {unnest_cart_lines(carts)} c JOIN landing_products p ON p.id = line.id
        WHERE c.userId IS NOT NULL"""


RESPONSES = f"""
    SELECT fetch_seq, entity, fetched_at,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                WHEN json_type(json_extract(page, entity)) IS DISTINCT FROM 'ARRAY' THEN 'no_array'
                ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN json_extract(json_extract(page, entity), '$[*]') END AS elements
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM {distinct_fetches("api_responses")})"""

DOCUMENT_ID = """
    CASE WHEN json_type(document, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(document, '$.id') AS BIGINT) END"""

RESPONSE_DOCUMENTS = f"""
    SELECT *, {DOCUMENT_ID} AS id
    FROM (SELECT fetch_seq, entity, fetched_at, unnest(elements) AS document,
                 generate_subscripts(elements, 1)::INT AS position
          FROM ({RESPONSES}))
    WHERE id IS NOT NULL"""

LANDED_DOCUMENTS = f"""
    SELECT *, count(*) OVER (PARTITION BY entity, id) AS versions, len(json_keys(document))::INT AS key_count,
           json_extract(document, CASE entity WHEN 'carts' THEN 'total' WHEN 'products' THEN 'price'
                                              WHEN 'users' THEN 'age' END) AS checked,
           CASE WHEN json_type(checked) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN checked::DOUBLE END AS check_value
    FROM ({RESPONSE_DOCUMENTS})
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY fetch_seq DESC, position DESC) = 1"""

LANDING_SPLIT_ENVELOPE = f"""
    SELECT entity, id, fetch_seq, {to_utc("fetched_at")} AS fetched_at, position, document,
           len(json_keys(document))::INT AS key_count
    FROM ({RESPONSE_DOCUMENTS})"""

LANDING_ROW_COUNTS = """
    SELECT 'carts' AS entity, count(*) AS documents FROM landing_carts
    UNION ALL SELECT 'products', count(*) FROM landing_products
    UNION ALL SELECT 'users', count(*) FROM landing_users"""

BRONZE_CART_HEADER = """
    SELECT id AS cart_id, userId AS user_id, total, discountedTotal,
           try_cast(totalProducts AS INT) AS totalProducts, try_cast(totalQuantity AS INT) AS totalQuantity
    FROM landing_carts"""

BRONZE_CART_ITEMS = f"SELECT {ITEM_COLUMNS} FROM {unnest_cart_lines()}"

BRONZE_PRODUCTS = f"""
    SELECT id AS product_id, title, category, price, discountPercentage AS discount_percentage,
           rating AS product_rating, try_cast(stock AS INT) AS quantity_in_stock, tags[1] AS tag_1, tags[2] AS tag_2,
           brand, sku AS product_sku, weight, dimensions.width AS product_width,
           dimensions.height AS product_height, dimensions.depth AS product_depth,
           warrantyInformation AS warranty_information, shippingInformation AS shipping_information,
           availabilityStatus AS availability_status, returnPolicy AS return_policy,
           try_cast(minimumOrderQuantity AS INT) AS minimum_order_quantity,
           {parse_iso_timestamp("meta.createdAt")} AS created_at, {parse_iso_timestamp("meta.updatedAt")} AS updated_at,
           meta.barcode AS bar_code, meta.qrCode AS qr_code,
           CASE WHEN images IS NOT NULL
                THEN concat('[', list_aggr([coalesce(image, 'null') FOR image IN images], 'string_agg', ', '), ']')
           END AS product_image,
           thumbnail AS product_thumbnail
    FROM landing_products"""

BRONZE_REVIEWS = f"SELECT {REVIEW_COLUMNS} FROM {unnest_reviews()}"

BRONZE_USERS = f"""
    SELECT id AS user_id, firstName AS first_name, lastName AS last_name, maidenName AS maiden_name,
           try_cast(age AS INT) AS age, gender, username AS user_name, role,
           {parse_ymd_date("birthDate")} AS birth_date, image, sha256(email) AS email_address,
           sha256(phone) AS phone_number, sha256(ip) AS ip_address, sha256(macAddress) AS mac_address,
           sha256(ssn) AS ssn, sha256(ein) AS ein, sha256(userAgent) AS user_agent, bloodGroup AS blood_group,
           height, weight, eyeColor AS eye_color, hair.color AS hair_color, hair.type AS hair_type, university,
           crypto.coin AS crypto_coin, sha256(crypto.wallet) AS crypto_wallet_hash, crypto.network AS crypto_network
    FROM landing_users"""

BRONZE_USER_COMPANIES = """
    SELECT id AS user_id, company.name AS company_name, company.title AS job_title, company.address.city AS city
    FROM landing_users"""

BRONZE_USER_LOCATIONS = """
    SELECT id AS user_id, address.city AS city, address.country AS country, address.coordinates.lat AS lat,
           address.coordinates.lng AS lng
    FROM landing_users"""

SILVER_USER_PROFILES = f"""
    SELECT u.*, c.city AS company_city, company_name, job_title, l.city AS home_city, country, lat, lng
    FROM ({BRONZE_USERS}) u
    JOIN ({BRONZE_USER_COMPANIES}) c USING (user_id)
    JOIN ({BRONZE_USER_LOCATIONS}) l USING (user_id)"""

SILVER_REVIEW_METRICS = f"""
    SELECT product_id, avg(product_rating) AS avg_rating, count(product_rating) AS review_count
    FROM ({BRONZE_REVIEWS}) GROUP BY product_id"""

SILVER_PRODUCTS = f"SELECT * FROM ({BRONZE_PRODUCTS}) JOIN ({SILVER_REVIEW_METRICS}) USING (product_id)"

SILVER_ORDERS = f"""
    SELECT product_id, h.*, i.title, i.price, quantity, line_total, discounted_total, discount_pct, category, brand
    FROM ({BRONZE_CART_HEADER}) h
    JOIN ({BRONZE_CART_ITEMS}) i USING (cart_id, user_id)
    JOIN landing_products p ON p.id = product_id"""

GOLD_DIM_USERS = select_dim_users("landing_users")
GOLD_DIM_PRODUCTS = select_dim_products("landing_products")
GOLD_FACT_ORDERS = select_fact_orders("landing_carts")

GOLD_FACT_SALES = f"""
    SELECT cart_id, user_id AS user_key, product_id AS product_key,
           {to_double(round_to_cents("discounted_total"))} AS sales_amount, quantity AS quantity_sold,
           {to_double(round_to_cents("line_total") + " - " + round_to_cents("discounted_total"))} AS discount_amount,
           totalproducts AS total_products, totalquantity AS total_quantity
    FROM ({GOLD_FACT_ORDERS})"""

MASKED_IDENTIFIERS = f"""
    SELECT user_id, email_address, phone_number, ip_address, mac_address, ssn, ein, user_agent, crypto_wallet_hash
    FROM ({BRONZE_USERS})"""
PRODUCT_FIGURES = f"""
    SELECT product_id, price, discount_percentage, product_rating, quantity_in_stock, minimum_order_quantity
    FROM ({BRONZE_PRODUCTS})"""
PRODUCT_TIMESTAMPS = (
    f"SELECT product_id, created_at, updated_at FROM ({BRONZE_PRODUCTS})"
)
PRODUCT_PACKAGING = f"""
    SELECT product_id, product_width, product_height, product_depth, bar_code, qr_code FROM ({BRONZE_PRODUCTS})"""
PRODUCT_TAGS = f"SELECT product_id, tag_1, tag_2 FROM ({BRONZE_PRODUCTS})"
PRODUCT_IMAGES = f"SELECT product_id, product_image FROM ({BRONZE_PRODUCTS})"
USER_NAMES = f"SELECT user_id, full_name FROM ({GOLD_DIM_USERS})"
