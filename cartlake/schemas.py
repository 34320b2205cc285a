"""Spark DDL schemas for the source documents and the tables in each layer.

Explicit schemas avoid a schema inference pass and keep empty tables readable.
"""

_ADDRESS = """STRUCT<
    address: STRING, city: STRING, state: STRING, stateCode: STRING, postalCode: STRING,
    coordinates: STRUCT<lat: DOUBLE, lng: DOUBLE>, country: STRING>"""

CART = """
    id BIGINT,
    products ARRAY<STRUCT<
        id: BIGINT, title: STRING, price: DOUBLE, quantity: BIGINT, total: DOUBLE,
        discountPercentage: DOUBLE, discountedTotal: DOUBLE, thumbnail: STRING>>,
    total DOUBLE, discountedTotal DOUBLE, userId BIGINT, totalProducts BIGINT, totalQuantity BIGINT"""

PRODUCT = """
    id BIGINT, title STRING, description STRING, category STRING, price DOUBLE, discountPercentage DOUBLE,
    rating DOUBLE, stock BIGINT, tags ARRAY<STRING>, brand STRING, sku STRING, weight DOUBLE,
    dimensions STRUCT<width: DOUBLE, height: DOUBLE, depth: DOUBLE>,
    warrantyInformation STRING, shippingInformation STRING, availabilityStatus STRING,
    reviews ARRAY<STRUCT<
        rating: BIGINT, comment: STRING, date: STRING, reviewerName: STRING, reviewerEmail: STRING>>,
    returnPolicy STRING, minimumOrderQuantity BIGINT,
    meta STRUCT<createdAt: STRING, updatedAt: STRING, barcode: STRING, qrCode: STRING>,
    images ARRAY<STRING>, thumbnail STRING"""

USER = f"""
    id BIGINT, firstName STRING, lastName STRING, maidenName STRING, age BIGINT, gender STRING, email STRING,
    phone STRING, username STRING, password STRING, birthDate STRING, image STRING, bloodGroup STRING,
    height DOUBLE, weight DOUBLE, eyeColor STRING, hair STRUCT<color: STRING, type: STRING>, ip STRING,
    address {_ADDRESS},
    macAddress STRING, university STRING,
    bank STRUCT<cardExpire: STRING, cardNumber: STRING, cardType: STRING, currency: STRING, iban: STRING>,
    company STRUCT<department: STRING, name: STRING, title: STRING, address: {_ADDRESS}>,
    ein STRING, ssn STRING, userAgent STRING, crypto STRUCT<coin: STRING, wallet: STRING, network: STRING>,
    role STRING"""

DOCUMENTS = {"carts": CART, "products": PRODUCT, "users": USER}
ENTITIES = tuple(DOCUMENTS)

_DELIVERY_METADATA = "fetch_seq BIGINT, fetched_at TIMESTAMP, landed_at TIMESTAMP"

RAW = {
    "landing_carts": CART,
    "landing_products": PRODUCT,
    "landing_users": USER,
    "cart_feed": f"{_DELIVERY_METADATA}, {CART}",
    "product_feed": f"{_DELIVERY_METADATA}, {PRODUCT}",
    "user_feed": f"{_DELIVERY_METADATA}, {USER}",
    "cart_dates": "cart_id BIGINT, order_date TIMESTAMP",
    "api_responses": "fetch_seq BIGINT, entity STRING, fetched_at TIMESTAMP, status INT, body STRING",
    "landing_files": "object_key STRING, entity STRING, modified_at TIMESTAMP, body STRING",
    "product_reviews": "review_id BIGINT, product_id BIGINT, rating BIGINT, comment STRING",
}

BRONZE = {
    "bronze_cart_header": """
        cart_id BIGINT, user_id BIGINT, total DOUBLE, discountedTotal DOUBLE, totalProducts INT,
        totalQuantity INT""",
    "bronze_cart_items": """
        cart_id BIGINT, user_id BIGINT, product_id BIGINT, title STRING, price DOUBLE, quantity INT,
        line_total DOUBLE, discounted_total DOUBLE, discount_pct DOUBLE""",
    "bronze_products": """
        product_id BIGINT, title STRING, category STRING, price DOUBLE, discount_percentage DOUBLE,
        product_rating DOUBLE, quantity_in_stock INT, tag_1 STRING, tag_2 STRING, brand STRING,
        product_sku STRING, weight DOUBLE, product_width DOUBLE, product_height DOUBLE, product_depth DOUBLE,
        warranty_information STRING, shipping_information STRING, availability_status STRING,
        return_policy STRING, minimum_order_quantity INT, created_at TIMESTAMP, updated_at TIMESTAMP,
        bar_code STRING, qr_code STRING, product_image STRING, product_thumbnail STRING""",
    "bronze_reviews": """
        product_id BIGINT, product_rating INT, comment STRING, review_date TIMESTAMP, reviewer_name STRING,
        reviewer_email STRING""",
    "bronze_users": """
        user_id BIGINT, first_name STRING, last_name STRING, maiden_name STRING, age INT, gender STRING,
        user_name STRING, role STRING, birth_date DATE, image STRING, email_address STRING,
        phone_number STRING, ip_address STRING, mac_address STRING, ssn STRING, ein STRING, user_agent STRING,
        blood_group STRING, height DOUBLE, weight DOUBLE, eye_color STRING, hair_color STRING,
        hair_type STRING, university STRING, crypto_coin STRING, crypto_wallet_hash STRING,
        crypto_network STRING""",
    "bronze_user_companies": "user_id BIGINT, company_name STRING, job_title STRING, city STRING",
    "bronze_user_locations": "user_id BIGINT, city STRING, country STRING, lat DOUBLE, lng DOUBLE",
}

# Flags masked reviews so that a hashed email is never mistaken for a raw address and hashed again.
EMAIL_MASKED = "email_masked"
FLAGGED_REVIEWS = f"{BRONZE['bronze_reviews']}, {EMAIL_MASKED} BOOLEAN"

# Bucketing column of bucketed bronze tables; see `sources.buckets`.
BUCKET = "_bucket"

SILVER = {
    "silver_user_profiles": f"""{BRONZE["bronze_users"]},
        company_city STRING, company_name STRING, job_title STRING, home_city STRING, country STRING,
        lat DOUBLE, lng DOUBLE""",
    "silver_products": f"{BRONZE['bronze_products']}, avg_rating DOUBLE, review_count BIGINT",
    "silver_orders": """
        product_id BIGINT, cart_id BIGINT, user_id BIGINT, total DOUBLE, discountedTotal DOUBLE,
        totalProducts INT, totalQuantity INT, title STRING, price DOUBLE, quantity INT, line_total DOUBLE,
        discounted_total DOUBLE, discount_pct DOUBLE, category STRING, brand STRING""",
}

GOLD = {
    "dim_users": """
        user_id BIGINT, full_name STRING, age INT, gender STRING, role STRING, company_name STRING,
        job_title STRING, home_city STRING, country STRING, lat DOUBLE, lng DOUBLE""",
    "dim_products": """
        product_id BIGINT, title STRING, category STRING, brand STRING, price DOUBLE, quantity_in_stock INT,
        avg_rating DOUBLE, review_count BIGINT, product_sku STRING""",
    "fact_orders": """
        cart_id BIGINT, user_id BIGINT, product_id BIGINT, totalproducts INT, totalquantity INT, title STRING,
        category STRING, brand STRING, quantity INT, price DOUBLE, discount_pct DOUBLE,
        discounted_total DOUBLE, discountedtotal DOUBLE, line_total DOUBLE, total DOUBLE""",
}

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
TABLES = BRONZE | SILVER | GOLD
LAYER_OF = {table: layer for layer, tables in LAYERS.items() for table in tables}
