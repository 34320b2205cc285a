"""Generate small raw tables of edge-case test data. All personal data, credentials and malformed text are synthetic.

Values are drawn from short lists of boundary cases, so ties, duplicates and nulls are common. Keys are skewed:
one user and one product account for about a third of all rows.
"""

import json
import random

import pyarrow.parquet as pq

from cartlake import schemas
from tests.support import (
    make_arrow_table,
    make_timestamp,
    cart,
    fetched,
    line,
    response,
)

ABOVE_INT32_MAX = 2**31 + 5
DOUBLE_EXACT_INT_LIMIT = 2**53

AMOUNTS = [0.0, 1.005, 2.675, -0.125, 0.1 + 0.2, 19.99, 19.99, -40.0, 1234.565]
DISCOUNTS = [0.0, 4.99, 5.0, -1.0]
INVALID_DOCUMENTS = [
    [None],
    [7, [{"id": 1}], '{"id": 2}'],
    [{"id": "5"}, {"id": 1.5}, {"id": True}, {"ID": 4}],
]
CATEGORIES = ["tea", "tea", "Tea", "tea ", "", "\U0001d4c9ools", "\uff54ools"]
EMAILS = [
    "",
    "shared@example.test",
    "Shared@example.test",
    *(f"user{i}@example.test" for i in range(25)),
]
TIMESTAMP_STRINGS = [
    "2025-01-31T23:59:59.999Z",
    "2025-02-01T01:30:00.000+02:00",
    " 2025-02-01T00:00:00 ",
    "2025-04-05",
    "1400-06-01T12:00:00Z",
    "2025-02-30T10:00:00Z",
    "31/07/2025 14:02",
    "2025",
    "10:30:00",
    "",
]
BIRTH_DATES = [
    "1990-3-7",
    " 1988-12-01 ",
    "1900-2-29",
    "1066-10-14",
    "90-3-7",
    "17/03/1981",
    "1990",
    "",
]


class _Generator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def holed(self, value):
        """Randomly replace fields, structs, arrays and elements with null at every nesting level."""
        if self.random.random() < 0.07:
            return None
        if isinstance(value, dict):
            return {key: self.holed(child) for key, child in value.items()}
        return (
            [self.holed(child) for child in value] if isinstance(value, list) else value
        )

    def document(self, document_id, fields):
        return {key: self.holed(value) for key, value in fields.items()} | {
            "id": document_id
        }

    def skewed_id(self, max_id):
        return 1 if self.random.random() < 1 / 3 else self.random.randint(-2, max_id)

    def cart(self, id_offset):
        lines = [
            line(
                self.skewed_id(48),
                self.pick([1, 1, 2, 3, 0, -1]),
                self.pick(AMOUNTS),
                self.pick(DISCOUNTS),
            )
            for _ in range(self.pick([0, 1, 2, 3, 4, 6]))
        ]
        lines += lines[: self.pick([0, 0, 1])]
        if lines and self.random.random() < 0.05:
            lines[0] = lines[0] | {"quantity": ABOVE_INT32_MAX}
        return self.document(
            DOUBLE_EXACT_INT_LIMIT + id_offset, cart(None, self.skewed_id(46), *lines)
        )

    def product(self, product_id):
        reviews = [
            {
                "rating": self.pick([0, 1, 2, 3, 4, 5, 5]),
                "comment": self.pick(
                    ["Lovely tea!", "", "Broken lid;\nbroken lid", "\U0001f642"]
                ),
                "date": self.pick(TIMESTAMP_STRINGS),
                "reviewerName": "Test Author",
                "reviewerEmail": self.pick(EMAILS[:8]),
            }
            for _ in range(self.pick([0, 1, 2, 5]))
        ]
        fields = {
            "title": self.pick(['a 12" pan', "caf\u00e9 \U0001f642", "two\nlines", ""]),
            "description": self.pick(["", "green tea", "steel pan"]),
            "category": self.pick(CATEGORIES[:2] if product_id == 1 else CATEGORIES),
            "brand": self.pick(["Acme", "Acme", "Acme", "acme", ""]),
            "price": self.pick([19.99, 19.99, 19.994, 2.675]),
            "stock": self.pick([-1, 0, 0, 1, 40, ABOVE_INT32_MAX]),
            "tags": ["a", "b", "c"][: self.pick(range(4))],
            "images": ["x, y", "", "z"][: self.pick(range(4))],
            "sku": self.pick(["", "A", "a", f"S{product_id}"]),
            "dimensions": {"width": 1.5, "height": 2.0, "depth": 0.0},
            "meta": {
                "createdAt": self.pick(TIMESTAMP_STRINGS),
                "updatedAt": self.pick(TIMESTAMP_STRINGS),
                "barcode": "007",
            },
            "reviews": reviews + reviews[: self.pick([0, 1])],
        }
        return self.document(product_id, fields)

    def user(self, user_id):
        def make_address():
            coords = {
                "lat": self.pick([-0.5, 0.0, 0.5, 90.0, 90.5]),
                "lng": self.pick([-180.0, 7.25, 7.75, 181.0]),
            }
            return {
                "city": self.pick(["Ash", "Elm"]),
                "country": self.pick(["Oz", "oz", ""]),
                "coordinates": coords,
            }

        fields = {
            "firstName": self.pick(["Ann", "", " Bo "]),
            "lastName": self.pick(["\u674e", ""]),
            "username": self.pick(["ann", "Ann", f"user{user_id}"]),
            "age": self.pick([-1, 0, 29, 29, 30, 120, 121, ABOVE_INT32_MAX]),
            "gender": self.pick(["female", "male"]),
            "email": self.pick(EMAILS),
            "phone": self.pick(["", EMAILS[1], *map(str, range(60))]),
            "macAddress": self.pick(["", *map(str, range(60))]),
            "password": "not-a-real-password",
            "birthDate": self.pick(BIRTH_DATES),
            "address": make_address(),
            "company": {"name": "Acme", "title": "Clerk", "address": make_address()},
            "crypto": {"coin": "none", "wallet": "0x0"},
        }
        return self.document(user_id, fields)

    def instant(self, day_offsets):
        return make_timestamp(
            days=self.pick(day_offsets),
            minutes=self.pick([0, 30, 60, 90, 1439]),
            microseconds=self.pick([0, 0, 1]),
        )

    def with_repeats(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def feed(self, documents):
        rows = []
        for i, document in enumerate(documents):
            fetched_at = self.instant([0, 6, 7, 14, 20])
            delay = (
                self.pick(
                    [
                        make_timestamp(),
                        make_timestamp(),
                        make_timestamp(hours=1),
                        make_timestamp(hours=1, microseconds=1),
                        make_timestamp(days=7),
                    ]
                )
                - make_timestamp()
            )
            rows.append(fetched(3 * i - 9, document, fetched_at, fetched_at + delay))
        return self.with_repeats(rows)

    def any_document(self, entity):
        return {"carts": self.cart, "products": self.product, "users": self.user}[
            entity
        ](self.skewed_id(30))

    def response(self, fetch_seq):
        entity = self.pick(schemas.ENTITIES)
        invalid_docs = self.pick([[], [], *INVALID_DOCUMENTS])
        ok_response = response(
            fetch_seq,
            entity,
            invalid_docs
            + [self.any_document(entity) for _ in range(self.pick(range(6)))],
        )
        body = ok_response["body"]
        faults = [
            {"status": None},
            {"status": 206},
            {"status": 500, "body": "<html>"},
        ] + [
            {"body": text}
            for text in (
                None,
                "",
                body[:-1],
                body + "}",
                body * 2,
                f"[{body}]",
                f'{{"{entity}": 1}}',
            )
        ]
        return ok_response | (self.pick(faults) if self.random.random() < 0.3 else {})

    def file(self, file_index):
        entity = self.pick(schemas.ENTITIES)
        numeric_field = {"carts": "total", "products": "price", "users": "age"}[entity]
        undeclared_fields = {"extra": {"deep": [[True], {}]}}
        overrides = self.pick(
            [
                {},
                {},
                {numeric_field: "29"},
                {numeric_field: "ask us"},
                {"id": None},
                undeclared_fields,
            ]
        )
        body = json.dumps(
            self.any_document(entity) | overrides, indent=self.pick([None, 2])
        )
        body = self.pick(
            [body] * 12 + [f"\n{body}\n", body[:-1], body + " x", "", "<html>", "[]"]
        )
        return (
            f"{entity}/{self.pick('aZ')}{file_index}.json",
            entity,
            self.instant([0]),
            body,
        )


def tables(seed=7):
    generator = _Generator(seed)
    users = [generator.user(user_id) for user_id in range(-1, 40)]
    day_offsets = [-400, -62, -32, -31, -30, -29, -28, -27, -7, -6, -1, 0]
    cart_dates = [
        (
            DOUBLE_EXACT_INT_LIMIT + generator.pick(range(220)),
            generator.holed(generator.instant(day_offsets)),
        )
        for _ in range(400)
    ]
    return {
        "landing_carts": [generator.cart(i) for i in range(200)],
        "landing_products": [
            generator.product(product_id) for product_id in range(-1, 38)
        ],
        "landing_users": users,
        "cart_dates": generator.with_repeats(cart_dates),
        "cart_feed": generator.feed(
            [generator.cart(generator.skewed_id(240)) for _ in range(150)]
        ),
        "product_feed": generator.feed(
            [generator.product(generator.skewed_id(44)) for _ in range(120)]
        ),
        "user_feed": generator.feed(
            [generator.user(generator.skewed_id(50)) for _ in range(50)] + users[5:9]
        ),
        "api_responses": generator.with_repeats(
            [generator.response(fetch_seq) for fetch_seq in range(120)]
        ),
        "landing_files": [generator.file(i) for i in range(120)],
    }


def write(folder, rows_by_table):
    """Write all raw tables to a folder. Tables missing from `rows_by_table` are written empty."""
    for table, schema in schemas.RAW.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)
