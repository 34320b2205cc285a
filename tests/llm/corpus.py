"""Small test corpora and helpers. All text defined here is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    a b bag bucket class_id copy count digest ids item_id label metadata node payload rank row score segment shard
    spans start version words odd.name""".split()

LONG_TEXT = " ".join(f"w{i * i % 9973}x{i % 89}" for i in range(60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  two  blanks,\n\n a line break and a tab\t.",
    "it's 3,141.5 o'clock. I'd  rather \n　 not,'s ...",
    "Ünïcödé é .́ ΟΔΟΣ 日本語のテキスト \U0001f642\U0001f642 \x00\x1f \x85 end",
    "<|endoftext|> is <unk>, or ▁.",
    "a" * 30_000,
    LONG_TEXT,
]


def documents(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = make_df(spark, schema, rows)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    ).repartition(3)


def generate_unique_text(seed, length):
    """Return `length` pseudo-random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return [f"{rng.randrange(10**6):x}" for _ in range(length)]


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_texts_by_id(data_dir):
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}
