import pytest

from cartlake.llm import queries
from cartlake.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_unique_text,
    table,
    load_texts_by_id,
)
from tests.support import values

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def test_sample_leaks_match_brute_force(spark, sample_dir):
    items = {row["item_id"]: row["text"] for row in table(sample_dir, "benchmark")}
    assert (
        values(queries.benchmark_leaks(spark, sample_dir))
        == brute_force.leaks(load_texts_by_id(sample_dir), items)
        != []
    )


def test_finds_exact_edited_and_split_items_of_varying_length(spark):
    sizes = [4, 5, 6, 9, 14, 21, 37, 70, 300, 3000]
    texts = list(EDGE_CASE_TEXTS)
    for size in sizes:
        item, filler = generate_unique_text(size, size), generate_unique_text(
            f"filler {size}", 500
        )
        variants = [item, filler + item[: size // 2] + filler + item[size // 2 :]]
        variants += [
            filler + item[: round(fraction * (size - 4)) + 4] + filler
            for fraction in (0.5, 0.75, 0.8, 0.9)
        ]
        texts += [*map(" ".join, variants), f"«{',\n'.join(item).upper()}»"]
    texts = dict(
        enumerate([*texts, f"{LONG_TEXT} {' '.join(generate_unique_text(9, 9))}"])
    )
    items = {size: " ".join(generate_unique_text(size, size)) for size in sizes} | {
        0: None,
        1: "",
        2: "!!! " * 9,
    }
    leaks_df = find_leaks(
        documents(spark, texts.items()),
        documents(spark, items.items(), ITEMS_SCHEMA),
        block_bytes=15_000,
    )
    assert values(leaks_df) == brute_force.leaks(texts, items)


def test_drop_contaminated_filters_by_id_and_preserves_columns(spark):
    leak = "which of these is a prime number"
    docs = documents(
        spark,
        [(1, leak), (1, leak), (2, "clean"), (2, "clean"), (3, None), (None, leak)],
    )
    benchmark = documents(spark, [(None, leak), (None, leak)], ITEMS_SCHEMA)
    assert values(find_leaks(docs, benchmark)) == [(None, None, 1.0), (1, None, 1.0)]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and values(clean_df, "doc_id") == [
        (2,),
        (2,),
        (3,),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6


def test_config_rejects_too_few_hashes_for_threshold():
    with pytest.raises(ValueError, match="more hashes"):
        ContainmentConfig(threshold=0.3)
