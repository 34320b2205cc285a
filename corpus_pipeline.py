"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder with the `labels` and `benchmark`
tables. All stages but the last preserve the columns of `docs`, including any extra ones. Every stage handles nulls,
empty or very long texts, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartlake.llm.cli import main
from cartlake.llm.decontamination import drop_contaminated
from cartlake.llm.near_duplicates import drop_near_duplicates
from cartlake.llm.quality import MIN_QUALITY_SCORE
from cartlake.llm.queries import train_and_score_quality, read_table, round_trip_digests
from cartlake.llm.repeated_spans import find_repeated_spans, remove_spans
from cartlake.llm.steps import append_to_working_table, materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects. Null text is scored as an empty string.

    If there are no usable labels, no document can pass the filter and the result is empty.
    """
    return docs.filter(
        train_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
        >= MIN_QUALITY_SCORE
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Texts without words form a single cluster. All rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a lower id, and set `n_chars` to the remaining length.

    All rows are kept, even if their text becomes empty. Text is unchanged if it is null or the row has a null id.
    """
    return remove_spans(docs, find_repeated_spans(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for any id, including null, whose text contains a benchmark item. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE, returning `doc_id`, `n_tokens`, round-trip digests and `ids`.

    The digests cover the token ids and their decoded text. Null or empty text produces no tokens.
    """
    return round_trip_digests(docs, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = append_to_working_table(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)


if __name__ == "__main__":
    main({"pipeline": run})
