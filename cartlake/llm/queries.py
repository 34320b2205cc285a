"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The directory contains `documents`, `labels`, `benchmark`, `embeddings` and `pages` as `<name>.parquet`. For operators
that produce text or files, the query returns digests of the output, which are cheap to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    log10,
    sha2,
    size,
    transform,
    when,
)

from cartlake.llm import (
    byte_bpe,
    language,
    licences,
    quality,
    token_store,
    vector_search,
    warc,
)
from cartlake.llm.decontamination import find_leaks
from cartlake.llm.near_duplicates import find_duplicate_clusters
from cartlake.llm.repeated_spans import find_repeated_spans, remove_spans, extract_words
from cartlake.llm.tokenizing import JsonTokenizer, resolve_vocabulary_path
from cartlake.sources import files, scratch

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split, which is excluded from all training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Train on the labels outside the holdout split and return the quality score column for `docs`.

    The only metadata feature is the order of magnitude of the declared length. Language and source are excluded so
    that the classifier cannot learn to reject an entire language or source.
    """
    metadata = [floor(log10("n_chars"))]
    model = quality.train_quality_model(docs, labels.filter(~is_held_out()), metadata)
    return quality.quality_score(docs, model, metadata)


def byte_encoder() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(resolve_vocabulary_path(BYTE_RANKS)))


def round_trip_digests(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the comma-joined BPE ids and decoded text, and `extra_columns`."""
    return byte_bpe.encode_documents(docs, byte_encoder(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its lowest document id."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset, length and checksum."""
    store_dir = scratch.new_scratch_path(spark, "tokens")
    tokenizer = JsonTokenizer(resolve_vocabulary_path(WORD_TOKENIZER), by_word=True)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), store_dir, tokenizer, END_OF_DOCUMENT
    )
    stored = token_store.read_tokens(spark, store_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and return digests of both."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the number of words repeated from earlier documents, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_spans(
        docs, find_repeated_spans(docs), count_column="n_removed"
    )
    return deduplicated.withColumn(
        "kept", extract_words(coalesce("text", lit("")))
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner product matches for every 20th embedding, quantised to units of 1/64 for exact scores."""

    def quantise(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    index_dir = scratch.new_scratch_path(spark, "vectors")
    vector_search.write_index(vectors, index_dir)
    return vector_search.search_index(
        index_dir, vectors.filter("vec_id % 20 = 0"), k=20
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence family that each document declares, if any."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan_licences(docs, licences.train_licence_model(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all labelled documents outside the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.count_contexts(docs.filter(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the pages read back from them."""
    archive_dir = scratch.new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.extract_archived_pages(warc.read_records(spark, archive_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain benchmark items, with one row per document and item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold for keeping the document."""
    docs = read_table(spark, data_dir, "documents")
    score = train_and_score_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )
