"""Remove passages that already occur in an earlier document, using suffix automata.

Segments that later documents may repeat form the reference set, which is partitioned into shards of similar size.
A suffix automaton is built for each shard. Later segments (probes) are matched against the automata selected by
`segment_routing`, and their matching statistics give the maximal repeated spans.

The most frequently probed automata are broadcast, up to a size limit, to avoid shuffling their probes again.
The reference set grows with the corpus, so the remaining shards are shuffled together with their probes and
replicated in proportion to their probe count. Both strategies find the same spans.
"""

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    inline_outer,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.arrays import Batches, list_offsets
from cartlake.llm.segment_routing import SEGMENT_WINDOWS, find_segment_links
from cartlake.llm.steps import (
    broadcast_sequentially,
    append_to_working_table,
    materialize_result,
    select_texts,
    sanitize_text,
)
from cartlake.llm.suffix_automaton import SuffixAutomaton
from cartlake.llm.words import WORD_PATTERN, split_words
from cartlake.operators.joins import join_on_id
from cartlake.session import get_shuffle_partitions

MIN_WORDS = 13
SHARD_SEGMENTS = 512
# Broadcast limit, in bytes of reference text. The automata are about ten times larger.
BROADCAST_BYTES = 2**21

_PROBES_PER_SEGMENT = 8
_MATCHES_SCHEMA = "doc_id BIGINT, version BIGINT, start BIGINT, end BIGINT"


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_segments: int = SHARD_SEGMENTS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find spans covered by runs of `min_words` consecutive words that also occur in a document with a lower id.

    Returns one row per text with repeats: `doc_id`, `version` (the text's xxhash64) and `spans`, a sorted array of
    disjoint word index ranges (`start` inclusive, `end` exclusive). Words are compared exactly, on the input text.
    Null texts, empty texts and texts shorter than `min_words` have no spans. Rows that share an id are processed
    separately and never match each other. Rows with a null id are ignored.

    There are no false positives. A repeat is missed only if the 64-bit fingerprints of all its windows collide with
    those of other text.
    """
    texts = select_texts(docs).filter(isnotnull("doc_id"))

    def compute_spans() -> DataFrame:
        segments = append_to_working_table(
            _route_segments_to_shards(
                texts,
                append_to_working_table(find_segment_links(texts, min_words)),
                min_words,
                shard_segments,
            )
        )
        shard_stats = append_to_working_table(
            segments.groupBy("shard").agg(
                count_if(~col("is_reference")).alias("visitors"),
                F.sum(when(col("is_reference"), octet_length("text"))).alias("size"),
            )
        )
        is_broadcast = col("shard").isin(
            _shards_to_broadcast(shard_stats, broadcast_bytes)
        )
        broadcast_matches = _match_by_broadcast(
            segments.filter(is_broadcast), min_words
        )
        num_replicas = ceil(
            col("visitors") / (_PROBES_PER_SEGMENT * shard_segments)
        ).alias("copies")
        shuffle_matches = _match_by_shuffle(
            segments,
            shard_stats.filter(~is_broadcast).select("shard", num_replicas),
            min_words,
        )
        return _merge_overlapping_matches(broadcast_matches.union(shuffle_matches))

    return materialize_result(docs.sparkSession, compute_spans)


def remove_spans(
    docs: DataFrame, spans: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, keeping every row and column of `docs`.

    All other text, including nulls, is unchanged. Of the whitespace before and after a span, the side with more
    line breaks is kept. If `count_column` is given, that column is set to the number of removed words.
    """
    version = xxhash64(sanitize_text(col("text")))
    keyed_docs = docs.select(
        "doc_id", version.alias("version"), struct("*").alias("row")
    )
    deduplicated_text = arrow_udf(_remove_spans, "string")(
        when(isnotnull("spans"), sanitize_text(col("row.text"))), "spans"
    )
    row = col("row").withField("text", coalesce(deduplicated_text, "row.text"))
    if count_column:
        num_removed = aggregate(
            "spans",
            lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        )
        row = row.withField(count_column, zeroifnull(num_removed))
    return (
        keyed_docs.join(spans, ["doc_id", "version"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _route_segments_to_shards(
    texts: DataFrame, links: DataFrame, min_words: int, shard_segments: int
) -> DataFrame:
    """Return the `text` of each linked segment, once per `shard` and role (reference or probe, per `is_reference`)."""
    num_sources = links.agg(
        approx_count_distinct(xxhash64("source_id", "source_segment"))
    ).first()[0]
    # Colocate adjacent segments so that a copied passage probes a single shard.
    segment_group = floor(col("source_segment") / (shard_segments // 16 + 1))
    sharded_links = links.withColumn(
        "shard",
        pmod(xxhash64("source_id", segment_group), num_sources // shard_segments + 1),
    )
    roles = sharded_links.selectExpr(
        "doc_id", "segment", "shard", "false AS is_reference"
    ).union(sharded_links.selectExpr("source_id", "source_segment", "shard", "true"))
    roles_by_doc = roles.groupBy("doc_id").agg(
        collect_set(struct("segment", "shard", "is_reference")).alias("roles")
    )

    def with_text(role: Column) -> Column:
        words = F.slice(
            "words", role.segment * SEGMENT_WINDOWS + 1, SEGMENT_WINDOWS + min_words - 1
        )
        return role.withField("text", concat_ws(" ", words))

    linked_texts = texts.join(roles_by_doc, "doc_id").withColumns(
        {"version": xxhash64("text"), "words": extract_words("text")}
    )
    return linked_texts.select(
        "doc_id", "version", inline_outer(transform("roles", with_text))
    )


def _shards_to_broadcast(shard_stats: DataFrame, max_bytes: int) -> list[int]:
    """Return the most frequently probed shards whose cumulative reference text fits in `max_bytes`."""
    hot_shards = shard_stats.orderBy(desc("visitors"), "shard").take(64)
    cumulative_sizes = accumulate(shard["size"] for shard in hot_shards)
    return [
        shard["shard"]
        for shard, total in zip(hot_shards, cumulative_sizes)
        if total <= max_bytes
    ]


def _match_by_broadcast(segments: DataFrame, min_words: int) -> DataFrame:
    references = segments.filter("is_reference")
    probes = segments.filter("NOT is_reference")

    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [cloudpickle.dumps(_build_automaton(shard))],
            }
        )

    def match_probes(broadcast_automata) -> DataFrame:
        def match_batches(batches: Batches) -> Batches:
            for batch in batches:
                for shard in pc.unique(batch["shard"]):
                    shard_probes = pa.table(
                        batch.filter(pc.equal(batch["shard"], shard))
                    )
                    yield from _find_maximal_matches(
                        broadcast_automata.value[shard.as_py()], shard_probes, min_words
                    ).to_batches()

        return probes.mapInArrow(match_batches, _MATCHES_SCHEMA)

    pickled_automata = (
        references.groupBy("shard")
        .applyInArrow(build_pickled_automaton, "shard BIGINT, automaton BINARY")
        .collect()
    )
    automata = {
        shard: cloudpickle.loads(automaton) for shard, automaton in pickled_automata
    }
    return broadcast_sequentially(probes.sparkSession, [automata], match_probes)


def _match_by_shuffle(
    segments: DataFrame, shards: DataFrame, min_words: int
) -> DataFrame:
    """Match in salted groups of bounded size: replicate each shard `copies` times and hash each probe to one replica."""

    def match_group(group: pa.Table) -> pa.Table:
        is_reference = pc.field("is_reference")
        return _find_maximal_matches(
            _build_automaton(group.filter(is_reference)),
            group.filter(~is_reference),
            min_words,
        )

    all_salts = sequence(lit(0), col("copies") - 1)
    probe_salt = array(pmod(xxhash64("doc_id", "segment"), "copies"))
    salt = explode(when(col("is_reference"), all_salts).otherwise(probe_salt))
    salted_segments = join_on_id(segments, shards, "shard").withColumn("copy", salt)
    groups = salted_segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "shard", "copy"
    ).groupBy("shard", "copy")
    return groups.applyInArrow(match_group, _MATCHES_SCHEMA)


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(shard["text"].combine_chunks(), shard["doc_id"].to_numpy())


def _find_maximal_matches(
    automaton: SuffixAutomaton, segments: pa.Table, min_words: int
) -> pa.Table:
    """Return matches of at least `min_words` words that cannot be extended by the segment's next word."""
    words = split_words(segments["text"].combine_chunks())
    match_lengths = automaton.matching_statistics(words, segments["doc_id"].to_numpy())
    end_indices = np.flatnonzero(
        (match_lengths >= min_words)
        & (np.append(match_lengths[1:], 0) != match_lengths + 1)
    )
    offsets = list_offsets(words)
    row_indices = np.searchsorted(offsets, end_indices, side="right") - 1
    ends = (
        segments["segment"].to_numpy()[row_indices] * SEGMENT_WINDOWS
        + end_indices
        - offsets[row_indices]
        + 1
    )
    key_columns = {
        name: segments[name].to_numpy()[row_indices] for name in ("doc_id", "version")
    }
    return pa.table(
        key_columns | {"start": ends - match_lengths[end_indices], "end": ends}
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches within each text."""
    key_columns = ["doc_id", "version"]
    window = Window.partitionBy(*key_columns).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = matches.withColumn("apart", col("start") > previous_max_end)
    with_span_ids = with_gap_flags.withColumn("span", count_if("apart").over(window))
    spans = with_span_ids.groupBy(*key_columns, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*key_columns).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def remove_from_text(text: str, spans: list[dict[str, int]]) -> str:
        # Separators are at even indices and words at odd ones. The final part is the unsplit remainder after the
        # word that follows the last span.
        parts = re.split(f"({WORD_PATTERN})", text, maxsplit=spans[-1]["end"] + 1)
        for span in reversed(spans):
            before, after = 2 * span["start"], 2 * span["end"]
            is_between_words = before > 0 and after < len(parts) - 1
            separator = max(
                parts[before],
                parts[after],
                key=lambda whitespace: whitespace.count("\n"),
            )
            parts[before : after + 1] = [separator if is_between_words else ""]
        return "".join(parts)

    for texts, spans in columns:
        deduplicated_texts = (
            (
                remove_from_text(text.as_py(), text_spans.as_py())
                if text_spans.is_valid
                else None
            )
            for text, text_spans in zip(texts, spans)
        )
        yield pa.array(deduplicated_texts, pa.string(), size=len(texts))
