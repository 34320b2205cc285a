"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import regex


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def duplicate_classes(texts):
    shingle_counts = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").lower())
        shingle_counts[doc_id] = Counter(ngrams(tokens, 5) or [tuple(tokens)])
    shingle_hashes = {
        doc_id: set(map(hash, counts)) for doc_id, counts in shingle_counts.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if clusters[a] != clusters[b] and not shingle_hashes[a].isdisjoint(
            shingle_hashes[b]
        ):
            overlap = (shingle_counts[a] & shingle_counts[b]).total()
            if 5 * overlap >= 4 * (
                shingle_counts[a].total() + shingle_counts[b].total() - overlap
            ):
                low, high = sorted([clusters[a], clusters[b]])
                clusters = {
                    doc_id: low if cluster_id == high else cluster_id
                    for doc_id, cluster_id in clusters.items()
                }
    return clusters


def remove_repeated_spans(rows, min_words):
    """Return (doc_id, words) for each row, dropping words covered by an n-gram from a document with a lower ID."""
    seen, result = set(), []
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: row[0]), lambda row: row[0]
    ):
        token_lists = [words(text) for _, text in group]
        for tokens in token_lists:
            starts = [
                start
                for start, ngram in enumerate(ngrams(tokens, min_words))
                if ngram in seen
            ]
            covered = {
                start + offset for start in starts for offset in range(min_words)
            }
            result.append(
                (
                    doc_id,
                    [
                        word
                        for position, word in enumerate(tokens)
                        if position not in covered
                    ],
                )
            )
        seen.update(
            ngram for tokens in token_lists for ngram in ngrams(tokens, min_words)
        )
    return sorted(result)


def leaks(texts, items):
    def extract_shingles(text):
        return set(
            ngrams(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), 5)
        )

    by_item = {
        item_id: extract_shingles(text)
        for item_id, text in items.items()
        if extract_shingles(text)
    }
    by_doc = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    containments = (
        (doc, item, len(shingles & by_doc[doc]) / len(shingles))
        for doc in by_doc
        for item, shingles in by_item.items()
    )
    return sorted(row for row in containments if row[2] >= 0.8)


def compute_top_k_scores(vectors, queries, k):
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(result)


def ppm_code_length(training_texts, text, order):
    """Return the code length of `text` in bits under byte-level PPM (escape method C, with exclusions)."""

    def get_context_byte_pairs(document):
        padded = b"\xff" * order + document.encode()
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for document in training_texts for pair in get_context_byte_pairs(document)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][byte] += 1
    bits = 0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = counts_by_context[context[backoff:]]
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            if byte in counts:
                bits += math.log2(total / counts[byte])
                break
            bits += math.log2(total / len(counts)) if counts else 0
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits
