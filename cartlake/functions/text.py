"""Unicode-aware text tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
)

from cartlake.functions.columns import ColumnOrName

_WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}']*"
_CLAUSE_END = r"[.,;:!?…\r\n]+"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def split_clauses(text: ColumnOrName) -> Column:
    """Split text into clauses on punctuation and line breaks."""
    return split(text, _CLAUSE_END)


def bigrams(terms_col: str) -> Column:
    """Return space-separated pairs of adjacent terms from an array column."""
    pairs = transform(
        terms_col, lambda term, index: concat(term, lit(" "), get(terms_col, index + 1))
    )
    return array_compact(pairs)
