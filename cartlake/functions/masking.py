"""PII masking helpers.

Digests are unsalted so they remain usable as join keys across tables and runs. This is
pseudonymization, not anonymization: a phone number or IP address can be recovered by brute force.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, lower, sha2, substr, unhex, when

from cartlake.functions.columns import ColumnOrName, as_column

EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()

_DIGEST_BYTES = 32


def digest(text: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 digest of a string, without normalizing it. Nulls are preserved."""
    return sha2(text, 256)


def is_non_empty_digest(masked: ColumnOrName) -> Column:
    """Check whether a digest was computed from a non-null, non-empty value."""
    return as_column(masked) != EMPTY_DIGEST


def pack_digest(masked: ColumnOrName) -> Column:
    """Convert a hex digest to binary, halving its size. Other strings get a padding prefix longer than a digest."""
    text = as_column(masked)
    padding = lit(bytes(_DIGEST_BYTES + 1))
    return when(text.rlike(r"^[0-9a-f]{64}\z"), unhex(text)).otherwise(
        concat(padding, text.cast("binary"))
    )


def unpack_digest(packed: ColumnOrName) -> Column:
    """Restore the original string from the output of `pack_digest`."""
    unpadded_text = substr(packed, lit(_DIGEST_BYTES + 2)).cast("string")
    return when(length(packed) == _DIGEST_BYTES, lower(F.hex(packed))).otherwise(
        unpadded_text
    )
