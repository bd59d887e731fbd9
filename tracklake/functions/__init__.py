"""Column expressions built from Spark's built-in functions."""

from tracklake.functions.columns import (
    bucket_of,
    join_artist_ids,
    lead_artist,
    match_key,
    normalize_name,
    sha256_hex,
    utc_day,
)

__all__ = [
    "bucket_of",
    "join_artist_ids",
    "lead_artist",
    "match_key",
    "normalize_name",
    "sha256_hex",
    "utc_day",
]
