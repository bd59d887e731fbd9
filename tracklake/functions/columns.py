"""Column-level functions. All stay inside the JVM and whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name: Column | str) -> Column:
    """Playlist name as the registry stores it.

    Removes every ASCII apostrophe (U+0027) and space (U+0020) and nothing
    else: case, tabs, curly quotes and slashes stay. Idempotent.
    """
    return F.translate(_col(name), "' ", "")


def lead_artist(artist_name: Column | str = "artist_name") -> Column:
    """First credited artist name; null for an empty or null array."""
    return F.get(_col(artist_name), 0)


def match_key(artist_name: Column | str = "artist_name",
              track_name: Column | str = "track_name") -> Column:
    """Artist-and-title key used to recognise re-releases.

    First artist name, one space, title. A null part is left out together
    with its space, so the key is null only when both parts are. No case
    folding or trimming: 'A B' + 'C' and 'A' + 'B C' give the same key.
    """
    lead = lead_artist(artist_name)
    title = _col(track_name)
    return F.when(lead.isNull() & title.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", lead, title))


def join_artist_ids(artist_id: Column | str = "artist_id") -> Column:
    """Artist id array joined by ',' in array order; an empty array gives ''."""
    return F.array_join(_col(artist_id), ",")


def sha256_hex(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes; null stays null."""
    return F.sha2(_col(text).cast("binary"), 256)


def bucket_of(playlist_id: Column | str, buckets: int) -> Column:
    """Storage bucket of a playlist: a stable hash of its id modulo ``buckets``."""
    return F.pmod(F.xxhash64(_col(playlist_id)), F.lit(buckets)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
