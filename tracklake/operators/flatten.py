"""Playlist documents to rows: snapshots, items and the six track columns.

Flattening is a narrow transformation: every item of a document is in the
same input row, so exploding needs no shuffle, and finding a track's
repeats within one document is done on the document's own arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.config import cut_lineage
from tracklake.functions import match_key

SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
ARRIVAL_ORDER = ("landed_at", "snapshot_id")


def order_key(order: tuple[str, ...] = SNAPSHOT_ORDER) -> Column:
    """A comparable struct giving the order in which snapshots take effect."""
    return F.struct(*[F.col(c) for c in order])


def documents(snaps: DataFrame) -> DataFrame:
    """Landed snapshot rows with a payload (failed fetches dropped).

    A payload with a name is there; naming that field keeps scans that need no
    other one from reading whole payloads.
    """
    return snaps.where(F.col("payload.name").isNotNull() | F.col("payload").isNotNull())


def distinct_snapshots(snaps: DataFrame) -> DataFrame:
    """One row per snapshot_id: a re-delivered fetch repeats the whole row."""
    return snaps.dropDuplicates(["snapshot_id"])


#: Ids of documents that are sent to every task; beyond that both sides are shuffled.
MOST_SENT = 1_000_000


def without_copies(snaps: DataFrame) -> DataFrame:
    """One row per snapshot_id, without shuffling the documents that landed once.

    A scan of the ids finds the repeated ones, and only their documents are
    compared. For wide rows; :func:`distinct_snapshots` reads narrow ones once.
    """
    again = snaps.groupBy("snapshot_id").agg(F.count("*").alias("n")).where("n > 1").select("snapshot_id").transform(cut_lineage)
    n = again.count()
    if n == 0:
        return snaps
    again = F.broadcast(again) if n <= MOST_SENT else again
    return (snaps.join(again, "snapshot_id", "left_anti")
            .unionByName(distinct_snapshots(snaps.join(again, "snapshot_id", "left_semi"))))


def latest_per_playlist(snaps: DataFrame, order: tuple[str, ...] = SNAPSHOT_ORDER,
                        latest: bool = True) -> DataFrame:
    """``(playlist_id, snapshot_id)`` of each playlist's latest (or earliest) document.

    Only rows with a payload count. The aggregate is partial, so a playlist
    fetched far more often than others costs one row per map task.
    """
    pick = F.max if latest else F.min
    return (documents(snaps)
            .groupBy("playlist_id")
            .agg(pick(order_key(order)).alias("_o"))
            .select("playlist_id", F.col("_o.snapshot_id").alias("snapshot_id")))


def pick_documents(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents that ``chosen`` (playlist_id, snapshot_id) names, or with ``left_anti`` all others.

    With ``inner`` they also get its further columns. The ids go to every task unless there are very many, so whole documents aren't shuffled.
    """
    chosen = chosen.transform(cut_lineage)
    side = F.broadcast(chosen) if chosen.count() <= MOST_SENT else chosen
    return docs.join(side, ["playlist_id", "snapshot_id"], how)


def _first_flags(ids: Column) -> Column:
    """By position, whether an id is the first of its kind, from the ids and positions (``id, at``) sorted."""
    # Equal ids stand side by side, the lowest position first; each is compared with the one before it.
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), ids["id"]), 1, F.size(ids))
    first = F.transform(F.arrays_zip(ids["at"].alias("at"), ids["id"].alias("id"), before.alias("before")),
                        lambda e: F.struct(e["at"], F.coalesce(e["id"] != e["before"], F.lit(True)).alias("first")))
    return F.sort_array(first)["first"]


def _placed(ids: Column) -> Column:
    return F.sort_array(F.transform(ids, lambda t, i: F.struct(t.alias("id"), i.alias("at"))))


def item_elements(docs: DataFrame) -> DataFrame:
    """One row per element of each document's item list, bad elements kept.

    Adds ``pos`` (0-based) and ``first_pos``: whether no element at a lower
    position of the same document carries the same track id. That is found by
    sorting the document's own ids, so exploding needs no shuffle, reads the
    documents once and takes long lists as well as short ones.
    """
    cols = [c for c in docs.columns if c != "payload"]
    placed = docs.select(*cols, F.col("payload.tracks.items").alias("_items"), _placed(F.col("payload.tracks.items.track.id")).alias("_ids"))
    return (placed.select(*cols, F.posexplode(F.arrays_zip(F.col("_items").alias("item"), _first_flags(F.col("_ids")).alias("first_pos"))).alias("pos", "_e"))
            .select(*cols, "pos", "_e.item", "_e.first_pos"))


def listed_tracks(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``playlist_id``, ``keep``, ``track_id`` and ``key`` (artist and title) of each item with a track id, repeats kept."""
    return (docs.select("playlist_id", *keep, F.explode("payload.tracks.items.track").alias("_track")).where("_track.id is not null")
            .select("playlist_id", *keep, F.col("_track.id").alias("track_id"), match_key("_track.artists.name", "_track.name").alias("key")))


def listed_keys(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``playlist_id``, ``keep``, ``track_id`` and ``key`` (artist and title) of each document's tracks.

    A track has the key of its lowest position. Only where a document lists a track
    under several keys, its ids are sorted to find that. No other field of the items is read.
    """
    track = F.col("payload.tracks.items.track")
    parts = docs.select("playlist_id", *keep, track["id"].alias("_id"), F.arrays_zip(
        track["id"].alias("id"), track["name"].alias("name"), track["artists"].alias("artists")).alias("_parts"))
    pairs = F.transform("_parts", lambda t: F.when(t["id"].isNotNull(), F.xxhash64(t["id"], t["name"], F.get(t["artists"], 0)["name"])))
    several = F.size(F.array_distinct(pairs)) > F.size(F.array_distinct("_id"))
    placed = parts.withColumn("_ids", F.when(several, _placed(F.col("_id"))))
    first = F.when(F.col("_ids").isNotNull(), _first_flags(F.col("_ids"))).otherwise(F.array().cast("array<boolean>"))
    return (placed.select("playlist_id", *keep, F.explode(F.arrays_zip(F.col("_parts").alias("part"), first.alias("first"))).alias("_e"))
            .where("_e.part.id is not null and coalesce(_e.first, true)")
            .select("playlist_id", *keep, F.col("_e.part.id").alias("track_id"), match_key("_e.part.artists.name", "_e.part.name").alias("key")))


def _track_columns(item: str = "item") -> list[Column]:
    track = F.col(f"{item}.track")
    empty = F.array().cast("array<string>")
    return [
        track["id"].alias("track_id"),
        F.coalesce(track["artists"]["name"], empty).alias("artist_name"),
        track["name"].alias("track_name"),
        track["popularity"].alias("popularity"),
        F.coalesce(track["artists"]["id"], empty).alias("artist_id"),
        track["album"]["id"].alias("album_id"),
    ]


def flatten_items(docs: DataFrame, keep: tuple[str, ...] = (), artists: bool = False) -> DataFrame:
    """Items with a track id, as ``playlist_id, snapshot_id, pos`` plus the six
    track columns (artist arrays in credit order, empty when none) and
    ``first_pos``. With ``artists`` the credits are also kept as one array of
    ``(id, name)`` structs. Repeats within a document are kept; landed copies
    of a document are not removed here (see :func:`distinct_snapshots`).
    """
    elements = item_elements(documents(docs))
    extra = [F.col("item.track.artists").alias("artists")] if artists else []
    return (elements
            .where(F.col("item.track.id").isNotNull())
            .select("playlist_id", "snapshot_id", *keep,
                    F.col("pos").cast("int").alias("pos"),
                    *_track_columns(), "first_pos", *extra))


def first_items(docs: DataFrame, named: DataFrame, on: list[str], tracks: str) -> DataFrame:
    """Of each document that ``named`` matches by ``on``, the first item of each track in its list ``tracks``.

    The list holds hashes of track ids. Columns are those of the documents and of
    :func:`flatten_items`. The lists go to every task, so documents aren't shuffled;
    very many are sent in turns, each with its own scan.
    """
    turns = max(1, -(-named.count() // MOST_SENT))
    cols = [c for c in docs.columns if c != "payload"]
    found = None
    for turn in range(turns):
        sent = named.where(F.pmod(F.xxhash64(*on), F.lit(turns)) == turn)
        some = (docs.join(F.broadcast(sent), on)
                .select(*cols, tracks, F.col("payload.tracks.items.track.id").alias("_ids"), F.posexplode("payload.tracks.items.track").alias("pos", "track"))
                .where(F.col("track.id").isNotNull() & F.array_contains(tracks, F.xxhash64("track.id"))
                       & (F.array_position("_ids", F.col("track.id")) == F.col("pos") + 1)))
        found = some if found is None else found.unionByName(some)
    return found.select(*cols, F.struct("track").alias("item"), "pos").select(*cols, "pos", *_track_columns())


def flatten_tracks(snaps: DataFrame) -> DataFrame:
    """One six-column row per playlist item of each distinct snapshot.

    Items whose track or track id is null are dropped; a track listed twice
    gives two rows. Landed copies of a document count once.
    """
    items = flatten_items(without_copies(documents(snaps)))
    return items.select("playlist_id", "snapshot_id", "pos", *schemas.TRACK_COLUMNS)
