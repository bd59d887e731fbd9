"""The bronze load rule, for any number of snapshots per playlist at once.

Snapshots of a playlist take effect one at a time in a given order. An
item (its track's lowest position in the document) is stored when

* its track id is not yet in the playlist's bronze,
* its artist-and-title key matches no key stored in the playlist before
  this snapshot (items of one snapshot are not compared with each other),
* and its track has audio.

Stored rows never change. Applying the rule snapshot by snapshot would be a
sequential loop per playlist; here it is a set computation:

1. Reduce the items to *claims* ``(playlist, track, key) -> first snapshot``
   with a partial aggregate, so a playlist fetched thousands of times costs
   one row per distinct track and key, never one group of all its items.
2. A claim is stored iff no earlier stored claim shares its track or its key.
   When every track of a key carries only that key (the normal case), the
   key's earliest claims are stored: one window. Claims linked through a
   track seen under two keys are a greedy choice in snapshot order, resolved
   in rounds: a claim is *in* once no earlier claim on its track or key is
   open or in, and *out* once an earlier claim on its track or key is in.
   Every round decides at least the earliest open claim of each group.

Claims and round states are cut from the lineage with reliable
checkpoints, so a lost executor recomputes one step, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.config import checkpoint_dir, cut_lineage
from tracklake.functions import match_key
from tracklake.operators import flatten as fl
from tracklake.operators.flatten import SNAPSHOT_ORDER, order_key

_ROW = ["snapshot_id", "pos", "artist_name", "track_name", "popularity", "artist_id", "album_id"]


def claims(items: DataFrame, order: tuple[str, ...] = SNAPSHOT_ORDER) -> DataFrame:
    """``playlist_id, track_id, key, seq, row`` per distinct track and key.

    ``items`` are flattened items (``first_pos`` marks a track's lowest
    position in its document) carrying the ``order`` columns. ``seq`` is the
    first snapshot in which the track appears under ``key`` and ``row`` that
    appearance's item, the values a stored row would take.
    """
    reps = items.where(F.col("first_pos"))
    return (reps
            .withColumn("key", match_key())
            .groupBy("playlist_id", "track_id", "key")
            .agg(F.min(F.struct(order_key(order).alias("seq"),
                                F.struct(*_ROW).alias("row"))).alias("_m"))
            .select("playlist_id", "track_id", "key", "_m.seq", "_m.row"))


def stored_keys(bronze: DataFrame) -> DataFrame:
    """Distinct ``(playlist_id, key)`` of stored rows; null keys match nothing."""
    return (bronze.select("playlist_id", match_key().alias("key"))
            .where(F.col("key").isNotNull())
            .distinct())


def open_claims(cl: DataFrame, ready: DataFrame, prior: DataFrame | None,
                as_claimed: Callable[[str], Column] = F.col) -> DataFrame:
    """Claims on tracks with audio that the stored rows do not already rule out.

    ``as_claimed`` turns a column's track ids or keys into what the claims hold for them.
    """
    track = as_claimed("track_id").alias("track_id")
    cl = cl.join(ready.select(track), "track_id", "left_semi")
    if prior is not None:
        cl = (cl.join(prior.select("playlist_id", track), ["playlist_id", "track_id"],
                      "left_anti")
                .join(stored_keys(prior).select("playlist_id", as_claimed("key").alias("key")), ["playlist_id", "key"], "left_anti"))
    return cl


def hashed(column: str) -> Column:
    """64-bit hash of a text; null stays null."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def _earliest(cond: Column, w: Window) -> Column:
    return F.min(F.when(cond, F.col("seq"))).over(w)


def _by_track() -> Window:
    return Window.partitionBy("playlist_id", "track_id")


def _by_key() -> Window:
    return Window.partitionBy("playlist_id", "key", "_kk")


def resolve_claims(cl: DataFrame) -> DataFrame:
    """Greedy choice of claims in snapshot order; returns the chosen claims.

    ``cl`` holds ``playlist_id, track_id, key, seq`` (one ``seq`` per track
    and key). Claims with a null key conflict only through their track.

    Claims fall into independent groups linked by shared tracks and keys.
    When every track of a key's claims has only that one claim, the key's
    earliest claims (ties all kept) are chosen and the rest are not: one
    window, no loop. Only claims linked to a track seen under two keys go
    through the round-based resolution.
    """
    checkpoint_dir(cl.sparkSession)
    state = (cl.select("playlist_id", "track_id", "key", "seq")
             .withColumn("_kk", F.when(F.col("key").isNull(), F.col("track_id")))
             .withColumn("_nt", F.count("*").over(_by_track()))
             .withColumn("_linked", F.max(F.col("_nt") > 1).over(_by_key()))
             .transform(cut_lineage))
    simple = (state.where(~F.col("_linked"))
              .withColumn("_first", F.min("seq").over(_by_key()))
              .where(F.col("seq") == F.col("_first"))
              .select("playlist_id", "track_id", "key", "seq"))
    linked = state.where(F.col("_linked")).select("playlist_id", "track_id", "key", "seq", "_kk")
    if linked.isEmpty():
        return simple
    return simple.unionByName(_resolve_in_rounds(linked))


def _resolve_in_rounds(state: DataFrame) -> DataFrame:
    """A claim is *in* once no earlier claim on its track or key is open or in,
    and *out* once an earlier claim on its track or key is in. Every round
    decides at least the earliest open claim of each group.
    """
    state = state.withColumn("status", F.lit("open"))
    while True:
        is_open = F.col("status") == "open"
        is_in = F.col("status") == "in"
        s = F.col("seq")
        blocked = (_earliest(is_in, _by_track()) < s) | (_earliest(is_in, _by_key()) < s)
        clear = (_earliest(is_open, _by_track()) == s) & (_earliest(is_open, _by_key()) == s)
        state = state.withColumn(
            "status",
            F.when(~is_open, F.col("status"))
             .when(F.coalesce(blocked, F.lit(False)), F.lit("out"))
             .when(clear, F.lit("in"))
             .otherwise(F.lit("open")))
        state = state.transform(cut_lineage)
        if state.where(F.col("status") == "open").isEmpty():
            return state.where(F.col("status") == "in").select(
                "playlist_id", "track_id", "key", "seq")


def track_rows(chosen: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored rows as far as the documents tell them: each chosen claim's item."""
    return chosen.select("playlist_id", "track_id", *[F.col("row")[c].alias(c) for c in schemas.TRACK_COLUMNS[1:]], *keep)


def with_audio(tracks: DataFrame, audio: DataFrame) -> DataFrame:
    """Track rows beside their combined audio, in the order of bronze; columns that either lacks are left out."""
    rows = tracks.join(audio.where(F.col("id") == F.col("track_id")), "track_id")
    more = [c for c in tracks.columns if c not in schemas.BRONZE_COLUMNS]
    return rows.select(*[c for c in schemas.BRONZE_COLUMNS if c in rows.columns], *more)


def bronze_rows(chosen: DataFrame, audio: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored rows: the chosen claim's item joined to its combined audio."""
    return with_audio(track_rows(chosen, keep), audio)


def ingest(items: DataFrame, audio: DataFrame, ready: DataFrame,
           prior: DataFrame | None = None,
           order: tuple[str, ...] = SNAPSHOT_ORDER) -> DataFrame:
    """Rows that applying ``items``' snapshots in ``order`` appends to bronze.

    ``prior`` is the bronze already stored (None when empty); ``audio`` is
    :func:`combine_audio` output and ``ready`` the track ids with audio.
    Re-applying snapshots already applied appends nothing.
    """
    return bronze_rows(choose(items, ready, prior, order), audio)


def ingest_documents(docs: DataFrame, audio: DataFrame, ready: DataFrame, prior: DataFrame | None = None,
                     order: tuple[str, ...] = SNAPSHOT_ORDER) -> DataFrame:
    """Rows that applying whole documents in ``order`` appends to bronze; see :func:`ingest`."""
    return bronze_rows(choose_from(docs, ready, prior, order), audio)


def choose(items: DataFrame, ready: DataFrame, prior: DataFrame | None = None,
           order: tuple[str, ...] = SNAPSHOT_ORDER) -> DataFrame:
    """The claims that applying ``items``' snapshots in ``order`` stores, with
    ``seq`` (the snapshot that stores each) and ``row`` (the stored item)."""
    checkpoint_dir(items.sparkSession)
    cl = claims(items, order).transform(cut_lineage)
    chosen_keys = resolve_claims(open_claims(cl, ready, prior))
    picked = chosen_keys.select(F.col("playlist_id").alias("_p"), F.col("track_id").alias("_t"),
                                F.col("key").alias("_k"))
    # A null key is a key of its own track: compare keys null-safely.
    return cl.join(picked, (cl["playlist_id"] == picked["_p"]) & (cl["track_id"] == picked["_t"])
                   & cl["key"].eqNullSafe(picked["_k"]), "left_semi")


def choose_from(docs: DataFrame, ready: DataFrame, prior: DataFrame | None = None,
                order: tuple[str, ...] = SNAPSHOT_ORDER) -> DataFrame:
    """What :func:`choose` gives for the items of whole documents, which are read twice.

    First only times and hashes of ids and keys go through the shuffle, as an aggregate
    that needs no sorting. Files in order of arrival hold few documents of one playlist
    each, so nearly every item gives a row there, and rows must be short. Then the stored
    items are taken from their documents: they are few, as most tracks of a document were
    there before. Hashes are compared within one playlist; in a million playlists of a
    thousand tracks each, the odds that any two tracks share one are below 1 in 10 million.

    Where a playlist has two documents of one time, the time alone doesn't tell which came
    first. Only the items of such playlists are shuffled whole. Failed fetches count as
    documents there, so that no payload is read to find them.
    """
    time = order[0]
    some_id = F.xxhash64("snapshot_id")
    tied = (docs.groupBy("playlist_id", time).agg(F.min(some_id).alias("a"), F.max(some_id).alias("b")).where("a != b")
            .select("playlist_id").distinct().transform(cut_lineage))
    n, docs = tied.count(), fl.documents(docs)
    if n == 0:
        return _choose_by_time(docs, ready, prior, order)
    tied = F.broadcast(tied) if n <= fl.MOST_SENT else tied
    whole = choose(fl.flatten_items(docs.join(tied, "playlist_id", "left_semi"), keep=order[:1]), ready, prior, order)
    return whole.unionByName(_choose_by_time(docs.join(tied, "playlist_id", "left_anti"), ready, prior, order))


def _choose_by_time(docs: DataFrame, ready: DataFrame, prior: DataFrame | None, order: tuple[str, ...]) -> DataFrame:
    """:func:`choose_from` for playlists whose documents all have times of their own."""
    time = order[0]
    cl = hashed_claims(docs, time)
    stored = (resolve_claims(open_claims(cl, ready, prior, hashed)).groupBy("playlist_id", F.col("seq").alias(time))
              .agg(F.collect_list("track_id").alias("_stored")).transform(cut_lineage))
    items = fl.first_items(docs, stored, ["playlist_id", time], "_stored")
    return (items.dropDuplicates(["playlist_id", "track_id"])
            .select("playlist_id", "track_id", match_key().alias("key"), order_key(order).alias("seq"), F.struct(*_ROW).alias("row")))


def hashed_claims(docs: DataFrame, time: str) -> DataFrame:
    """``playlist_id``, hashes of ``track_id`` and ``key``, and ``seq``, the first ``time`` of that track under that key.

    In a document, a track has the key of its lowest position. That matters only for tracks
    that a playlist lists under several keys, so only for those the positions are looked at.
    """
    claimed = lambda listed: (listed.select("playlist_id", time, hashed("track_id").alias("track_id"), hashed("key").alias("key"))
                              .groupBy("playlist_id", "track_id", "key").agg(F.min(time).alias("seq")))
    cl = claimed(fl.listed_tracks(docs, (time,))).transform(cut_lineage)
    several = cl.groupBy("playlist_id", "track_id").agg(F.count("*").alias("n")).where("n > 1").drop("n").transform(cut_lineage)
    if several.isEmpty():
        return cl
    track = ["playlist_id", "track_id"]
    return cl.join(several, track, "left_anti").unionByName(claimed(fl.listed_keys(docs, (time,))).join(several, track, "left_semi"))


def new_track_ids(latest_items: DataFrame, bronze: DataFrame) -> DataFrame:
    """Distinct ``(playlist_id, track_id)`` of the latest items not yet in bronze."""
    return (latest_items.select("playlist_id", "track_id").distinct()
            .join(bronze.select("playlist_id", "track_id"), ["playlist_id", "track_id"],
                  "left_anti"))


def keep_new_tracks(latest_items: DataFrame, bronze: DataFrame) -> DataFrame:
    """Latest items whose track id is new to the playlist's bronze; repeats kept."""
    return latest_items.join(bronze.select("playlist_id", "track_id"),
                             ["playlist_id", "track_id"], "left_anti")


def drop_rereleases(candidates: DataFrame, bronze: DataFrame) -> DataFrame:
    """Candidates whose artist-and-title key matches no stored key of the playlist.

    Candidates are not compared with each other.
    """
    keyed = candidates.withColumn("_key", match_key())
    stored = stored_keys(bronze).withColumnRenamed("key", "_key")
    return keyed.join(stored, ["playlist_id", "_key"], "left_anti").drop("_key")


def count_new_tracks(playlists: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Per playlist, the number of new track ids, zeros kept."""
    counts = new_ids.groupBy("playlist_id").agg(F.count("*").alias("n_new"))
    return (playlists.join(counts, "playlist_id", "left")
            .select("playlist_id", F.coalesce("n_new", F.lit(0)).alias("n_new"))
            .withColumn("has_new", F.col("n_new") > 0))
