"""Audio and album profiles of stored tracks, and the album table.

Profiles are grouped aggregates over the fact table or bronze with
map-side partial aggregation; quantiles use Spark's mergeable
approximate-percentile sketch, so a playlist holding a large share of all
rows is summarised by many tasks and merged, never sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas, sinks
from tracklake.operators import flatten as fl
from tracklake.plans.context import Lake
from tracklake.plans.layers import fact_of
from tracklake.config import cut_lineage


def playlist_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist of the fact table: rows and average audio character."""
    fact = fact_of(Lake(spark, root, "playlist_audio_profile"))
    return fact.groupBy("playlist_id").agg(
        F.count("*").alias("n_tracks"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("danceability", "energy", "valence", "tempo",
                                               "loudness")])


def artist_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per credited artist in bronze: distinct tracks and their average audio character.

    A track stored in many playlists counts once per artist: ``(artist,
    track)`` pairs are de-duplicated before the average.
    """
    bronze = fact_of(Lake(spark, root, "artist_audio_profile"))
    pairs = (bronze.select(F.explode("artist_id").alias("artist_id"), "track_id",
                           "energy", "valence", "tempo")
             .where(F.col("artist_id").isNotNull())
             .dropDuplicates(["artist_id", "track_id"]))
    return pairs.groupBy("artist_id").agg(
        F.count("*").alias("n_tracks"), F.avg("energy").alias("avg_energy"),
        F.avg("valence").alias("avg_valence"), F.avg("tempo").alias("avg_tempo"))


# Accuracy of the percentile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_tempo_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: median and 90th percentile tempo of its fact rows, with bounded rank error."""
    fact = fact_of(Lake(spark, root, "approx_tempo_quantiles"))
    q = F.percentile_approx("tempo", [0.5, 0.9], QUANTILE_ACCURACY)
    return (fact.where(F.col("tempo").isNotNull()).groupBy("playlist_id")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("playlist_id", "n", F.col("_q")[0].alias("median_tempo"),
                    F.col("_q")[1].alias("p90_tempo")))


def parse_album_documents(albums: DataFrame) -> DataFrame:
    """Album documents with the declared fields; ``valid`` is false for
    payloads that are not one valid JSON value.

    Validity does not depend on the fields' types: a field of another type is
    cast, or null if it can't be.
    """
    # In brackets, text after the document makes the whole invalid or a longer list.
    listed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    only = F.try_variant_get(listed, "$", "array<variant>")
    valid = F.size(only) == 1
    fields = [F.try_variant_get(listed, f"$[0].{f.name}", f.dataType.simpleString()).alias(f.name)
              for f in schemas.ALBUM_DOCUMENT]
    return albums.select("album_id", "fetched_at", "payload", F.struct(*fields).alias("doc"),
                         F.coalesce(valid, F.lit(False)).alias("valid"))


def album_table(albums: DataFrame) -> DataFrame:
    """One row per album with a valid document: its latest valid lookup's fields."""
    return _album_columns(latest_album_documents(albums))


def _album_columns(latest: DataFrame) -> DataFrame:
    return latest.select(
        "album_id", F.col("d.name").alias("album_name"), F.col("d.album_type").alias("album_type"),
        F.expr("try_cast(substring(d.release_date, 1, 4) AS INT)").alias("release_year"),
        F.col("d.release_date_precision").alias("release_precision"),
        F.col("d.total_tracks").alias("total_tracks"), F.col("d.label").alias("label"))


def latest_album_documents(albums: DataFrame) -> DataFrame:
    """``album_id, d``: each album's latest valid document, parsed."""
    return _latest_valid(parse_album_documents(albums))


def _latest_valid(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").groupBy("album_id").agg(F.max_by("doc", "fetched_at").alias("d"))


def parse_albums(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw album documents into an album table; invalid JSON is quarantined."""
    lake = Lake(spark, root, "parse_albums")
    parsed = parse_album_documents(lake.albums).transform(cut_lineage)
    sinks.write_quarantine(parsed.where(~F.col("valid")).select("album_id", "fetched_at", "payload"),
                           lake.path("albums_quarantine"))
    return _album_columns(_latest_valid(parsed))


def album_decade_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist, fact rows by release decade of their album (null when unknown)."""
    lake = Lake(spark, root, "album_decade_mix")
    years = album_table(lake.albums).select("album_id", "release_year")
    return (fact_of(lake).join(years, "album_id", "left")
            .select("playlist_id", (F.col("release_year") - F.pmod("release_year", F.lit(10)))
                    .cast("int").alias("decade"))
            .groupBy("playlist_id", "decade").agg(F.count("*").alias("n_tracks")))


def album_label_share(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and record label: fact rows on that label's albums and their
    share of the playlist's fact rows (label null when the album is unknown)."""
    lake = Lake(spark, root, "album_label_share")
    labels = album_table(lake.albums).select("album_id", "label")
    per_label = (fact_of(lake).join(labels, "album_id", "left")
                 .groupBy("playlist_id", "label").agg(F.count("*").alias("n_tracks")))
    totals = per_label.groupBy("playlist_id").agg(F.sum("n_tracks").alias("_total"))
    return (per_label.join(totals, "playlist_id")
            .select("playlist_id", "label", "n_tracks",
                    (F.col("n_tracks") / F.col("_total")).alias("share")))


def playlist_genre_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and album genre: fact rows whose album lists that genre.

    A track counts once for each distinct genre of its album; albums without
    genres or without a valid document add nothing.
    """
    lake = Lake(spark, root, "playlist_genre_mix")
    genres = (latest_album_documents(lake.albums)
              .select("album_id", F.explode(F.array_distinct("d.genres")).alias("genre"))
              .where(F.col("genre").isNotNull()))
    return (fact_of(lake).select("playlist_id", "album_id").join(genres, "album_id")
            .groupBy("playlist_id", "genre").agg(F.count("*").alias("n_tracks")))


def album_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per album with an announced track count: distinct tracks ever seen on it."""
    lake = Lake(spark, root)
    albums = album_table(lake.albums).where(F.col("total_tracks").isNotNull())
    seen = (fl.flatten_items(fl.documents(lake.documents))
            .select("album_id", "track_id").where(F.col("album_id").isNotNull()).distinct()
            .groupBy("album_id").agg(F.count("*").alias("n_seen")))
    return (albums.join(seen, "album_id", "left")
            .select("album_id", F.coalesce("n_seen", F.lit(0)).cast("long").alias("n_seen"),
                    "total_tracks", (F.coalesce("n_seen", F.lit(0)) >= F.col("total_tracks"))
                    .alias("complete")))


ALBUMS_SQL = """
WITH v AS (SELECT album_id, fetched_at, payload::JSON AS j FROM albums WHERE json_valid(payload)),
l AS (SELECT album_id, arg_max(j, fetched_at) AS j FROM v GROUP BY album_id)
SELECT album_id, j->>'name' AS album_name, j->>'album_type' AS album_type,
       TRY_CAST(substr(j->>'release_date', 1, 4) AS INT) AS release_year,
       j->>'release_date_precision' AS release_precision,
       TRY_CAST(j->>'total_tracks' AS BIGINT) AS total_tracks, j->>'label' AS label
FROM l
"""

ALBUM_COMPLETENESS_SQL = f"""
WITH a AS ({ALBUMS_SQL}),
docs AS (SELECT * FROM playlist_snapshots WHERE payload IS NOT NULL),
t AS (SELECT DISTINCT u.i.track.album.id AS album_id, u.i.track.id AS track_id
      FROM docs, unnest(payload.tracks.items) AS u(i) WHERE u.i.track.id IS NOT NULL),
s AS (SELECT album_id, count(*) AS n_seen FROM t GROUP BY album_id)
SELECT a.album_id, coalesce(s.n_seen, 0) AS n_seen, a.total_tracks,
       coalesce(s.n_seen, 0) >= a.total_tracks AS complete
FROM a LEFT JOIN s USING (album_id) WHERE a.total_tracks IS NOT NULL
"""
