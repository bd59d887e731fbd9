"""Silver, the track fact table and the artist dimension, derived from bronze.

Silver, fact and export are projections (no shuffle). Only the dimension's
de-duplication shuffles, on ``(playlist_id, id, artist_name)`` after a
map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions import join_artist_ids


def clean_silver(bronze: DataFrame) -> DataFrame:
    """Bronze without its fifteen technical columns; rows and values unchanged.

    Columns bronze carries beyond the declared ones pass through.
    """
    return bronze.drop(*schemas.SILVER_DROPPED)


def project_fact(silver: DataFrame) -> DataFrame:
    """The 22-column track fact table, after ``playlist_id``, in fixed order."""
    return silver.select("playlist_id", *schemas.FACT_COLUMNS)


def flat_export(fact: DataFrame) -> DataFrame:
    """Fact rows with the artist id array joined by commas (empty array: '')."""
    cols = [join_artist_ids("artist_id").alias("artist_id") if c == "artist_id" else F.col(c)
            for c in fact.columns]
    return fact.select(*cols)


def join_artist_id_strings(fact: DataFrame) -> DataFrame:
    """``playlist_id, track_id, artist_ids`` with the ids joined by ','."""
    return fact.select("playlist_id", "track_id", join_artist_ids("artist_id").alias("artist_ids"))


def project_credits(silver: DataFrame) -> DataFrame:
    """The two artist arrays, the id array renamed ``artist_true_ids_array``."""
    return silver.select("playlist_id", "track_id", "artist_name",
                         F.col("artist_id").alias("artist_true_ids_array"))


def explode_artists(silver: DataFrame) -> DataFrame:
    """One row per array position: ``artist_pos``, ``artist_id``, ``artist_name``.

    Ids and names are read at the same position of the same row; empty
    arrays give no row.
    """
    return (silver
            .select("playlist_id", "track_id",
                    F.posexplode(F.arrays_zip(F.col("artist_id").alias("i"),
                                              F.col("artist_name").alias("n")))
                    .alias("artist_pos", "z"))
            .select("playlist_id", "track_id", F.col("artist_pos").cast("int"),
                    F.col("z.i").alias("artist_id"), F.col("z.n").alias("artist_name")))


def zip_artists(silver: DataFrame) -> DataFrame:
    """The i-th id paired with the i-th name within each row, no de-duplication."""
    return (silver
            .select("playlist_id",
                    F.inline(F.arrays_zip(F.col("artist_id").alias("id"),
                                          F.col("artist_name").alias("artist_name")))))


def distinct_artists(pairs: DataFrame) -> DataFrame:
    """Distinct ``(playlist_id, id, artist_name)``: an id spelled two ways keeps two rows."""
    return pairs.select("playlist_id", "id", "artist_name").distinct()


def dim_artists(silver: DataFrame) -> DataFrame:
    """Each playlist's artist dimension from silver's parallel arrays."""
    return distinct_artists(zip_artists(silver))


def number_tracks(silver: DataFrame, salts: int = 64) -> DataFrame:
    """``row_num`` 1..n within each playlist; which row gets which number is open.

    A playlist's rows are spread over ``salts`` sub-groups by track hash.
    Each sub-group is numbered on its own and shifted by the sizes of the
    sub-groups before it, so even a playlist holding a large share of all
    rows is numbered by many tasks, never one.
    """
    salted = silver.select("playlist_id", "track_id",
                           F.pmod(F.xxhash64("track_id"), F.lit(salts)).alias("_salt"))
    sizes = salted.groupBy("playlist_id", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("playlist_id").orderBy("_salt").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("playlist_id", "_salt",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("playlist_id", "_salt").orderBy("track_id")
    return (salted.withColumn("_r", F.row_number().over(local))
            .join(offsets, ["playlist_id", "_salt"])
            .select("playlist_id", "track_id",
                    (F.col("_off") + F.col("_r")).cast("int").alias("row_num")))
