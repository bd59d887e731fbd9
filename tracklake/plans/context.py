"""What a job needs: the landed tables under a root and a folder to write to."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tracklake import config, schemas
from tracklake.operators import audio as audio_ops
from tracklake.sources import landed


class Lake:
    """Landed tables under ``root`` plus this run's output folder.

    Tables are read lazily with their declared schemas. Outputs of one job
    run go to a fresh folder under the session's lake root, so a rerun never
    collides with an earlier run's tables.
    """

    def __init__(self, spark: SparkSession, root: str, job: str = "job",
                 out_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.job = job
        self._out_dir = out_dir
        self.built: dict[str, DataFrame] = {}
        config.checkpoint_dir(spark)

    # landed tables
    def table(self, name: str) -> DataFrame:
        return landed.read_landed(self.spark, self.root, name)

    @property
    def snapshots(self) -> DataFrame:
        return self.table("playlist_snapshots")

    @property
    def documents(self) -> DataFrame:
        """Snapshots read with the ingest's narrow schema."""
        return landed.read_landed(self.spark, self.root, "playlist_snapshots",
                                  schemas.PLAYLIST_DOCUMENTS)

    @property
    def headers(self) -> DataFrame:
        """Snapshot keys, times and display name only."""
        return landed.read_landed(self.spark, self.root, "playlist_snapshots",
                                  schemas.SNAPSHOT_HEADERS)

    @property
    def track_ids(self) -> DataFrame:
        """Snapshots with their items' track ids and explicit flags only."""
        return landed.read_landed(self.spark, self.root, "playlist_snapshots",
                                  schemas.SNAPSHOT_TRACK_IDS)

    @property
    def features(self) -> DataFrame:
        return self.table("audio_features")

    @property
    def analysis(self) -> DataFrame:
        return self.table("audio_analysis")

    @property
    def albums(self) -> DataFrame:
        return self.table("albums")

    @property
    def watched(self) -> DataFrame:
        return self.table("watched_playlists")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")

    @property
    def signups(self) -> DataFrame:
        return self.table("signups")

    @property
    def login_attempts(self) -> DataFrame:
        return self.table("login_attempts")

    # derived inputs
    @cached_property
    def audio(self) -> DataFrame:
        """Combined audio, one row per track with both responses."""
        return audio_ops.combine_audio(self.features, self.analysis)

    @cached_property
    def short_audio(self) -> DataFrame:
        """Combined audio with the columns that silver keeps; the long texts are not read."""
        return audio_ops.combine_audio(
            self.features, landed.read_landed(self.spark, self.root, "audio_analysis", schemas.SHORT_ANALYSIS))

    @cached_property
    def ready(self) -> DataFrame:
        """Track ids whose audio can be stored (latest feature response present
        with the requested id, latest analysis present), from one leaf of each response."""
        return audio_ops.audio_ready_tracks(
            landed.read_landed(self.spark, self.root, "audio_features", schemas.FEATURE_IDS),
            landed.read_landed(self.spark, self.root, "audio_analysis", schemas.ANALYSIS_PRESENCE))

    # outputs
    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or config.new_run_dir(self.spark, self.job)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    @property
    def buckets(self) -> int:
        return config.bucket_count(self.spark)
