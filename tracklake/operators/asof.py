"""As-of lookups: for each probe, the greatest value among a key's events
ordered before it.

Spark has no as-of join, and joining every probe to every earlier event of
its key emits all pairs within a group. Instead time is cut into fixed
buckets:

* within a ``(key, bucket)`` the probes and events are merged in order and a
  running maximum gives each probe the events of its own bucket before it;
* per key, one row per bucket with events or probes carries the bucket's
  event maximum, and a running maximum over strictly earlier buckets gives
  the rest.

Group sizes are bounded by one key's rows in one bucket and by the number
of buckets, so a key with a large share of all rows is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def as_of_max(events: DataFrame, probes: DataFrame, keys: list[str], *,
              event_time: str, event_tie: str, event_value: Column,
              probe_time: str, probe_tie: str | None = None,
              inclusive: bool = True, out: str = "as_of",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Probes with ``out``: max of ``event_value`` over events of the same keys
    ordered before the probe.

    Events are ordered by ``(event_time, event_tie)`` and probes by
    ``(probe_time, probe_tie)``. With ``inclusive`` an event at the probe's
    exact order counts; otherwise only strictly earlier ones do. ``out`` is
    null when no event qualifies.
    """
    # Without a probe tie-breaker, only the time orders events against probes.
    no_tie = F.lit(None).cast("string")
    ev = events.select(
        *keys,
        F.col(event_time).alias("_t"),
        (F.col(event_tie).cast("string") if probe_tie else no_tie).alias("_tie"),
        event_value.alias("_v"),
    )
    tie = F.col(probe_tie).cast("string") if probe_tie else no_tie
    pr = probes.withColumn("_t", F.col(probe_time)).withColumn("_tie", tie)
    # Probe rows sort after equal-ordered events when inclusive, before otherwise.
    ev_flag, pr_flag = (0, 1) if inclusive else (1, 0)
    both = (ev.withColumn("_probe", F.lit(ev_flag))
            .unionByName(pr.withColumn("_probe", F.lit(pr_flag)), allowMissingColumns=True)
            .withColumn("_b", _bucket(F.col("_t"), bucket_seconds)))
    is_event = F.col("_probe") == F.lit(ev_flag)

    within = Window.partitionBy(*keys, "_b").orderBy("_t", "_tie", "_probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = both.withColumn("_same", F.max(F.when(is_event, F.col("_v"))).over(within))

    per_bucket = (both.groupBy(*keys, "_b")
                  .agg(F.max(F.when(is_event, F.col("_v"))).alias("_bm")))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, "_b", F.max("_bm").over(earlier).alias("_before"))

    result = (merged.where(~is_event)
              .join(before, [*keys, "_b"], "left")
              .withColumn(out, F.greatest(F.col("_same"), F.col("_before"))))
    return result.drop("_t", "_tie", "_v", "_probe", "_b", "_same", "_before")
