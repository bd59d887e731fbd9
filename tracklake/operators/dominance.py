"""Two-dimensional dominance counts within a group, without forming pairs.

For snapshots of a playlist, count the snapshots fetched later but landed
earlier. Joining every snapshot to every other of its playlist would be
quadratic in the most-fetched playlist. Instead the fetch-time axis (in
microseconds) is cut into aligned dyadic blocks:

* a snapshot ``a`` only needs snapshots ``b`` with ``a.fetched < b.fetched <
  a.landed`` (``b`` lands after it is fetched). That open range is the union
  of at most two aligned blocks per level (its canonical dyadic cover), so
  ``a`` becomes a few *probes* ``(group, level, block, a.landed)``;
* every snapshot is an *event* in the block holding its fetch time at each
  level up to the highest level any probe uses;
* within a ``(group, level, block)``, events and probes sorted by landing
  time give each probe, with a running count, the events landed before it.

Summing a probe's counts over its cover gives the exact answer. The work is
``O(n log L)`` for ``n`` snapshots and largest delay ``L``, independent of how
many snapshots one playlist holds, and every group is one aligned block of
one level rather than a whole playlist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _levels(max_span_micros: int) -> int:
    """Number of dyadic levels needed to cover a range of ``max_span_micros``."""
    return max(int(max_span_micros).bit_length(), 1)


def later_fetched_landed_before(snaps: DataFrame, group: str = "playlist_id",
                                key: str = "snapshot_id", fetched: str = "fetched_at",
                                landed: str = "landed_at",
                                out: str = "newer_landed_before") -> DataFrame:
    """``snaps`` with ``out``: rows of the same ``group`` with greater ``fetched``
    and smaller ``landed`` (both strict). ``key`` must identify a row.
    """
    base = snaps.select(group, key, fetched, landed,
                        F.unix_micros(fetched).alias("_f"), F.unix_micros(landed).alias("_l"))
    # Only the widest delay decides how many levels exist: one scalar.
    widest = base.agg(F.max(F.col("_l") - F.col("_f")).alias("w")).first()["w"]
    levels = _levels(max(int(widest or 0), 1))

    # Probes: canonical dyadic cover of the integer range [f + 1, l - 1]. At
    # level j the blocks inside the range are kmin..kmax; a block belongs to
    # the cover when its parent block is not inside the range.
    kmin = F.expr("(_f + shiftleft(1L, _j)) div shiftleft(1L, _j)")
    kmax = F.expr("_l div shiftleft(1L, _j) - 1")
    pmin = F.expr("(_f + shiftleft(1L, _j + 1)) div shiftleft(1L, _j + 1)")
    pmax = F.expr("_l div shiftleft(1L, _j + 1) - 1")
    probes = (base.where(F.col("_l") - F.col("_f") > 1)
              .select(group, key, "_f", "_l",
                      F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_j"))
              .select(group, key, "_l", "_j",
                      F.explode(F.array_distinct(F.array(kmin, kmax))).alias("_k"),
                      kmin.alias("_kmin"), kmax.alias("_kmax"), pmin.alias("_pmin"),
                      pmax.alias("_pmax"))
              .where((F.col("_k") >= F.col("_kmin")) & (F.col("_k") <= F.col("_kmax"))
                     & ~(F.expr("shiftright(_k, 1)").between(F.col("_pmin"), F.col("_pmax"))))
              .select(group, key, "_j", "_k", "_l", F.lit(1).alias("_probe")))

    # Events only in blocks that some probe asks about.
    asked = probes.select(group, "_j", "_k").distinct()
    events = (base.select(group, "_f", "_l",
                          F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_j"))
              .select(group, "_j", F.expr("shiftright(_f, _j)").alias("_k"), "_l")
              .join(asked, [group, "_j", "_k"], "left_semi")
              .select(group, F.lit(None).cast("string").alias(key), "_j", "_k", "_l",
                      F.lit(0).alias("_probe")))

    # Probes sort before events of equal landing time: only strictly earlier count.
    w = (Window.partitionBy(group, "_j", "_k").orderBy("_l", F.desc("_probe"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (probes.unionByName(events)
               .withColumn("_c", F.sum(1 - F.col("_probe")).over(w))
               .where(F.col("_probe") == 1)
               .groupBy(key).agg(F.sum("_c").cast("long").alias(out)))
    return (snaps.join(counted, key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long"))))
