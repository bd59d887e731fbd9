"""Exact set-similarity join by prefix filtering.

Comparing every pair of sets is quadratic. With tokens in one global order
(rarest first), two sets whose Jaccard similarity is at least ``t`` must
share a token within their prefixes, where a set of size ``n`` keeps its
first ``n - ceil(t * n) + 1`` tokens. Candidates are pairs sharing a prefix
token whose sizes allow the threshold; each candidate's overlap is then
counted exactly. Rare-first order keeps frequent tokens (tracks in many
playlists) out of most prefixes, so the candidate join stays small, and no
pair that could reach the threshold is missed.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def jaccard_pairs(sets: DataFrame, entity: str, token: str, threshold: float) -> DataFrame:
    """``a, b, n_shared, jaccard`` for entities ``a < b`` with non-empty sets and
    Jaccard similarity at least ``threshold`` (0 < threshold <= 1).

    ``sets`` holds distinct ``(entity, token)`` rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    s = sets.select(F.col(entity).alias("e"), F.col(token).alias("t")).where(
        F.col("e").isNotNull() & F.col("t").isNotNull())
    freq = s.groupBy("t").agg(F.count("*").alias("_df"))
    sizes = s.groupBy("e").agg(F.count("*").alias("_n"))
    ranked = (s.join(freq, "t").join(sizes, "e")
              .withColumn("_r", F.row_number().over(Window.partitionBy("e").orderBy("_df", "t"))))
    # Prefix length n - ceil(t * n) + 1, with a small guard against float error.
    need = F.ceil(F.col("_n") * F.lit(threshold) - F.lit(1e-12))
    prefix = ranked.where(F.col("_r") <= F.col("_n") - need + 1).select("e", "t", "_n")

    left = prefix.select(F.col("e").alias("a"), "t", F.col("_n").alias("_na"))
    right = prefix.select(F.col("e").alias("b"), "t", F.col("_n").alias("_nb"))
    candidates = (left.join(right, "t")
                  .where((F.col("a") < F.col("b"))
                         & (F.col("_nb") >= F.col("_na") * threshold - 1e-9)
                         & (F.col("_na") >= F.col("_nb") * threshold - 1e-9))
                  .select("a", "b", "_na", "_nb").distinct())

    shared = (candidates.join(s.select(F.col("e").alias("a"), "t"), "a")
              .join(s.select(F.col("e").alias("b"), "t"), ["b", "t"])
              .groupBy("a", "b", "_na", "_nb").agg(F.count("*").alias("n_shared")))
    union = F.col("_na") + F.col("_nb") - F.col("n_shared")
    return (shared.withColumn("jaccard", F.col("n_shared") / union)
            .where(F.col("n_shared") >= F.lit(threshold) * union - F.lit(1e-9))
            .select("a", "b", "n_shared", "jaccard"))


