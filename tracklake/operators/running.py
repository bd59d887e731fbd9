"""Running totals per key in order, for keys of any size.

One window per key would put a key with a large share of all rows into one
task. Time is cut into fixed buckets instead: a window adds up each bucket of a
key, and each bucket's total is carried to the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400


def running_total(df: DataFrame, keys: list[str], time: str, tie: str, value: str, out: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the key's rows up to and with this one.

    Rows are ordered by ``(time, tie)``, which tells the rows of a key apart.
    """
    bucketed = df.withColumn("_b", F.floor(F.unix_micros(time) / F.lit(bucket_seconds * 1_000_000)))
    so_far = Window.partitionBy(*keys, "_b").orderBy(time, tie).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (bucketed.groupBy(*keys, "_b").agg(F.sum(value).alias("_s"))
               .select(*keys, "_b", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before")))
    return (bucketed.withColumn("_within", F.sum(value).over(so_far)).join(carried, [*keys, "_b"])
            .withColumn(out, F.col("_within") + F.col("_before")).drop("_b", "_within", "_before"))
