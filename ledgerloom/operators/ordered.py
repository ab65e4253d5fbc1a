"""Ordered per-key computations that stay exact when one key holds a third of the rows.

A window partitioned by the key alone sorts all of a hot key's rows in one
task.  These helpers partition by ``(key, bucket)`` instead, where the bucket
is a time slice of the ordering column, and carry the little state that
crosses a bucket edge through a small per-(key, bucket) table joined back on
the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def time_bucket(ts: Column, micros: int = HOUR_MICROS) -> Column:
    """The index of the fixed-length time slice holding ``ts``."""
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(micros))) / F.lit(micros)).cast("long")


def previous_in_key(df: DataFrame, key: str, order_cols: list[str], carry_cols: list[str],
                    bucket: str) -> DataFrame:
    """Add ``_prev``: a struct of ``carry_cols`` from the previous row of the key.

    Rows are ordered by ``order_cols`` (ascending, no NULLs), and ``bucket``
    must not decrease along that order.  The first row of a key has a NULL
    ``_prev``.
    """
    within = Window.partitionBy(key, bucket).orderBy(*order_cols)
    local = df.withColumn("_prev_local", F.lag(F.struct(*carry_cols)).over(within))
    ordered = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    carried_cols = [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry_cols)]
    last = df.groupBy(key, bucket).agg(F.max(F.struct(*ordered, *carried_cols)).alias("_last"))
    buckets = Window.partitionBy(key).orderBy(bucket)
    carry = last.select(key, bucket, F.lag("_last").over(buckets).alias("_carry"))
    j = local.join(carry, [key, bucket])
    carried = F.when(F.col("_carry").isNotNull(),
                     F.struct(*[F.col(f"_carry._c{i}").alias(c) for i, c in enumerate(carry_cols)]))
    return j.withColumn("_prev", F.coalesce(F.col("_prev_local"), carried)).drop("_prev_local", "_carry")


def running_max_in_key(df: DataFrame, key: str, order_cols: list[str], value: Column, bucket: str,
                       out: str) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` (NULLs ignored) along the key's order; equal places share it."""
    within = Window.partitionBy(key, bucket).orderBy(*order_cols).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_v", value).withColumn("_run_local", F.max("_v").over(within))
    per_bucket = local.groupBy(key, bucket).agg(F.max("_v").alias("_bmax"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, bucket, F.max("_bmax").over(before).alias("_carry"))
    j = local.join(carry, [key, bucket])
    return j.withColumn(out, F.greatest("_run_local", "_carry")).drop("_v", "_run_local", "_carry")


def count_ahead_in_key(df: DataFrame, key: str, ts: str, horizon_micros: int,
                       bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``ahead``: rows of the key with time in ``[ts, ts + horizon)``, the row included.

    Each row is also copied, as a look-ahead row, into the previous bucket
    when it lies within ``horizon`` of its bucket's start, so a range window
    per ``(key, bucket)`` sees every row it needs.  ``horizon`` must not
    exceed the bucket length.
    """
    if horizon_micros > bucket_micros:
        raise ValueError("horizon must not exceed the bucket length")
    micros = F.unix_micros(F.col(ts))
    b = time_bucket(F.col(ts), bucket_micros)
    owned = df.withColumn("_b", b).withColumn("_m", micros).withColumn("_own", F.lit(True))
    ahead = owned.where(F.col("_m") - F.col("_b") * F.lit(bucket_micros) < F.lit(horizon_micros)) \
        .withColumn("_b", F.col("_b") - 1).withColumn("_own", F.lit(False))
    both = owned.unionByName(ahead)
    frame = Window.partitionBy(key, "_b").orderBy("_m").rangeBetween(0, horizon_micros - 1)
    counted = both.withColumn("ahead", F.count(F.lit(1)).over(frame))
    return counted.where("_own").drop("_b", "_m", "_own")
