"""Continuous jobs over the transaction stream: hourly channel windows, per-account totals, alerts.

Aggregations keep their running totals in Spark's state store and emit, each
micro-batch, the groups that changed (update mode); the batch is then merged
into the stored result by key.  No watermark is set on the aggregations, so
a late row is never dropped: the state of a window lives as long as the
query.  Hourly windows per channel grow with the time span, not the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.money import SUM_TYPE
from ledgerloom.sources.sinks import Store, _fs, replace_folder, replace_table, scan_table, sink_overwrite, table_exists

DEFAULT_BUCKETS = 64


def transaction_stream(spark: SparkSession, source: str, schema: StructType,
                       files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _run_with_state(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run an aggregation whose state has at most one part per core.

    Every micro-batch restores and saves each part, even one without new rows, so many small parts cost far more than
    their rows.  A checkpoint keeps the number of parts it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, usual)
    query.awaitTermination()


def _null_safe_key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_small_table(batch: DataFrame, store: Store, table: str, keys: list[str]) -> None:
    """Replace the rows of ``table`` whose keys are in ``batch`` (NULL keys match NULL)."""
    spark = batch.sparkSession
    if table_exists(spark, store, table):
        current = scan_table(spark, store, table)
        kept = current.join(batch.select(*keys), _null_safe_key_match(current, batch, keys), "left_anti")
        merged = kept.unionByName(batch)
    else:
        merged = batch
    sink_overwrite(merged, store, table)


def upsert_by_key(batch: DataFrame, store: Store, table: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert rows into a table hash-partitioned by ``key`` into ``buckets`` folders.

    Only the buckets the batch touches are rewritten: each is rebuilt as one file from
    its stored rows and the batch, staged, then moved into place.  A batch that touches every stored
    bucket replaces the table in one step.
    """
    spark = batch.sparkSession
    keyed = batch.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    touched = {r["bucket"] for r in keyed.select("bucket").distinct().collect()}
    if not touched:
        return
    stored = _stored_buckets(spark, store, table)
    rows = keyed.withColumn("_new", F.lit(1))
    if stored & touched:
        current = spark.read.schema(keyed.schema).parquet(store.path(table)).where(F.col("bucket").isin(list(touched)))
        rows = rows.unionByName(current.withColumn("_new", F.lit(0)))
    newest = F.max("_new").over(Window.partitionBy("bucket", key))
    staged = store.staging(table)
    rows.repartition("bucket").withColumn("_newest", newest) \
        .where((F.col("_new") == F.col("_newest")) | F.col(key).isNull()).drop("_new", "_newest") \
        .write.partitionBy("bucket").parquet(staged)
    if stored <= touched:
        replace_table(spark, store, table, staged)
        return
    for b in sorted(touched):
        replace_folder(spark, store, table, f"bucket={b}", f"{staged}/bucket={b}")


def _stored_buckets(spark: SparkSession, store: Store, table: str) -> set[int]:
    if not table_exists(spark, store, table):  # this also finishes replacements that an earlier run has begun
        return set()
    fs, root = _fs(spark, store.path(table))
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return {int(n.removeprefix("bucket=")) for n in names if n.startswith("bucket=")}


def channel_windows(events: DataFrame) -> DataFrame:
    """Hourly tumbling-window counts and values per channel by event time."""
    e = events.where(F.col("TransactionDateTime").isNotNull())
    return e.groupBy(F.window("TransactionDateTime", "1 hour").alias("w"), "Channel").agg(
        F.count("*").alias("txn_count"), F.coalesce(F.sum("Amount"), F.lit(0)).cast(SUM_TYPE).alias("value"))


def run_channel_windows(spark: SparkSession, source: str, schema: StructType, store: Store, checkpoint: str,
                        files_per_batch: int | None = 1, table: str = "channel_hourly") -> None:
    def batch(df: DataFrame, batch_id: int) -> None:
        out = df.select(F.col("w.start").alias("window_start"), "Channel", "txn_count", "value")
        merge_small_table(out, store, table, ["window_start", "Channel"])

    agg = channel_windows(transaction_stream(spark, source, schema, files_per_batch))
    _run_with_state(spark, agg.writeStream.outputMode("update").foreachBatch(batch), checkpoint)


def account_totals(events: DataFrame) -> DataFrame:
    e = events.where(F.col("AccountID").isNotNull())
    return e.groupBy("AccountID").agg(
        F.count("*").alias("txn_count"),
        F.coalesce(F.sum("Amount"), F.lit(0)).cast(SUM_TYPE).alias("net_amount"),
        F.max("TransactionDateTime").alias("last_event_at"))


def run_account_totals(spark: SparkSession, source: str, schema: StructType, store: Store, checkpoint: str,
                       files_per_batch: int | None = 1, table: str = "account_totals") -> None:
    """Running totals per account, upserted into a bucketed stored table each batch."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()  # the upsert reads it several times, and each time would update the state again
        try:
            upsert_by_key(df, store, table, "AccountID")
        finally:
            df.unpersist()

    agg = account_totals(transaction_stream(spark, source, schema, files_per_batch))
    _run_with_state(spark, agg.writeStream.outputMode("update").foreachBatch(batch), checkpoint)


def large_transaction_alerts(events: DataFrame, accounts: DataFrame, threshold: str = "10000.00") -> DataFrame:
    """Transactions of at least ``threshold`` in absolute amount, with the owning customer and branch."""
    big = events.where(F.abs(F.col("Amount")) >= F.lit(threshold).cast("decimal(18,2)"))
    owners = accounts.select(F.col("AccountID").alias("_acc"), "CustomerID", "BranchID")
    j = big.join(owners, big["AccountID"] == owners["_acc"], "left")
    return j.select("TransactionID", "AccountID", "TransactionDateTime", "Amount", "CustomerID", "BranchID")


def run_large_transaction_alerts(spark: SparkSession, source: str, schema: StructType, accounts: DataFrame,
                                 sink: str, checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Alerts written once each to a parquet sink (the file sink commits per batch)."""
    alerts = large_transaction_alerts(transaction_stream(spark, source, schema, files_per_batch), accounts)
    _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
