"""Intermediate tables that later steps read back, so that a lost executor does not replay the work before them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def stored(df: DataFrame, by: str | list[str] | None = None, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written once as a Parquet table of its own and read back.

    With ``by`` the rows lie in a folder for each value of that column, or of those columns, so that a later step that wants
    one value reads no others.  ``reader`` is the session that reads the table back, if not that of ``df``.

    Unlike a cached frame it belongs to one run only: a later run over the same
    folder reads its input afresh and sees files that landed meanwhile.  The table lies in the
    cluster's checkpoint folder (``spark.checkpoint.dir``), or in the warehouse folder where none is
    set, and is deleted when the application ends.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    shared = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/tables-{uuid.uuid4().hex}"
    (df.write.partitionBy(by) if by else df.write).parquet(folder)
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(path)
    return (reader or spark).read.schema(df.schema).parquet(folder)


def stable(df: DataFrame) -> DataFrame:
    """Materialise one round of an iterative job and cut its lineage: by a checkpoint where a folder is set for them."""
    if df.sparkSession.sparkContext.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return stored(df)
