"""Reading a folder of stored bank tables and choosing where a job writes."""

from __future__ import annotations

import os
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.sinks import Store, session_store


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored export lines of a data folder."""
    return read_table(spark, data_dir, "feed_lines").select("feed_file", "line_no", "line")


def job_store(spark: SparkSession, data_dir: str) -> Store:
    """The store a job over ``data_dir`` writes to, under the session's warehouse.

    It is named for the whole path, so folders of the same name elsewhere have stores of their own.
    """
    path = data_dir.rstrip("/")
    return session_store(spark, f"{os.path.basename(path) or 'data'}-{md5(path.encode()).hexdigest()[:10]}")


def statement(name: str) -> str:
    """The SQL text stating what the query ``name`` returns, kept beside the plans."""
    from importlib import resources

    return resources.files("ledgerloom.plans").joinpath("sql", f"{name}.sql").read_text()


def statement_names() -> list[str]:
    from importlib import resources

    folder = resources.files("ledgerloom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
