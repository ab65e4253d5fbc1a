"""Write loaded tables: staged atomic overwrite, append by column name, routing.

A store is a root folder holding one folder per table in a file format Spark
writes (parquet by default).  Writes never leave a half-written table behind:
new data goes to a staging folder first and is moved into place with a single
rename once the Spark job has committed.  A replaced version is moved aside
to ``<root>/_replaced/`` rather than deleted, so a bad load can be rolled back;
pruning old versions is left to the store's retention policy.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Store:
    """A folder of tables written in one file format."""

    root: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def staging(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{table}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class CatalogStore(Store):
    """Tables that are addressed by name in a database of the session's catalog.

    Each version of a table lies in a folder of its own under ``root``.  Replacing a table points its name at the new
    version, which is one change of the catalog; older versions stay until the store's retention policy takes them.
    """

    database: str = "default"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"


def _point_name_at(spark: SparkSession, store: CatalogStore, table: str, staged: str) -> None:
    """Make the complete version in ``staged`` the contents of the named table."""
    path = store.path(f"{table}-{uuid.uuid4().hex}")
    fs, target = _fs(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"could not move {staged} to {path}")
    schema = spark.read.format(store.fmt).load(path).schema
    name = store.name(table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store.database}`")
    if table_exists(spark, store, table) and spark.table(name).schema != schema:
        spark.sql(f"DROP TABLE {name}")
    if table_exists(spark, store, table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, store.fmt, schema)


def session_store(spark: SparkSession, name: str) -> Store:
    """A store named ``name`` under the session's warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return Store(f"{warehouse.rstrip('/')}/ledgerloom/{name}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, store: Store, table: str) -> bool:
    if isinstance(store, CatalogStore):
        return spark.catalog.databaseExists(store.database) and spark.catalog.tableExists(store.name(table))
    _finish_replacement(spark, store, table)
    fs, p = _fs(spark, store.path(table))
    return bool(fs.exists(p))


def scan_table(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """Read a stored table with its stored schema."""
    if isinstance(store, CatalogStore):
        return spark.table(store.name(table))
    _finish_replacement(spark, store, table)
    return spark.read.format(store.fmt).load(store.path(table))


def replace_folder(spark: SparkSession, store: Store, table: str, part: str, staged: str) -> None:
    """Replace one folder of a table by a complete staged one, as recoverably as a whole table."""
    _move_into_place(spark, store, f"{table}/{part}", staged)


def replace_table(spark: SparkSession, store: Store, table: str, staged: str) -> None:
    """Replace all folders of a table by a complete staged version in one step."""
    _move_into_place(spark, store, table, staged)


def _move_into_place(spark: SparkSession, store: Store, table: str, staged: str) -> None:
    """Make a complete staged version the table's next one, then put it in place.

    The first rename decides: before it the old version stands, after it the new one does, also
    when the job stops between the renames that follow, since the next access finishes them.
    """
    if isinstance(store, CatalogStore):
        _point_name_at(spark, store, table, staged)
        return
    _finish_replacement(spark, store, table)
    fs, following = _fs(spark, _following(store, table))
    fs.mkdirs(following.getParent())
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged), following):
        raise OSError(f"could not make {staged} the next version of {table}")
    _finish_replacement(spark, store, table)


def _following(store: Store, table: str) -> str:
    """Where the next version of a table, or of one folder ``<table>/<part>`` of it, waits for its place."""
    return f"{store.root.rstrip('/')}/_next/{table.replace('/', '!')}"


def _finish_replacement(spark: SparkSession, store: Store, table: str) -> None:
    """Put the next versions of a table and of its folders in place, if there are any, moving the old ones aside."""
    fs, waiting = _fs(spark, f"{store.root.rstrip('/')}/_next")
    if fs.exists(waiting):
        own = table.replace("/", "!")
        for name in sorted(s.getPath().getName() for s in fs.listStatus(waiting)):
            if name == own or name.startswith(f"{own}!"):
                _put_in_place(spark, store, name.replace("!", "/"))


def _put_in_place(spark: SparkSession, store: Store, table: str) -> None:
    fs, following = _fs(spark, _following(store, table))
    fs, target = _fs(spark, store.path(table))
    jvm = spark.sparkContext._jvm
    if fs.exists(target):
        aside = jvm.org.apache.hadoop.fs.Path(f"{store.root.rstrip('/')}/_replaced/{table.replace('/', '!')}-{uuid.uuid4().hex}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(target, aside):
            raise OSError(f"could not move {store.path(table)} aside")
    fs.mkdirs(target.getParent())
    if not fs.rename(following, target) and fs.exists(following):  # else a reader has just finished the step
        raise OSError(f"could not move the next version into {store.path(table)}")


def sink_overwrite(df: DataFrame, store: Store, table: str) -> int:
    """Replace a table's contents atomically and return the number of rows written.

    The rows are counted by an observation during the single write job.
    """
    spark = df.sparkSession
    staged = store.staging(table)
    obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(store.fmt).save(staged)
    _move_into_place(spark, store, table, staged)
    return int(obs.get["rows"])


def sink_overwrite_parts(parts: dict[str, DataFrame], store: Store, table: str) -> None:
    """Replace a table that is kept in several parts, such as its rows and what they were made from, all in one step."""
    spark = next(iter(parts.values())).sparkSession
    staged = store.staging(table)
    for name, df in parts.items():
        df.write.format(store.fmt).save(f"{staged}/{name}")
    _move_into_place(spark, store, table, staged)


def scan_part(spark: SparkSession, store: Store, table: str, part: str) -> DataFrame:
    """One part of a table written by :func:`sink_overwrite_parts`."""
    _finish_replacement(spark, store, table)
    return spark.read.format(store.fmt).load(f"{store.path(table)}/{part}")


def align_to_table(df: DataFrame, target_schema) -> DataFrame:
    """Order and cast ``df``'s columns by name to an existing table's schema.

    Columns the table has and ``df`` lacks become NULL; a column the table does
    not have is an error, so a drifting feed cannot silently lose data.
    """
    have = {c.lower(): c for c in df.columns}
    source_types = {c.lower(): t for c, t in df.dtypes}
    extra = sorted(set(have) - {f.name.lower() for f in target_schema.fields})
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")

    def fit(f):
        key = f.name.lower()
        if key not in have:
            return F.lit(None).cast(f.dataType)
        c = F.col(have[key])
        if source_types[key] == "string" and not isinstance(f.dataType, T.StringType):
            # Blank text from a column detected as text is a missing value in a typed column.
            c = F.when(F.trim(c) != "", c)
        return c.cast(f.dataType)

    return df.select(*[fit(f).alias(f.name) for f in target_schema.fields])


def load_exists(spark: SparkSession, store: Store, table: str, load: str) -> bool:
    fs, p = _fs(spark, f"{store.path(table)}/load={load}")
    return bool(fs.exists(p))


def sink_append(df: DataFrame, store: Store, table: str, partition: str | None = None) -> int:
    """Add rows to a table by column name, with no de-duplication.

    The first append fixes the table's schema.  With ``partition`` the rows
    land in their own ``load=<partition>`` folder, moved into place by one
    rename, so a load stopped part way leaves nothing in the table; a load
    already present is not written again (the call returns -1), which makes
    replays of the same load harmless.  Returns the number of rows appended.
    """
    spark = df.sparkSession
    if partition is not None and load_exists(spark, store, table, partition):
        return -1
    exists = table_exists(spark, store, table)
    out = df
    if exists:
        stored = scan_table(spark, store, table)
        schema = type(stored.schema)([f for f in stored.schema.fields if f.name != "load"])
        out = align_to_table(df, schema)
    obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:8]}")
    observed = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    staged = store.staging(table)
    if partition is None and exists and isinstance(store, CatalogStore):
        observed.write.insertInto(store.name(table))
        return int(obs.get["rows"])
    if partition is None and exists:
        observed.write.format(store.fmt).mode("append").save(store.path(table))
        return int(obs.get["rows"])
    if partition is None:
        observed.write.format(store.fmt).save(staged)
        _move_into_place(spark, store, table, staged)
    else:
        write_load(observed, store, table, partition)
    return int(obs.get["rows"])


def write_load(df: DataFrame, store: Store, table: str, load: str) -> None:
    """Write ``df`` as the load folder ``load`` of a table, put in place by one rename; a load already there stays."""
    spark = df.sparkSession
    if load_exists(spark, store, table, load):
        return
    staged = store.staging(table)
    df.write.format(store.fmt).save(staged)
    fs, target = _fs(spark, f"{store.path(table)}/load={load}")
    fs.mkdirs(target.getParent())
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"could not move staged data into {table}")


def sink_route_tables(tables: dict[str, DataFrame], store: Store, mode: str = "overwrite",
                      load_id: str | None = None) -> dict[str, int]:
    """Send each table of one feed to its own destination; returns rows written per table.

    ``mode`` is ``"overwrite"`` (atomic replace) or ``"append"`` (by column
    name, optionally under a load folder).  Tables are written one after
    another; each write is atomic on its own.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, got {mode!r}")
    written = {}
    for name, df in tables.items():
        if mode == "overwrite":
            written[name] = sink_overwrite(df, store, name)
        else:
            written[name] = sink_append(df, store, name, partition=load_id)
    return written


def skip_empty_tables(rows: DataFrame, sections: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only sections that have at least one row, so an empty one writes nothing."""
    return sections.join(rows.select(*keys).distinct(), keys, "left_semi")
