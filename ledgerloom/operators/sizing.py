"""Size checks that decide whether a small side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lineage import stored

# Rows a metadata table (sections, blocks, versions) may have and still be broadcast; its rows are
# narrow (keys, line numbers, at most a column list), so this keeps a broadcast to tens of megabytes.
DEFAULT_BROADCAST_ROWS = 100_000


def materialize_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Store a derived metadata table for this run and return it with its row count."""
    kept = stored(df)
    return kept, kept.count()


def broadcast_if_small(df: DataFrame, rows: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured row count is within ``limit``.

    Beyond the limit the join stays a shuffle join, which scales with the data.
    """
    return F.broadcast(df) if rows <= limit else df
