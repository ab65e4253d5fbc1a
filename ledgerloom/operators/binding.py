"""Turn data lines into fields: by position under CSV rules, or by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.text import SEP, split_fields

# CSV rules of the typed dialect: pipe-separated, double quotes group a field
# and a doubled quote inside a quoted field stands for one quote.
CSV_OPTIONS = {"sep": SEP, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def split_delimited_rows(rows: DataFrame, schema: T.StructType, line_col: str = "line",
                         keep: list[str] | None = None) -> DataFrame:
    """Split pipe-delimited lines into text columns named by position.

    A short line pads the missing columns with NULL and a long line loses its
    extra fields, so the width always comes from ``schema``.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    parsed = F.from_csv(F.col(line_col), text_schema.simpleString(), CSV_OPTIONS)
    keep = keep or []
    return rows.select(*keep, parsed.alias("_f")).select(*keep, "_f.*")


def bind_by_header(fields: Column, names: Column) -> Column:
    """Map column names to the fields at the same positions.

    Pairs stop at the shorter list; of repeated names the later position wins.
    """
    n = F.least(F.size(fields), F.size(names))
    keys = F.slice(names, 1, n)
    values = F.slice(fields, 1, n)
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    last_of_name = F.filter(
        pairs,
        lambda p, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(n - i - 1, F.lit(0))), p["k"]),
    )
    return F.map_from_entries(last_of_name)


def bind_line(line: Column, names: Column, repeated_names: Column | None = None) -> Column:
    """Split a line on every pipe (no quoting) and bind it by ``names``.

    ``repeated_names`` (a per-section flag) selects the slower last-wins
    binding only for sections whose column line repeats a name; the others
    pair positions directly.
    """
    fields = split_fields(line)
    if repeated_names is None:
        return bind_by_header(fields, names)
    n = F.least(F.size(fields), F.size(names))
    direct = F.map_from_arrays(F.slice(names, 1, n), F.slice(fields, 1, n))
    return F.when(repeated_names, bind_by_header(fields, names)).otherwise(direct)


def has_repeated_names(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)
