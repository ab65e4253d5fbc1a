"""Split multi-table export feeds into sections without a serial pass.

An export holds many tables one after another: ``HDR|<name>``, a column line,
pipe-delimited rows, ``FTR|RECORDCOUNT|<n>``.  A row belongs to the nearest
opening line above it, which a single reader settles by walking the file.
Here the walk is replaced by joins that scale with the data:

1. The opening lines are few.  A window over them alone (``lead``) gives each
   section its line range.
2. Every line gets a block number, ``line_no div block_lines``, and every
   section range is exploded to the blocks it overlaps.  Lines meet their
   section through an equi-join on ``(feed_file, block)`` plus a range
   condition, so no join key ever holds more than ``block_lines`` lines, even
   when one file or one section holds a third of the feed.
3. Section facts (column line, first footer, counts) come from one
   aggregation with map-side partial aggregation.

The section table is stored for the run and counted; it is broadcast only when the
count is within a limit, otherwise the block join runs as a shuffle join.

Two dialects are supported.  ``typed`` keeps lines as sent (trailing CR and a
leading byte-order mark removed), opens a section at any ``HDR|`` line and
skips footers without closing the section.  ``dynamic`` strips every line,
skips blank ones, opens a section only at ``HDR|`` plus letters, digits and
underscores (lower-cased), and closes it at the first footer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    FTR_COUNT_RE,
    FTR_PREFIX,
    HDR_DYNAMIC_RE,
    HDR_PREFIX,
    drop_bom,
    drop_trailing_cr,
    is_blank,
    split_fields,
    strip,
)
from ledgerloom.operators.lineage import stored
from ledgerloom.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

DIALECTS = ("typed", "dynamic")
DEFAULT_BLOCK_LINES = 1 << 16


def _check_dialect(dialect: str) -> None:
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, got {dialect!r}")


def normalize_lines(lines: DataFrame, dialect: str) -> DataFrame:
    """Clean raw ``(feed_file, line_no, line)`` rows as the dialect reads them.

    typed: a byte-order mark at the start of a file and one trailing CR are
    removed; nothing else changes.  dynamic: the mark is removed, the line is
    stripped at both ends and blank lines are dropped.
    """
    _check_dialect(dialect)
    raw = F.col("line")
    cleaned = F.when(F.col("line_no") == 1, drop_bom(raw)).otherwise(raw)
    if dialect == "typed":
        return lines.select("feed_file", "line_no", drop_trailing_cr(cleaned).alias("line"))
    stripped = lines.select("feed_file", "line_no", strip(cleaned).alias("line"))
    return stripped.where(F.col("line") != "")


def _blank_line(dialect: str) -> Column:
    """Whether a normalised line is blank; in the dynamic dialect those are gone."""
    return is_blank(F.col("line")) if dialect == "typed" else F.lit(False)


def mark_lines(norm: DataFrame, dialect: str) -> DataFrame:
    """Add ``is_hdr``, ``is_ftr`` and the opened ``table_name`` to normalised lines."""
    _check_dialect(dialect)
    line = F.col("line")
    if dialect == "typed":
        is_hdr = line.startswith(HDR_PREFIX)
        name = F.substring(line, len(HDR_PREFIX) + 1, 1 << 30)
    else:
        is_hdr = line.rlike(HDR_DYNAMIC_RE)
        name = F.lower(F.regexp_extract(line, HDR_DYNAMIC_RE, 1))
    is_ftr = ~is_hdr & line.startswith(FTR_PREFIX)
    return norm.select(
        "feed_file", "line_no", "line",
        is_hdr.alias("is_hdr"),
        is_ftr.alias("is_ftr"),
        F.when(is_hdr, name).alias("table_name"),
    )


def _block_span(lo: str, hi: str, block_lines: int) -> tuple[Column, Column]:
    b = F.lit(block_lines)
    return ((F.col(lo) + 1) / b).cast("long"), (F.col(hi) / b).cast("long")


def measure_ranges(ranges: DataFrame, lo: str, hi: str, block_lines: int = DEFAULT_BLOCK_LINES) -> int:
    """Rows the block table of ``ranges`` will have once exploded, in one aggregation."""
    first_block, last_block = _block_span(lo, hi, block_lines)
    row = ranges.where(F.col(hi) > F.col(lo)).select(F.sum(last_block - first_block + 1).alias("n")).first()
    return int(row["n"] or 0)


def attach_ranges(lines: DataFrame, ranges: DataFrame, lo: str, hi: str,
                  block_lines: int = DEFAULT_BLOCK_LINES,
                  broadcast_limit: int = DEFAULT_BROADCAST_ROWS,
                  block_rows: int | None = None) -> DataFrame:
    """Join each line to the range of its file with ``lo < line_no <= hi``.

    ``ranges`` must hold ``feed_file``, ``lo`` and ``hi`` and may carry more
    columns; ranges of one file must not overlap.  The join key is
    ``(feed_file, block)``, so the work per key is bounded by ``block_lines``.

    ``block_rows`` is a measured upper bound on the exploded block table
    (:func:`measure_ranges`); the table is broadcast only when it is within
    ``broadcast_limit``.  Long ranges explode into many blocks, so the number
    of ranges alone is not a size bound.  Without ``block_rows`` the join is
    left to the planner.
    """
    first_block, last_block = _block_span(lo, hi, block_lines)
    nonempty = ranges.where(F.col(hi) > F.col(lo))
    blocks = nonempty.withColumn("_block", F.explode(F.sequence(first_block, last_block)))
    if block_rows is not None:
        blocks = broadcast_if_small(blocks, block_rows, broadcast_limit)
    keyed = lines.withColumn("_block", (F.col("line_no") / F.lit(block_lines)).cast("long"))
    joined = keyed.join(blocks, ["feed_file", "_block"], "inner")
    return joined.where((F.col("line_no") > F.col(lo)) & (F.col("line_no") <= F.col(hi))).drop("_block")


def _section_bounds(lines: DataFrame, marked: DataFrame) -> DataFrame:
    """One row per opening line: ``feed_file, hdr_line, table_name, end_line``."""
    file_ends = lines.groupBy("feed_file").agg(F.max("line_no").alias("_file_end"))
    markers = marked.where("is_hdr").select("feed_file", F.col("line_no").alias("hdr_line"), "table_name")
    by_file = Window.partitionBy("feed_file").orderBy("hdr_line")
    return (
        markers.withColumn("_next_hdr", F.lead("hdr_line").over(by_file))
        .join(file_ends, "feed_file")
        .select(
            "feed_file", "hdr_line", "table_name",
            F.coalesce(F.col("_next_hdr") - 1, F.col("_file_end")).alias("end_line"),
        )
    )


def feed_sections(lines: DataFrame, dialect: str,
                  block_lines: int = DEFAULT_BLOCK_LINES,
                  broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every section of every file with its facts (see :func:`feed_section_table`)."""
    return feed_section_table(lines, dialect, block_lines, broadcast_limit)[0]


def feed_section_table(lines: DataFrame, dialect: str,
                       block_lines: int = DEFAULT_BLOCK_LINES,
                       broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Every section of every file with its facts, and the number of sections.

    The count returned is the number of blocks the sections span (at least
    the number of sections), measured once with one aggregation; tables
    derived from the sections (kept sections, data ranges inside them) span
    no more blocks, so they reuse it as their size bound.

    Columns: ``feed_file, hdr_line, end_line, table_name, column_line,
    columns, footer_line, footer_count, data_end, data_lines``.
    ``data_end`` is the last line that may hold data (the line before the
    first footer in the dynamic dialect).  ``data_lines`` counts lines that are
    not the column line, not a footer and not blank, up to ``data_end``
    (typed dialect; the dynamic loads count bound records instead).

    Section facts come from one hash aggregation of line numbers; the text
    of the few lines it picks (column lines and first footers) is then
    fetched with a broadcast join, so no aggregation buffers line text.
    """
    norm = normalize_lines(lines, dialect)
    marked = mark_lines(norm, dialect)
    bounds = stored(_section_bounds(lines, marked))
    n_blocks = measure_ranges(bounds, "hdr_line", "end_line", block_lines)
    n_bounds = max(n_blocks, 1)
    tagged = attach_ranges(
        marked.where(~F.col("is_hdr")).drop("table_name"),
        bounds.select("feed_file", "hdr_line", "end_line"),
        "hdr_line", "end_line", block_lines, broadcast_limit, n_blocks,
    )
    blank = _blank_line(dialect)
    ftr = F.col("is_ftr")
    if dialect == "typed":
        candidate = ~ftr
    else:
        candidate = F.lit(True)
    stats = tagged.groupBy("feed_file", "hdr_line").agg(
        F.min(F.when(candidate, F.col("line_no"))).alias("_first"),
        F.min(F.when(candidate & ~blank, F.col("line_no"))).alias("_first_text"),
        F.min(F.when(ftr, F.col("line_no"))).alias("footer_line"),
        F.count_if(~ftr & ~blank).alias("_content"),
    )
    if dialect == "typed":
        column_line = F.col("_first")
    else:
        column_line = F.when(F.col("footer_line").isNull() | (F.col("_first") != F.col("footer_line")),
                             F.col("_first"))
    stats = stored(stats.withColumn("column_line", column_line))
    wanted = stats.select("feed_file", F.col("column_line").alias("line_no")).unionByName(
        stats.select("feed_file", F.col("footer_line").alias("line_no"))).where(F.col("line_no").isNotNull())
    texts = marked.select("feed_file", "line_no", "line").join(
        broadcast_if_small(wanted, 2 * n_bounds, broadcast_limit), ["feed_file", "line_no"], "left_semi")
    col_text = texts.select("feed_file", F.col("line_no").alias("column_line"), F.col("line").alias("_col_text"))
    ftr_text = texts.select("feed_file", F.col("line_no").alias("footer_line"), F.col("line").alias("_ftr_text"))
    facts = stats.join(col_text, ["feed_file", "column_line"], "left").join(ftr_text, ["feed_file", "footer_line"], "left")
    columns = split_fields(F.col("_col_text"))
    footer = F.col("_ftr_text")
    footer_count = F.when(footer.rlike(FTR_COUNT_RE),
                          F.regexp_extract(footer, FTR_COUNT_RE, 1).try_cast("bigint"))
    if dialect == "typed":
        data_end = F.col("end_line")
        column_counted = F.col("column_line").isNotNull() & (F.col("_first_text") == F.col("column_line"))
        data_lines = F.col("_content") - F.when(column_counted, 1).otherwise(0)
    else:
        data_end = F.coalesce(F.col("footer_line") - 1, F.col("end_line"))
        data_lines = F.lit(None).cast("bigint")
    table = bounds.join(facts, ["feed_file", "hdr_line"], "left").select(
        "feed_file", "hdr_line", "end_line", "table_name",
        "column_line",
        F.when(F.col("column_line").isNotNull(), columns).alias("columns"),
        "footer_line",
        footer_count.alias("footer_count"),
        data_end.alias("data_end"),
        F.coalesce(data_lines, F.lit(0)).cast("bigint").alias("data_lines"),
    )
    return table, n_bounds


def section_data_lines(lines: DataFrame, sections: DataFrame, dialect: str,
                       block_lines: int = DEFAULT_BLOCK_LINES,
                       broadcast_limit: int = DEFAULT_BROADCAST_ROWS,
                       sections_rows: int | None = None) -> DataFrame:
    """Data lines of the given sections: after the column line, up to ``data_end``.

    ``sections_rows`` is a measured bound on the blocks the sections span (as
    returned by :func:`feed_section_table`).  Footer and blank lines are never
    data.  Returns ``feed_file, line_no,
    line`` plus every column of ``sections`` except the range bounds.
    """
    norm = normalize_lines(lines, dialect)
    marked = mark_lines(norm, dialect)
    candidates = marked.where(~F.col("is_hdr") & ~F.col("is_ftr") & ~_blank_line(dialect))
    ranges = sections.where(F.col("column_line").isNotNull())
    extra = [c for c in ranges.columns if c not in ("feed_file",)]
    joined = attach_ranges(
        candidates.select("feed_file", "line_no", "line"),
        ranges.select("feed_file", *extra),
        "column_line", "data_end", block_lines, broadcast_limit, sections_rows,
    )
    return joined


def keep_last_section(sections: DataFrame) -> DataFrame:
    """Flag the last section of each table within each file (``kept``).

    Only the section with the greatest ``hdr_line`` per ``(feed_file,
    table_name)`` counts in the typed dialect, even when it has no rows.
    """
    per_table = Window.partitionBy("feed_file", "table_name")
    return sections.withColumn("kept", F.col("hdr_line") == F.max("hdr_line").over(per_table))


def filter_known_tables(sections: DataFrame, names: list[str]) -> DataFrame:
    """Keep sections whose name is registered, matched case-sensitively."""
    return sections.where(F.col("table_name").isin(list(names)))


def tag_sections(lines: DataFrame, dialect: str, block_lines: int = DEFAULT_BLOCK_LINES,
                 broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every line after an opening line, with its section's ``hdr_line`` and ``table_name``.

    Lines before the first opening line of a file are dropped.  Footer lines
    are kept and flagged (``is_ftr``) so that :func:`apply_footers` can apply
    the dialect's footer rule.
    """
    norm = normalize_lines(lines, dialect)
    marked = mark_lines(norm, dialect)
    bounds = stored(_section_bounds(lines, marked))
    n = measure_ranges(bounds, "hdr_line", "end_line", block_lines)
    return attach_ranges(marked.where(~F.col("is_hdr")).drop("table_name", "is_hdr"),
                         bounds, "hdr_line", "end_line", block_lines, broadcast_limit, n).drop("end_line")


def apply_footers(tagged: DataFrame, dialect: str) -> DataFrame:
    """Remove footer lines; in the dynamic dialect also every line after a section's first footer.

    The first footer per section comes from one aggregation over footer lines
    only, joined back on the section.
    """
    _check_dialect(dialect)
    if dialect == "typed":
        return tagged.where(~F.col("is_ftr"))
    first = tagged.where("is_ftr").groupBy("feed_file", "hdr_line").agg(F.min("line_no").alias("_ftr"))
    j = tagged.join(first, ["feed_file", "hdr_line"], "left")
    return j.where(~F.col("is_ftr") & (F.col("_ftr").isNull() | (F.col("line_no") < F.col("_ftr")))).drop("_ftr")


def extract_column_headers(tagged: DataFrame, dialect: str) -> tuple[DataFrame, DataFrame]:
    """Split tagged lines (footers applied) into the section table and the data rows.

    The first remaining line of a section is its column line: returned in the
    section table with its split ``columns``; the rows are the lines after it
    (blank lines dropped).
    """
    first = tagged.groupBy("feed_file", "hdr_line", "table_name").agg(
        F.min(F.struct("line_no", "line")).alias("_c"))
    columns = split_fields(F.col("_c.line"))
    sections = first.select("feed_file", "hdr_line", "table_name", F.col("_c.line_no").alias("column_line"),
                            columns.alias("columns"))
    keyed = sections.select("feed_file", "hdr_line", "column_line")
    rows = tagged.join(keyed, ["feed_file", "hdr_line"]).where(
        (F.col("line_no") > F.col("column_line")) & ~is_blank(F.col("line"))).drop("column_line")
    return sections, rows
