"""A serial walk over export lines that applies the feed rules one line at a time.

Tests compare the distributed splitter with this walk, which reads each file
top to bottom exactly as a single reader would.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re
from collections import defaultdict

import pandas as pd

BOM = "﻿"
HDR_DYNAMIC = re.compile(r"^HDR\|([a-zA-Z0-9_]+)$")


def load_lines(data_dir: str) -> dict[str, list[tuple[int, str]]]:
    df = pd.read_parquet(f"{data_dir}/feed_lines.parquet")
    files: dict[str, list[tuple[int, str]]] = defaultdict(list)
    for f, n, line in df[["feed_file", "line_no", "line"]].itertuples(index=False):
        files[f].append((int(n), line))
    for f in files:
        files[f].sort()
    return files


def _clean_typed(n: int, line: str) -> str:
    if n == 1 and line.startswith(BOM):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def typed_walk(files):
    """Sections and data lines under the typed rules (every section kept)."""
    sections, data = [], []
    for f, lines in files.items():
        cur = None
        last_line = lines[-1][0] if lines else 0
        for n, raw in lines:
            line = _clean_typed(n, raw)
            if line.startswith("HDR|"):
                if cur is not None:
                    cur["end_line"] = n - 1
                cur = {"feed_file": f, "hdr_line": n, "table_name": line[4:], "column_line": None,
                       "columns": None, "footer_count": None, "footer_seen": False, "data_lines": 0,
                       "end_line": last_line}
                sections.append(cur)
                continue
            if cur is None:
                continue
            if line.startswith("FTR|"):
                if not cur["footer_seen"]:
                    cur["footer_seen"] = True
                    m = re.match(r"^FTR\|RECORDCOUNT\|(.*)$", line)
                    if m and re.fullmatch(r"\s*[+-]?\d+\s*", m.group(1)):
                        cur["footer_count"] = int(m.group(1))
                continue
            if cur["column_line"] is None:
                cur["column_line"] = n
                cur["columns"] = line.split("|")
                continue
            if line.strip() == "":
                continue
            cur["data_lines"] += 1
            data.append({"feed_file": f, "line_no": n, "hdr_line": cur["hdr_line"],
                         "table_name": cur["table_name"], "line": line})
    return sections, data


def typed_kept(files, names):
    """Data lines of registered sections, only the last section per table per file."""
    sections, data = typed_walk(files)
    last = {}
    for s in sections:
        last[(s["feed_file"], s["table_name"])] = s["hdr_line"]
    return [d for d in data if d["table_name"] in names
            and last[(d["feed_file"], d["table_name"])] == d["hdr_line"]]


def dynamic_walk(files):
    """Sections and bound records under the dynamic rules."""
    sections, records = [], []
    for f, lines in files.items():
        table, headers, cur = None, None, None
        last_line = lines[-1][0] if lines else 0
        for n, raw in lines:
            line = raw[1:] if n == 1 and raw.startswith(BOM) else raw
            line = line.strip()
            if not line:
                continue
            m = HDR_DYNAMIC.match(line)
            if m:
                if cur is not None:
                    cur["end_line"] = n - 1
                table, headers = m.group(1).lower(), None
                cur = {"feed_file": f, "hdr_line": n, "table_name": table, "column_line": None,
                       "columns": None, "footer_count": None, "end_line": last_line, "footer_seen": False}
                sections.append(cur)
                continue
            if line.startswith("FTR|"):
                if cur is not None and not cur["footer_seen"]:
                    cur["footer_seen"] = True
                    mm = re.match(r"^FTR\|RECORDCOUNT\|(.*)$", line)
                    if mm and re.fullmatch(r"\s*[+-]?\d+\s*", mm.group(1)):
                        cur["footer_count"] = int(mm.group(1))
                table, headers = None, None
                continue
            if table is None:
                continue
            if headers is None:
                headers = line.split("|")
                cur["column_line"] = n
                cur["columns"] = headers
                continue
            records.append({"feed_file": f, "line_no": n, "table_name": table,
                            "record": dict(zip(headers, line.split("|")))})
    return sections, records


def csv_fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter="|", quotechar='"', doublequote=True))


_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_DEC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
_TS = re.compile(r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?\s*"
                 r"(Z|[+-]\d{2}:?\d{2})?)?\s*$")


def cast_text(v, type_name: str):
    """Cast export text as the typed load does; None when blank or not castable."""
    if v is None or v.strip() == "":
        return None
    if type_name in ("bigint", "int"):
        if not _INT.match(v):
            return None
        x = int(v.strip())
        lim = 2 ** 63 if type_name == "bigint" else 2 ** 31
        return x if -lim <= x < lim else None
    if type_name.startswith("decimal"):
        p, s = [int(x) for x in type_name[8:-1].split(",")]
        if not _DEC.match(v):
            return None
        d = decimal.Decimal(v.strip()).quantize(decimal.Decimal(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
        return d if abs(d) < decimal.Decimal(10) ** (p - s) else None
    if type_name == "timestamp":
        m = _TS.match(v)
        if not m:
            return None
        y, mo, d, hh, mi, ss, frac, off = m.groups()
        try:
            t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                            int((frac or ".0")[1:].ljust(6, "0")))
        except ValueError:
            return None
        if off and off != "Z":
            sign = 1 if off[0] == "+" else -1
            digits = off[1:].replace(":", "")
            t = t - sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
        return t
    return v


def typed_rows(files, section: str, schema: list[tuple[str, str]]):
    out = []
    for d in typed_kept(files, {section}):
        if d["table_name"] != section:
            continue
        fields = csv_fields(d["line"])
        fields = (fields + [None] * len(schema))[: len(schema)]
        out.append(tuple(cast_text(v, t) if t != "string" else (None if v is None or v.strip(" ") == "" else v)
                         for v, (_, t) in zip(fields, schema)))
    return out
