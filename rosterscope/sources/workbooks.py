"""Uploaded ``.xlsx`` workbooks: cell values of the first sheet, read on the executors.

A workbook is a zip of XML parts and cannot be split, so each file is parsed whole by
one Python task (``mapInPandas``), and files spread across tasks.  Only the first
sheet in workbook order is read: row 1 is a title, row 2 the headers, data from row 3.
Strings are kept byte for byte; shared and inline strings read alike.

The parse yields one record per file (readable flag, headers and data rows), so one
parse serves both the column check and the row ingest.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Sheet header -> scoring input column, with the column's type.
HEADER_COLUMNS = (
    ("Nome", "name", "string"),
    ("R", "role", "string"),
    ("Squadra", "team", "string"),
    ("Qt.A", "quote", "double"),
    ("FVM M", "market_value", "double"),
    ("Pv", "appearances", "long"),
    ("Fm", "fantasy_avg", "double"),
    ("Gf", "goals", "long"),
    ("Ass", "assists", "long"),
    ("Amm", "yellows", "long"),
    ("Esp", "reds", "long"),
    ("Rp", "pens_saved", "long"),
    ("Rc", "pens_taken", "long"),
)

# Headers each kind of sheet must carry, in declared order.
REQUIRED_HEADERS = {
    "quotes": ("Nome", "R", "Squadra", "FVM M", "Qt.A"),
    "stats": ("Nome", "R", "Squadra", "Fm", "Pv", "Gf", "Ass", "Amm", "Esp", "Rp", "Rc"),
}
QUOTE_MARKERS = ("FVM M", "Qt.A")

ROW_FIELDS = [T.StructField("row_ord", T.LongType())] + [
    T.StructField(col, {"string": T.StringType(), "double": T.DoubleType(),
                        "long": T.LongType()}[kind])
    for _, col, kind in HEADER_COLUMNS]
ROW_TYPE = T.StructType(ROW_FIELDS)

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(ROW_TYPE)),
])

INGEST_COLUMNS = ("path", "row_ord", "kind", "name", "role", "team", "quote", "market_value",
                  "appearances", "fantasy_avg", "goals", "assists", "yellows", "reds",
                  "pens_saved", "pens_taken")

# Rows a sheet can have.
LAST_ROW = 1 << 20

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    """Concatenated text of a string item: plain ``<t>`` or rich-text runs."""
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> tuple[str, str | None]:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = book.find(f"{_NS}sheets")
    first = sheets.find(f"{_NS}sheet") if sheets is not None else None
    if first is None:
        raise ValueError("workbook has no sheet")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_REL_NS}Relationship")}
    shared = next((t for r, t in targets.items()
                   if t and t.endswith("sharedStrings.xml")), None)

    def resolve(target):
        target = target.lstrip("/")
        return target if target.startswith("xl/") else "xl/" + target

    sheet = targets.get(first.get(_DOC_REL))
    if sheet is None:
        raise ValueError("first sheet has no part")
    return resolve(sheet), (resolve(shared) if shared else None)


def _cell_value(c, shared: list):
    """A cell's text or number; null when blank.  Dates and the like stay text."""
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(f"{_NS}is")
        return (_text(node) or None) if node is not None else None
    v = c.find(f"{_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)] or None
    if kind in ("str", "e"):
        return v.text
    try:
        return float(v.text)
    except ValueError:
        return v.text


def read_first_sheet(content: bytes) -> dict:
    """Cells of the first sheet as ``{row_number: {column_index: value}}``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        sheet_path, shared_path = _first_sheet_path(z)
        shared = []
        if shared_path and shared_path in z.namelist():
            sst = ElementTree.fromstring(z.read(shared_path))
            shared = [_text(si) for si in sst.iter(f"{_NS}si")]
        root = ElementTree.fromstring(z.read(sheet_path))
    rows = {}
    data = root.find(f"{_NS}sheetData")
    if data is None:
        return rows
    next_row = 1
    for r in data.iter(f"{_NS}row"):
        rnum = int(r.get("r")) if r.get("r") else next_row
        if not 1 <= rnum <= LAST_ROW:
            raise ValueError(f"no sheet has a row {rnum}")
        next_row = rnum + 1
        cells, next_col = {}, 1
        for c in r.iter(f"{_NS}c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            value = _cell_value(c, shared)
            if value is not None:
                cells[col] = value
        rows[rnum] = cells
    return rows


def _convert(value, kind):
    if value is None:
        return None
    if kind == "string":
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        return value
    if isinstance(value, str):
        try:
            value = float(value.strip())
        except ValueError:
            return None
    if kind == "long":
        return int(value) if abs(value) < 2.0 ** 63 else None
    return float(value)


def _blank(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def parse_workbook(path: str, content: bytes) -> dict:
    """One file's record: readable flag, reason, kind, headers and data rows.

    Damaged, encrypted and foreign files fail in many ways (bad archives, compressed data,
    XML, references), and none of them may stop the load: each is unreadable, with its reason.
    A cell that its column cannot hold, such as a count beyond any whole number, is null.
    """
    try:
        return {"path": path, "readable": True, "reason": None, **_sheet_record(read_first_sheet(content))}
    except Exception as exc:
        return {"path": path, "readable": False, "reason": f"{type(exc).__name__}: {exc}",
                "kind": None, "headers": None, "rows": None}


def _sheet_record(cells: dict) -> dict:
    header_cells = cells.get(2, {})
    headers = {col: _convert(v, "string") for col, v in header_cells.items() if not _blank(v)}
    ordered = [headers[c] for c in sorted(headers)]
    kind = "quotes" if any(h in QUOTE_MARKERS for h in ordered) else "stats"
    positions = {}
    for col in sorted(headers):
        positions.setdefault(headers[col], col)
    out = []
    for rnum in sorted(r for r in cells if r >= 3):
        row = cells[rnum]
        if all(_blank(v) for v in row.values()):
            continue
        rec = {"row_ord": rnum - 2}
        for header, name, ckind in HEADER_COLUMNS:
            col = positions.get(header)
            rec[name] = _convert(row.get(col), ckind) if col is not None else None
        out.append(rec)
    return {"kind": kind, "headers": ordered, "rows": out}


def _parse_batches(batches):
    for pdf in batches:
        yield pd.DataFrame([parse_workbook(p, bytes(c)) for p, c in zip(pdf["path"], pdf["content"])],
                           columns=[f.name for f in PARSED_SCHEMA.fields])


def _ship_by_value() -> None:
    """Send this module's code with the task, so executors need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_workbooks(files: DataFrame) -> DataFrame:
    """One record per file of a binary-file listing (``path``, ``content``)."""
    _ship_by_value()
    return files.select("path", "content").mapInPandas(_parse_batches, PARSED_SCHEMA)


def ingest_rows(parsed: DataFrame) -> DataFrame:
    """Data rows of every readable workbook, mapped to the scoring input columns."""
    rows = parsed.where(F.col("readable")).select("path", "kind", F.explode("rows").alias("_r"))
    return rows.select("path", "_r.row_ord", "kind",
                       *[F.col(f"_r.{c}").alias(c) for _, c, _ in HEADER_COLUMNS])


def column_check(parsed: DataFrame) -> DataFrame:
    """Per file: readable, kind, required headers missing (declared order) and ok."""
    def missing_for(kind):
        req = F.array(*[F.lit(h) for h in REQUIRED_HEADERS[kind]])
        return F.filter(req, lambda h: ~F.array_contains(F.col("headers"), h))

    missing = (F.when(~F.col("readable"), F.lit(None).cast("array<string>"))
               .when(F.col("kind") == "quotes", missing_for("quotes"))
               .otherwise(missing_for("stats")))
    out = parsed.select("path", "readable", F.when(F.col("readable"), F.col("kind")).alias("kind"),
                        missing.alias("missing"))
    return out.withColumn("ok", F.col("readable") & F.coalesce(F.size("missing") == 0, F.lit(False)))


def require_complete(check: DataFrame) -> None:
    """Fail a load when any workbook lacks required columns, naming every missing one.

    Files that lack the same columns are counted together and one of them is named, so the
    message covers all files and stays short.
    """
    bad = (check.where(F.col("readable") & ~F.col("ok")).groupBy("kind", "missing")
           .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("path")).orderBy("path").collect())
    if bad:
        detail = "; ".join(f"{', '.join(r['missing'])} in {r['n']} {r['kind']} files such as {r['path']}"
                           for r in bad)
        raise ValueError(f"workbooks are missing required columns: {detail}")


def scope_from_path(path_col: str = "path"):
    """``league_id`` and ``season`` from the ``league=`` and ``season=`` path segments."""
    p = F.col(path_col)
    league = F.regexp_extract(p, r"(?:^|/)league=(\d+)(?:/|$)", 1)
    season = F.regexp_extract(p, r"(?:^|/)season=(\d+)(?:/|$)", 1)
    return (F.when(league != "", league).try_cast("long").alias("league_id"),
            F.when(season != "", season).try_cast("int").alias("season"))
