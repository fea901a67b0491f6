"""Workbook parsing on files written by the test with zipfile (all content made up)."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from rosterscope.plans import workbooks as jobs
from rosterscope.sources import workbooks as wb
from rosterscope.sources.tables import SCHEMAS

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i):
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(rows, shared=True, second_sheet=True):
    """A minimal workbook: ``rows`` is a list of lists (None = blank cell)."""
    strings, cells_xml = [], []
    for rn, row in enumerate(rows, start=1):
        cells = []
        for cn, v in enumerate(row, start=1):
            ref = f"{_col(cn)}{rn}"
            if v is None:
                continue
            if isinstance(v, str):
                if shared:
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                                 f'{escape(v)}</t></is></c>')
            elif isinstance(v, dt.date):
                cells.append(f'<c r="{ref}" t="d"><v>{v.isoformat()}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{rn}">{"".join(cells)}</row>')
    sheet = f'<worksheet {NS}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>'
    sheets = '<sheet name="Tutti" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="x/worksheet" Target="worksheets/sheet1.xml"/>')
    if second_sheet:
        sheets += '<sheet name="Info" sheetId="2" r:id="rId2"/>'
        rels += '<Relationship Id="rId2" Type="x/worksheet" Target="worksheets/sheet2.xml"/>'
    if shared:
        rels += '<Relationship Id="rId9" Type="x/sharedStrings" Target="sharedStrings.xml"/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml",
                       f'<worksheet {NS}><sheetData><row r="3"><c r="A3"><v>99</v></c></row>'
                       f'</sheetData></worksheet>')
        if shared:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{items}</sst>')
    return buf.getvalue()


QUOTES = [["Quotazioni"], ["Id", "R", "Nome", "Squadra", "Qt.A", "Qt.I", "FVM M", "Note"],
          [1, "Att", "Rossì ", "Nord", 15, 14, 60.5, None],
          [None, None, None, None, None, None, None, None],
          [2, "Dif", "bianchi", "Sud", 8, 8, 20, "n"]]
STATS = [["Statistiche"], ["Id", "R", "Nome", "Squadra", "Pv", "Fm", "Gf", "Ass", "Amm", "Esp", "Rp"],
         [1, "Att", "Rossì ", "Nord", 25, 6.5, 10, 2, 1, 0, 0],
         [2, "Dif", "bianchi", "Sud", 20, 6.0, 1, 0, 3, 0, 0]]


def _files(spark, items):
    when = dt.datetime(2024, 9, 1)
    rows = [(p, when, len(c), c) for p, c in items]
    return spark.createDataFrame(rows, SCHEMAS["workbook_files"])


def test_rows_strings_and_types(spark):
    files = _files(spark, [("up/league=5/season=2024/q.xlsx", make_xlsx(QUOTES, shared=True)),
                           ("up/league=5/season=2024/s.xlsx", make_xlsx(STATS, shared=False))])
    rows = {(r["path"][-6:], r["row_ord"]): r for r in jobs.ingest(files).collect()}
    assert set(rows) == {("q.xlsx", 1), ("q.xlsx", 3), ("s.xlsx", 1), ("s.xlsx", 2)}
    q1 = rows[("q.xlsx", 1)]
    assert (q1["kind"], q1["name"], q1["quote"], q1["market_value"]) == ("quotes", "Rossì ", 15.0, 60.5)
    s1 = rows[("s.xlsx", 1)]
    assert (s1["kind"], s1["appearances"], s1["goals"], s1["pens_taken"]) == ("stats", 25, 10, None)


def test_column_check_names_missing_headers_in_order(spark):
    bad = [STATS[0], ["Nome", "R", "Squadra", "Fm", "Pv", "Ass", "Amm", "Esp", "Rp"], STATS[2]]
    files = _files(spark, [("a.xlsx", make_xlsx(bad)), ("b.xlsx", b"not a workbook"),
                           ("c.xlsx", make_xlsx(QUOTES))])
    got = {r["path"]: r for r in jobs.check(files).collect()}
    assert got["a.xlsx"]["missing"] == ["Gf", "Rc"] and got["a.xlsx"]["ok"] is False
    assert got["b.xlsx"]["readable"] is False and got["b.xlsx"]["missing"] is None
    assert got["c.xlsx"]["ok"] is True and got["c.xlsx"]["kind"] == "quotes"


def test_scope_needs_one_good_file_of_each_kind(spark):
    full_stats = [STATS[0], STATS[1] + ["Rc"], STATS[2] + [1], STATS[3] + [0]]
    files = _files(spark, [
        ("up/league=5/season=2024/q.xlsx", make_xlsx(QUOTES)),
        ("up/league=5/season=2024/s.xlsx", make_xlsx(full_stats)),
        ("up/league=6/season=2024/q.xlsx", make_xlsx(QUOTES)),
        ("up/league=6/season=2024/s.xlsx", make_xlsx(STATS)),
    ])
    scored, quarantine = jobs.score_workbooks(files)
    assert {r["league_id"] for r in scored.collect()} == {5}
    assert scored.count() == 2
    reasons = {r["path"]: r["reason"] for r in quarantine.collect()}
    assert reasons["up/league=6/season=2024/s.xlsx"] == "missing columns: Rc"
    assert "up/league=6/season=2024/q.xlsx" in reasons


def damaged(content):
    """The workbook with its first sheet's compressed data broken on purpose."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
        sheet = new.getinfo("xl/worksheets/sheet1.xml")
    broken = bytearray(out.getvalue())
    broken[sheet.header_offset + 30 + len(sheet.filename)] = 0xFF
    return bytes(broken)


def encrypted(content):
    """The workbook with all of its parts marked as encrypted."""
    parts = content.split(b"PK\x01\x02")
    return b"PK\x01\x02".join([parts[0], *[p[:4] + bytes([p[4] | 1]) + p[5:] for p in parts[1:]]])


def test_damaged_and_encrypted_files_do_not_stop_the_others(spark):
    quotes = [*QUOTES[:2], [1, "Att", "rossi", "", 15, 14, 60.5, dt.date(2024, 9, 1)]]
    files = _files(spark, [("good.xlsx", make_xlsx(quotes)), ("damaged.xlsx", damaged(make_xlsx(quotes))),
                           ("locked.xlsx", encrypted(make_xlsx(quotes)))])
    rows = [(r["path"], r["name"], r["team"], r["quote"]) for r in jobs.ingest(files).collect()]
    assert rows == [("good.xlsx", "rossi", None, 15.0)]
    readable = {r["path"]: r["readable"] for r in jobs.check(files).collect()}
    assert readable == {"good.xlsx": True, "damaged.xlsx": False, "locked.xlsx": False}
    _, quarantine = jobs.score_workbooks(files)
    assert {"damaged.xlsx", "locked.xlsx"} <= {r["path"] for r in quarantine.collect()}


def test_parser_handles_rich_text_and_missing_cell_refs():
    content = make_xlsx(QUOTES)
    parsed = wb.parse_workbook("x", content)
    assert parsed["readable"] and parsed["headers"][:3] == ["Id", "R", "Nome"]
    assert [r["row_ord"] for r in parsed["rows"]] == [1, 3]


def test_no_cell_value_stops_a_load(spark):
    head = ["Nome", "R", "Squadra", "Fm", "Pv", "Gf", "Ass", "Amm", "Esp", "Rp", "Rc"]
    odd = [["t"], head, ["a", "Por", "X", "1e999", 1e20, "-1e300", "nan", "1,5", "inf", " 7 ", 2.9], [1e20, "Por"]]
    good = [["t"], head, ["b", "Por", "X", 6.5, 3, 1, 0, 0, 0, 0, 0]]
    listing = [("odd.xlsx", make_xlsx(odd)), ("good.xlsx", make_xlsx(good)), ("far.xlsx", with_row(make_xlsx(good), 10 ** 30))]
    files = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in listing], SCHEMAS["workbook_files"])
    rows = {(r.path, r.row_ord): r for r in jobs.ingest(files).collect()}
    assert set(rows) == {("odd.xlsx", 1), ("odd.xlsx", 2), ("good.xlsx", 1)}
    r = rows["odd.xlsx", 1]
    assert r.fantasy_avg == float("inf") and r.pens_saved == 7 and r.pens_taken == 2
    assert [r.appearances, r.goals, r.assists, r.yellows, r.reds] == [None] * 5
    assert rows["odd.xlsx", 2].name == str(10 ** 20) and rows["good.xlsx", 1].appearances == 3
    assert {r.path: r.readable for r in jobs.check(files).collect()} == {
        "odd.xlsx": True, "good.xlsx": True, "far.xlsx": False}


def with_row(content, number):
    """The workbook with its last row moved to ``number``."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            part = old.read(name)
            new.writestr(name, part.replace(b'<row r="3"', f'<row r="{number}"'.encode()) if "sheet1" in name else part)
    return out.getvalue()
