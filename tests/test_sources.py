"""Sources and sinks: CSV round trip with a BOM header, sheet lines parsed like a CSV
reader would, workbooks with shared strings, and appends to a declared table."""

from __future__ import annotations

import cProfile
import csv
import io
import os
import pstats
import tempfile
import zipfile

from pyspark.sql import functions as F
from tidemart.sources.catalog import append_by_name, declare_table, declared_rows, refused_rows
from tidemart.sources.workbook import read_workbooks, sheet_rows


def _brute_sheets(lines, ext, sep):
    files = {}
    for r in lines:
        if r["sheet_file"].endswith(ext):
            files.setdefault(r["sheet_file"], []).append((r["line_no"], r["line"]))
    out = []
    for f, ls in files.items():
        body = [t for _, t in sorted(ls) if not t.startswith("#")]
        reader = list(csv.reader(io.StringIO("\n".join(body)), delimiter=sep))
        header = [h.lstrip("\ufeff").strip() for h in reader[0]]
        data = [row for row in reader[1:] if any(c.strip() for c in row)]
        for i, row in enumerate(data):
            cells = [None if c.strip() in ("NA", "N/A", "NaN", "nan", "NULL", "null", "") else c for c in row]
            out.append((f, i, dict(zip(header, cells))))
    return out


def _xlsx(path):
    files = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                           'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                           '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      'relationships"><Relationship Id="rId7" Target="worksheets/s1.xml"/>'
                                      '</Relationships>',
        "xl/sharedStrings.xml": '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                '<si><t>id</t></si><si><t>name</t></si><si><t>ok</t></si><si><r><t>북</t></r><r><t>산</t></r><rPh sb="0" eb="1"><t>buk</t></rPh></si></sst>',
        "xl/worksheets/s1.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                                '<c r="C1" t="s"><v>2</v></c></row>'
                                '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>3</v></c>'
                                '<c r="C2" t="b"><v>1</v></c></row>'
                                '<row r="4"><c r="A4"><v>8</v></c><c r="B4" t="inlineStr"><is><t>풍전</t><rPh sb="0" eb="1"><t>pung</t></rPh>'
                                '</is></c><c r="C4" t="b"><v>0</v></c></row>'
                                '<row r="5"><c r="A5"><v>9</v></c></row>'
                                '</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)


def test_workbook_reader_shared_strings_and_gaps(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _xlsx(os.path.join(folder, "a.xlsx"))
    df = read_workbooks(spark, folder, spark.createDataFrame([], "id long, name string, ok boolean").schema)
    assert sorted(tuple(r) for r in df.collect()) == [("a.xlsx", 2, 7, "북산", True), ("a.xlsx", 4, 8, "풍전", False), ("a.xlsx", 5, 9, None, None)]


def test_a_workbook_cell_takes_few_calls():
    """Python calls are counted, as they decide the time of a large workbook."""
    row = '<row r="{0}">' + "".join(
        f'<c r="{c}{{0}}" t="inlineStr"><is><t>text</t></is></c>' if c < "F" else f'<c r="{c}{{0}}"><v>5</v></c>' for c in "ABCDEFGHIJ"
    ) + "</row>"
    path = os.path.join(tempfile.mkdtemp(prefix="books-"), "a.xlsx")
    _xlsx(path)
    content = io.BytesIO()
    with zipfile.ZipFile(path) as old, zipfile.ZipFile(content, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            if name.endswith("s1.xml"):
                text = text[: text.index("<row")] + "".join(map(row.format, range(1, 501))) + text[text.index("</sheetData>") :]
            new.writestr(name, text)
    profile = cProfile.Profile()
    rows = profile.runcall(lambda: list(sheet_rows(content.getvalue())))
    assert rows[499] == (500, {k: "text" if k < 5 else 5.0 for k in range(10)})
    assert pstats.Stats(profile).total_calls < 25 * 5000


def test_append_refuses_known_and_repeated_keys(spark):
    base = tempfile.mkdtemp(prefix="append-")
    schema = spark.createDataFrame([], "label string, n long, note string").schema
    declare_table(spark, f"{base}/t", schema)
    b1 = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "label string, n long")
    assert append_by_name(b1, f"{base}/t", schema, "label", "n", "first") == (2, 1)
    b2 = spark.createDataFrame([(4, "b"), (5, "c")], "n long, label string")
    assert append_by_name(b2, f"{base}/t", schema, "label", "n", "second") == (1, 1)
    got = sorted(tuple(r) for r in declared_rows(spark, f"{base}/t", schema).collect())
    assert got == [("a", 1, None), ("b", 2, None), ("c", 5, None)]
    reasons = sorted(r["reason"] for r in refused_rows(spark, f"{base}/t", schema).collect())
    assert reasons == ["key already in table", "key repeated in batch"]
    assert refused_rows(spark, f"{base}/t", schema).where(F.col("label") == "a").count() == 1
