"""Spreadsheet workbooks (.xlsx): the first sheet of every workbook in a folder, its
first row as the header, read as one table.

Spark has no workbook source, so the files are read with the ``binaryFile`` source
and each workbook is decoded inside its task (``mapInPandas``) with the standard
library's zip and XML readers: shared and inline strings, numbers, booleans and
empty cells. Parallelism is one task per group of files; nothing passes through the
Spark driver.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Code in this module runs inside Python tasks; pickle it by value so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ROW, _C, _V, _IS, _T, _R = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is", "t", "r"))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _text(item: ET.Element) -> str:
    """The text of a string item, plain or in formatted runs, without its phonetic guides."""
    if len(item) == 1 and item[0].tag == _T:
        return item[0].text or ""
    plain = [t.text or "" for t in item if t.tag == _T]
    return "".join(plain + [t.text or "" for run in item if run.tag == _R for t in run if t.tag == _T])


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, object]]]:
    """(1-based row number, {column index: value}) for every row of the first sheet.

    Values are ``str`` for text, ``float`` for numbers and ``bool`` for booleans;
    empty cells are absent.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        columns: dict[str, int | None] = {}
        with z.open(_first_sheet_path(z)) as sheet:
            for _, el in ET.iterparse(sheet, events=("end",)):
                if el.tag != _ROW:
                    continue
                cells: dict[int, object] = {}
                for c in el:
                    if c.tag != _C:
                        continue
                    letters = c.get("r", "").rstrip("0123456789")
                    if letters not in columns:
                        columns[letters] = _column_index(letters) if re.fullmatch("[A-Z]+", letters) else None
                    idx = len(cells) if columns[letters] is None else columns[letters]
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        cells[idx] = "".join([_text(item) for item in c if item.tag == _IS])
                        continue
                    v = c[0] if len(c) == 1 and c[0].tag == _V else c.find(_V)
                    if v is None or v.text is None:
                        continue
                    elif kind == "s":
                        cells[idx] = shared[int(v.text)]
                    elif kind == "b":
                        cells[idx] = v.text.strip() == "1"
                    elif kind in ("str", "e"):
                        cells[idx] = v.text
                    else:
                        cells[idx] = float(v.text)
                yield int(el.get("r")), cells
                el.clear()


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        if isinstance(value, bool):
            return "TRUE" if value else "FALSE"
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(dtype, BooleanType):
        return bool(value) if not isinstance(value, str) else value.strip().upper() == "TRUE"
    if isinstance(dtype, (LongType, IntegerType)):
        return int(float(value))
    if isinstance(dtype, DoubleType):
        return float(value)
    return value


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` under ``path``.

    Output: ``workbook`` (file name), ``sheet_row`` (1-based row number in the sheet)
    and the declared columns, matched to header names; a declared column missing from
    a header is NULL.
    """
    out_schema = StructType(
        [StructField("workbook", StringType()), StructField("sheet_row", LongType())] + list(schema.fields)
    )
    names = [f.name for f in schema.fields]
    types = [f.dataType for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                name = file_path.rsplit("/", 1)[-1]
                header: dict[str, int] | None = None
                rows = []
                for r, cells in sheet_rows(bytes(content)):
                    if header is None:
                        header = {str(v): i for i, v in cells.items()}
                        continue
                    rows.append([name, r] + [
                        _convert(cells.get(header[n]) if n in header else None, t) for n, t in zip(names, types)
                    ])
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=["workbook", "sheet_row", *names])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["workbook", "sheet_row", *names])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select("path", "content").mapInPandas(decode, out_schema)
