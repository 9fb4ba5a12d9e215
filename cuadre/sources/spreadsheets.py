"""Spreadsheet files (.xlsx): reading them into cell texts on the executors, and writing them there.

A workbook is a ZIP archive of XML parts. Reading takes values only: shared,
inline and formula texts, numbers, booleans and errors; formats, dates and
formulas themselves are left aside. Sheets are read as a stream, row by row, so a
task holds a batch of rows and the workbook's shared texts, never a whole sheet.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal, InvalidOperation
from io import BytesIO
from typing import NamedTuple
from urllib.parse import quote
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = "file_id bigint, batch_id string, sheet string, sheet_no int, row_no bigint, cells array<string>"
#: Rows that a task hands on at once.
BATCH_ROWS = 5_000
#: Columns that a sheet can have.
MOST_COLUMNS = 16_384

_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"


class Row(NamedTuple):
    sheet: str
    sheet_no: int
    row_no: int
    cells: list[str | None]


# --- reading -----------------------------------------------------------------

def _name(element: ElementTree.Element) -> str:
    """An element's name without its namespace."""
    return element.tag.rpartition("}")[2]


def _elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """The elements of one name in a part; each is dropped once it has been used."""
    with archive.open(part) as stream:
        open_elements = []
        for event, element in ElementTree.iterparse(stream, events=("start", "end")):
            if event == "start":
                open_elements.append(element)
                continue
            open_elements.pop()
            if _name(element) == name:
                yield element
                if open_elements:
                    open_elements[-1].clear()


def _related(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """What a part refers to: relation id -> (kind, part)."""
    folder, file = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", f"{file}.rels")
    if listing not in archive.namelist():
        return {}
    found = {}
    for e in _elements(archive, listing, "Relationship"):
        target = e.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
        found[e.get("Id")] = (e.get("Type", "").rpartition("/")[2], path)
    return found


def _text(element: ElementTree.Element) -> str:
    """The text of a string item; its differently formatted runs are joined, phonetic hints left out."""
    parts = []
    for child in element:
        if _name(child) == "t":
            parts.append(child.text or "")
        elif _name(child) == "r":
            parts += [t.text or "" for t in child if _name(t) == "t"]
    return "".join(parts)


def number_text(stored: str) -> str:
    """A number's text: the digits alone if it is whole, else as stored."""
    try:
        number = Decimal(stored.strip())
    except InvalidOperation:
        return stored
    if not number.is_finite() or number.adjusted() > 400 or number != number.to_integral_value():
        return stored
    return str(int(number))


def _value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    """A cell's text; NULL for a blank one."""
    kind, value = cell.get("t", "n"), None
    for child in cell:
        if _name(child) == "v":
            value = child.text
        elif _name(child) == "is" and kind == "inlineStr":
            value = _text(child)
    if not value:
        return None
    if kind == "s":
        return shared[int(value)] or None
    if kind == "b":
        return "TRUE" if value.strip() in ("1", "true") else "FALSE"
    return number_text(value) if kind == "n" else value


def _column(reference: str) -> int:
    """Column number from 0 of a cell reference such as AB12."""
    number = 0
    for c in re.match("[A-Z]+", reference)[0]:
        number = 26 * number + ord(c) - 64
    if number > MOST_COLUMNS:
        raise ValueError(f"no such column: {reference}")
    return number - 1


def workbook_rows(content: bytes) -> Iterator[Row]:
    """Every row with a filled cell, sheet by sheet in the workbook's own order."""
    with zipfile.ZipFile(BytesIO(content)) as archive:
        main = next(part for kind, part in _related(archive, "").values() if kind == "officeDocument")
        parts = _related(archive, main)
        shared = [_text(e) for kind, part in parts.values() if kind == "sharedStrings" for e in _elements(archive, part, "si")]
        sheets = [(e.get("name"), next(v for k, v in e.items() if k.endswith("}id"))) for e in _elements(archive, main, "sheet")]
        worksheets = [(name, parts[relation][1]) for name, relation in sheets if parts[relation][0] == "worksheet"]
        for sheet_no, (sheet, part) in enumerate(worksheets):
            row_no = 0
            for row in _elements(archive, part, "row"):
                row_no = int(row.get("r", row_no + 1))
                cells: list[str | None] = []
                at = -1
                for cell in row:
                    at = _column(cell.get("r")) if cell.get("r") else at + 1
                    value = _value(cell, shared)
                    if value is not None:
                        cells += [None] * (at + 1 - len(cells))
                        cells[at] = value
                if cells:
                    yield Row(sheet, sheet_no, row_no, cells)


def decode(files: DataFrame) -> DataFrame:
    """Rows of every file of (file_id, batch_id, content), as GRID with `problem`.

    A file that can't be read gives a row with its problem and no cells; rows read before the problem showed may
    stand beside it. Use :func:`readable_grid` on the stored result.
    """
    schema = pa.schema([
        ("file_id", pa.int64()), ("batch_id", pa.string()), ("sheet", pa.string()), ("sheet_no", pa.int32()),
        ("row_no", pa.int64()), ("cells", pa.list_(pa.string())), ("problem", pa.string()),
    ])

    def rows_of(file_id: int, batch_id: str, content: bytes | None) -> Iterator[tuple]:
        try:
            for row in workbook_rows(content or b""):
                yield (file_id, batch_id, *row, None)
        except Exception as problem:  # whatever is wrong with a file must not stop the others
            yield file_id, batch_id, None, None, None, None, f"{type(problem).__name__}: {problem}"[:500]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = itertools.chain.from_iterable(rows_of(*(c[i].as_py() for c in batch.columns)) for i in range(batch.num_rows))
            while held := list(itertools.islice(rows, BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return files.select("file_id", "batch_id", "content").mapInArrow(read, f"{GRID}, problem string")


def readable_grid(decoded: DataFrame) -> DataFrame:
    """The rows of the files that could be read to their end."""
    broken = decoded.where("problem is not null").select("file_id").distinct()
    return decoded.where("problem is null").join(broken, "file_id", "left_anti").select("file_id", "batch_id", "sheet", "sheet_no", "row_no", "cells")


# --- writing -----------------------------------------------------------------

def column_letters(number: int) -> str:
    """Letters of a column numbered from 1."""
    letters = ""
    while number:
        number, rest = divmod(number - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


_NOT_IN_XML = re.compile("[^\t\n\r\x20-퟿-�\U00010000-\U0010ffff]")
_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?\Z")


def _cell_xml(row_no: int, column: int, value: str) -> str:
    """A filled cell; texts that a number cell would give back unchanged are written as numbers."""
    place = f'<c r="{column_letters(column)}{row_no}"'
    if len(value) <= 15 and _NUMBER.match(value) and number_text(value) == value:
        return f"{place}><v>{value}</v></c>"
    text = escape(_NOT_IN_XML.sub("", value), {"\r": "&#13;"})
    return f'{place} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_workbook(stream, cells: Iterable[tuple[str, int, int, str]]) -> int:
    """Write cells of (sheet, row_no, column from 1, text), in this order, as a workbook; return their number."""
    head = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    sheets, count = [], 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet, of_sheet in itertools.groupby(cells, key=lambda c: c[0]):
            sheets.append(sheet)
            with archive.open(f"xl/worksheets/sheet{len(sheets)}.xml", "w") as part:
                part.write(f'{head}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
                for row_no, of_row in itertools.groupby(of_sheet, key=lambda c: c[1]):
                    row = [_cell_xml(row_no, column, value) for _, _, column, value in of_row]
                    part.write(f'<row r="{row_no}">{"".join(row)}</row>'.encode())
                    count += len(row)
                part.write(b"</sheetData></worksheet>")
        numbers = range(1, len(sheets) + 1)
        kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
        listed = "".join(f'<sheet name={quoteattr(s)} sheetId="{i}" r:id="rId{i}"/>' for i, s in zip(numbers, sheets))
        related = "".join(f'<Relationship Id="rId{i}" Type="{_OFFICE}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
        typed = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{kind}.worksheet+xml"/>' for i in numbers)
        archive.writestr("xl/workbook.xml", f'{head}<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><sheets>{listed}</sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", f'{head}<Relationships xmlns="{_PACKAGE}/relationships">{related}</Relationships>')
        archive.writestr("_rels/.rels", f'{head}<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        archive.writestr("[Content_Types].xml", (
            f'{head}<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>{typed}</Types>'
        ))
    return count


def export_workbooks(cells: DataFrame, folder: str) -> DataFrame:
    """Write one file for each (batch_id, file_name) into the shared folder: (batch_id, file_name, path, n_cells, n_bytes).

    ``cells`` has batch_id, file_name, sheet, sheet_no, row_no, col_no and value, with filled cells only. A file is
    written under a name of its own and renamed once it is complete, so a task that runs again leaves one whole file.
    Every file lies in a folder named for its upload set.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (batch_id, file_name), own in itertools.groupby(rows, key=lambda r: r[:2]):
            place = f"batch_id={quote(batch_id, safe='')}"
            path = f"{root}/{place}/{file_name}"
            unfinished = f"{path}.{uuid.uuid4().hex}.part"
            store.create_dir(f"{root}/{place}", recursive=True)
            with store.open_output_stream(unfinished) as stream:
                n_cells = write_workbook(stream, ((sheet, row_no, col_no, value) for _, _, sheet, _, row_no, col_no, value in own))
            store.move(unfinished, path)
            size = store.get_file_info(path).size
            yield pa.RecordBatch.from_pylist([{"batch_id": batch_id, "file_name": file_name, "path": f"{folder}/{place}/{file_name}", "n_cells": n_cells, "n_bytes": size}], written)

    written = pa.schema([("batch_id", pa.string()), ("file_name", pa.string()), ("path", pa.string()), ("n_cells", pa.int64()), ("n_bytes", pa.int64())])
    key = ["batch_id", "file_name"]
    ordered = cells.select(*key, "sheet", "sheet_no", F.col("row_no").cast("bigint").alias("row_no"), F.col("col_no").cast("int").alias("col_no"), "value")
    ordered = ordered.repartition(*key).sortWithinPartitions(*key, "sheet_no", "sheet", "row_no", "col_no")
    return ordered.mapInArrow(write, "batch_id string, file_name string, path string, n_cells bigint, n_bytes bigint")
