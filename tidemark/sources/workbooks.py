"""Landed spreadsheet packages (.xlsx) decoded on executors into text sheet rows.

A workbook is a zip of XML parts.  Each file is decoded by one task with ``zipfile`` and a
streaming XML parser, so a task holds one sheet row at a time plus the file's shared strings,
and emits rows in Arrow batches.  A file cannot be split, so parallelism comes from many files:
they are packed into tasks by bytes, a large one by itself and small ones together.

Output rows have the layout of ``sheet_rows``: ``file_path, sheet, row_idx, cells`` with row 0
the header.  Cells are text: strings give their full text, numbers their stored text, booleans
``TRUE``/``FALSE``, formulas their cached value; skipped and error cells are null.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import presets

SHEET_ROW_SCHEMA = "file_path string, sheet string, row_idx long, cells array<string>"
QUARANTINE_SCHEMA = "path string, problem string, sheet string"
#: No task gets less than this, so that small files don't make a task each.
SMALLEST_TASK_BYTES = 1 << 16

_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_BATCH_ROWS = 4096


class Unreadable(Exception):
    """The bytes are not a readable spreadsheet package."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(ref: str) -> int:
    """``"AB12"`` -> 27 (0-based column of a cell reference)."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _string_item_text(si: ET.Element) -> str:
    """Text of a shared or inline string: its own ``t`` or its runs' ``t`` joined, phonetics left out."""
    parts = []
    for child in si:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


class Workbook:
    """An opened package: its sheet names in tab order, their parts, and its shared strings."""

    def __init__(self, content: bytes):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            self._check_parts()
            book = ET.fromstring(self.zip.read("xl/workbook.xml"))
            rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        except Exception as exc:
            raise Unreadable(str(exc)) from exc
        targets = {}
        for rel in rels:
            target = rel.get("Target") or ""
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            targets[rel.get("Id")] = part
        self.sheets: dict[str, str] = {}
        for el in book.iter():
            if _local(el.tag) == "sheet":
                self.sheets[el.get("name")] = targets.get(el.get(f"{_REL_NS}id"))
        self._shared: list[str] | None = None

    def _check_parts(self) -> None:
        """Read every part to its end: damaged bytes and broken XML raise before any row is given out."""
        for name in self.zip.namelist():
            with self.zip.open(name) as part:
                if name.startswith("xl/") and name.endswith(".xml"):
                    expat.ParserCreate().ParseFile(part)
                else:
                    while part.read(1 << 20):
                        pass

    @property
    def shared_strings(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            if "xl/sharedStrings.xml" in self.zip.namelist():
                with self.zip.open("xl/sharedStrings.xml") as fh:
                    for _, el in ET.iterparse(fh):
                        if _local(el.tag) == "si":
                            self._shared.append(_string_item_text(el))
                            el.clear()
        return self._shared

    def _cell_text(self, c: ET.Element) -> str | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            for child in c:
                if _local(child.tag) == "is":
                    return _string_item_text(child)
            return None
        v = None
        for child in c:
            if _local(child.tag) == "v":
                v = child.text
        if v is None or kind == "e":
            return None
        if kind == "s":
            return self.shared_strings[int(v)]
        if kind == "b":
            return "TRUE" if v.strip() == "1" else "FALSE"
        return v

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        """``(row_idx, cells)`` of each stored row of a sheet, in sheet order."""
        part = self.sheets[sheet]
        with self.zip.open(part) as fh:
            next_row = 1
            for _, el in ET.iterparse(fh):
                if _local(el.tag) != "row":
                    continue
                number = int(el.get("r") or next_row)
                next_row = number + 1
                cells: list[str | None] = []
                for i, c in enumerate(el):
                    if _local(c.tag) != "c":
                        continue
                    col = _column_index(c.get("r")) if c.get("r") else len(cells)
                    if col < len(cells):
                        col = len(cells)
                    cells.extend([None] * (col - len(cells)))
                    cells.append(self._cell_text(c))
                el.clear()
                yield number - 1, cells


def _decode_batches(sheets: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("file_path", "sheet", "row_idx", "cells", "problem")
        out: list[tuple] = []
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    book = Workbook(content)
                except Unreadable:
                    out.append((path, None, None, None, "unreadable"))
                    continue
                for sheet in sheets:
                    if book.sheets.get(sheet) not in book.zip.namelist():
                        out.append((path, sheet, None, None, "missing sheet"))
                        continue
                    for row_idx, cells in book.rows(sheet):
                        out.append((path, sheet, row_idx, cells, None))
                        if len(out) >= _BATCH_ROWS:
                            yield pd.DataFrame(out, columns=names).astype({"row_idx": "Int64"})
                            out = []
        if out:
            yield pd.DataFrame(out, columns=names).astype({"row_idx": "Int64"})

    return run


def packed(files: DataFrame) -> DataFrame:
    """``path`` and ``content`` dealt to tasks so that each gets about as many bytes.

    Files larger than a task's share get a task each; there are never more of them than tasks.  The others are
    dealt by path.  Sizes come from ``length`` where the table has it, so that contents are read only once.
    """
    size = F.col("length") if "length" in files.columns else F.length("content")
    sizes = files.select("path", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    slots = files.sparkSession.sparkContext.defaultParallelism
    share = max((sizes.agg(F.sum("size")).first()[0] or 0) / (2 * slots), SMALLEST_TASK_BYTES)
    large = sizes.where(F.col("size") > share).groupBy("path").agg(F.max("size").alias("size"))
    large = large.select("path", (F.row_number().over(Window.orderBy(F.desc("size"), "path")) - 1).alias("task"))
    own_task = F.coalesce("task", 2 * slots + F.pmod(F.xxhash64("path"), F.lit(2 * slots))).cast("int")
    dealt = files.select("path", "content").join(F.broadcast(large), "path", "left")
    return dealt.repartitionById(4 * slots, own_task).select("path", "content")


def read_workbooks(files: DataFrame, sheets: Sequence[str] = presets.SHEETS) -> DataFrame:
    """Sheet rows and problems of all files in one pass: rows have no ``problem``, problems no ``row_idx``."""
    return packed(files).mapInPandas(_decode_batches(list(sheets)), f"{SHEET_ROW_SCHEMA}, problem string")


def scan_workbooks(files: DataFrame, sheets: Sequence[str] = presets.SHEETS) -> DataFrame:
    """Sheet rows of the named sheets of every file that opens, found by name, not position."""
    return sheet_rows_of(read_workbooks(files, sheets))


def sheet_rows_of(found: DataFrame) -> DataFrame:
    """The sheet rows among what :func:`read_workbooks` found."""
    return found.where("problem is null").drop("problem")


def problems_of(found: DataFrame) -> DataFrame:
    """The problems among what :func:`read_workbooks` found, as :func:`workbook_quarantine` reports them."""
    return found.where("problem is not null").select(F.col("file_path").alias("path"), "problem", "sheet")


def _quarantine_batches(sheets: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            paths, problems, names = [], [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    book = Workbook(content)
                except Unreadable:
                    paths.append(path)
                    problems.append("unreadable")
                    names.append(None)
                    continue
                for sheet in sheets:
                    if book.sheets.get(sheet) not in book.zip.namelist():
                        paths.append(path)
                        problems.append("missing sheet")
                        names.append(sheet)
            yield pd.DataFrame({"path": paths, "problem": problems, "sheet": names}, dtype="object")

    return run


def workbook_quarantine(files: DataFrame, sheets: Sequence[str] = presets.SHEETS) -> DataFrame:
    """Files that do not open (``unreadable``) or lack a required sheet (``missing sheet``)."""
    return packed(files).mapInPandas(_quarantine_batches(list(sheets)), QUARANTINE_SCHEMA)


def release_of(path: F.Column) -> F.Column:
    """The folder right before the file name; empty for a bare file name."""
    return F.coalesce(F.try_element_at(F.split(path, "/"), F.lit(-2)), F.lit(""))


def duplicate_workbooks(files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's, with the group's smallest path and size.

    Files are grouped by length and SHA-256 digest, computed on executors; only the digests are
    shuffled, never the bytes.
    """
    keyed = files.select("path", F.length("content").alias("n"), F.sha2("content", 256).alias("digest"))
    groups = keyed.groupBy("n", "digest").agg(
        F.min("path").alias("keep_path"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    return keyed.join(groups, ["n", "digest"]).select("path", "keep_path", "copies")


def distinct_workbooks(files: DataFrame) -> DataFrame:
    """The files minus the copies that ``duplicate_workbooks`` marks (path other than keep_path)."""
    copies = duplicate_workbooks(files).where(F.col("path") != F.col("keep_path")).select("path")
    return files.join(copies, "path", "left_anti")


# The duplicate report stated in SQL over the landed table, used to test the job above.
DUPLICATE_WORKBOOKS_SQL = """
SELECT path, keep_path, copies FROM (
    SELECT path,
           min(path) OVER (PARTITION BY content) AS keep_path,
           count(*) OVER (PARTITION BY content) AS copies
    FROM workbook_files
) WHERE copies > 1
"""
