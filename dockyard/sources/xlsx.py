"""Cell values of XLSX workbooks, decoded from the zip/XML parts.

A workbook is a zip of XML parts: ``xl/workbook.xml`` lists the sheets in
order, ``xl/_rels/workbook.xml.rels`` maps them to their part, shared strings
sit in ``xl/sharedStrings.xml`` and number formats in ``xl/styles.xml``.
Only values are decoded -- shared and inline strings, numbers, booleans,
cached formula results, and date serials (1900 and 1904 systems), rendered as
text the way the loads expect: numbers as the shortest decimal, dates as
yyyy-MM-dd, or yyyy-MM-dd HH:mm:ss if their format shows hours.  This runs inside Spark tasks,
one workbook at a time.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal
from xml.etree import ElementTree as ET

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
#: Those of them that show hours or other parts of a day.
TIME_FORMAT_IDS = {18, 19, 20, 21, 22, 45, 46, 47}
_DATE_CHARS = re.compile(r"[dmyhs]", re.IGNORECASE)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _text(el) -> str:
    """The text of a string, plain or in runs, without the phonetic hints that may stand beside it."""
    return "".join(t.text or "" for part in el for t in ([part] if part.tag.endswith("}t") else part.iterfind("m:t", NS))
                   if not part.tag.endswith("}rPh"))


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> dict[int, bool]:
    """Indexes of cell styles whose number format shows a date or time, and whether it shows hours."""
    if "xl/styles.xml" not in z.namelist():
        return {}
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", NS):
        code = _QUOTED.sub("", nf.get("formatCode", ""))
        if _DATE_CHARS.search(code):
            custom[int(nf.get("numFmtId"))] = "h" in code.lower()
    styles = {}
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in custom or fid in DATE_FORMAT_IDS:
            styles[i] = custom.get(fid, fid in TIME_FORMAT_IDS)
    return styles


def _render_number(text: str, shows_hours: bool | None, epoch: dt.datetime) -> str:
    """A number as text; a date, with its time if the format shows hours, where ``shows_hours`` is not None."""
    value = float(text)
    if shows_hours is not None:
        moment = epoch + dt.timedelta(seconds=round(value * 86400))
        return moment.strftime("%Y-%m-%d %H:%M:%S" if shows_hours else "%Y-%m-%d")
    if value.is_integer():
        return str(int(value))
    return format(Decimal(repr(value)), "f")


def read_workbook(data: bytes):
    """Yield (sheet_index, sheet_name, row_no, cells) for every row of every sheet.

    row_no 0 is the header row; cells is a list of text or None, one per
    column up to the row's last non-empty cell.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    date1904 = any(p.get("date1904") in ("1", "true") for p in wb.iterfind("m:workbookPr", NS))
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("pr:Relationship", NS)}
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
    date_styles = _date_styles(z)
    for sheet_index, sheet in enumerate(wb.iterfind("m:sheets/m:sheet", NS)):
        target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        first_row, last_row = None, 0
        for _, row in ET.iterparse(z.open(part)):
            if row.tag != f"{{{NS['m']}}}row":
                continue
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(row.iterfind("m:c", NS)):
                col = _col_index(c.get("r")) if c.get("r") else pos
                kind = c.get("t", "n")
                v = c.find("m:v", NS)
                if kind == "inlineStr":
                    is_ = c.find("m:is", NS)
                    value = _text(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text.strip() == "1" else "FALSE"
                elif kind in ("str", "e"):
                    value = v.text
                else:
                    value = _render_number(v.text, date_styles.get(int(c.get("s", "0"))), epoch)
                cells[col] = value
            row_no = last_row = int(row.get("r") or last_row + 1)
            row.clear()
            width = max(cells) + 1 if cells else 0
            values = [cells.get(i) for i in range(width)]
            if first_row is None:
                first_row = row_no
            yield sheet_index, sheet.get("name"), row_no - first_row, values


def read_headers(source):
    """Yield (sheet_index, sheet_name, header_cells) -- only each sheet's first row.

    ``source`` is a seekable binary file; the zip's directory and the first
    row of each sheet part are read, not the sheet data that follows.
    """
    z = zipfile.ZipFile(source)
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("pr:Relationship", NS)}
    shared = None
    for sheet_index, sheet in enumerate(wb.iterfind("m:sheets/m:sheet", NS)):
        target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        header: list = []
        for _, row in ET.iterparse(z.open(part)):
            if row.tag != f"{{{NS['m']}}}row":
                continue
            cells = {}
            for pos, c in enumerate(row.iterfind("m:c", NS)):
                col = _col_index(c.get("r")) if c.get("r") else pos
                v = c.find("m:v", NS)
                if c.get("t") == "inlineStr":
                    cells[col] = _text(c.find("m:is", NS))
                elif v is not None and c.get("t") == "s":
                    if shared is None:
                        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
                    cells[col] = shared[int(v.text)]
                elif v is not None:
                    cells[col] = v.text
            header = [cells.get(i) for i in range(max(cells) + 1)] if cells else []
            break
        yield sheet_index, sheet.get("name"), header
