import io
import zipfile

from tidemark.sources import workbooks as wb

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_workbook(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal spreadsheet package; ``sheets`` maps a tab name to its ``<sheetData>`` body."""
    buf = io.BytesIO()
    names = list(sheets)
    with zipfile.ZipFile(buf, "w") as z:
        # Parts are written in reverse tab order, so tab order must come from workbook.xml.
        for i, name in reversed(list(enumerate(names, start=1))):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {NS}><sheetData>{sheets[name]}</sheetData></worksheet>")
        tabs = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, start=1))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{tabs}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="ws"/>' for i in range(1, len(names) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="x">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{''.join(shared)}</sst>")
    return buf.getvalue()


SHARED = [
    "<si><t>NTD ID</t></si>",
    "<si><r><t>Rich </t></r><r><t>text</t></r><rPh><t>phonetic</t></rPh></si>",
]
UPT = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Agency</t></is></c></row>'
    '<row r="2"><c r="A2"><v>20008.0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" t="b"><v>1</v></c>'
    '<c r="E2" t="e"><v>#N/A</v></c><c r="F2"><f>1+1</f><v>2</v></c></row>'
    '<row r="4"><c r="B4" t="str"><v>Total</v></c></row>'
)


def test_decode_cells_by_kind():
    book = wb.Workbook(make_workbook({"Master": "", "UPT": UPT}, SHARED))
    rows = list(book.rows("UPT"))
    assert rows[0] == (0, ["NTD ID", "Agency"])
    assert rows[1] == (1, ["20008.0", None, "Rich text", "TRUE", None, "2"])
    assert rows[2] == (3, [None, "Total"])


def test_scan_quarantine_and_duplicates(spark):
    good = make_workbook({"UPT": UPT, "VRM": UPT, "VRH": UPT, "VOMS": UPT}, SHARED)
    lacking = make_workbook({"UPT": UPT, "VRM": UPT}, SHARED)
    # A cut-off download, made up for the test.
    broken = good[: len(good) // 2]
    files = spark.createDataFrame(
        [("b/2024-05/a.xlsx", good), ("b/2024-05/copy.xlsx", good), ("b/2024-05/lack.xlsx", lacking), ("b/2024-05/bad.xlsx", broken)],
        "path string, content binary",
    )
    rows = wb.scan_workbooks(files).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r.file_path, set()).add(r.sheet)
    assert per_file["b/2024-05/a.xlsx"] == {"UPT", "VRM", "VRH", "VOMS"}
    assert per_file["b/2024-05/copy.xlsx"] == {"UPT", "VRM", "VRH", "VOMS"}
    assert per_file["b/2024-05/lack.xlsx"] == {"UPT", "VRM"}
    assert "b/2024-05/bad.xlsx" not in per_file
    problems = sorted((r.path, r.problem, r.sheet or "") for r in wb.workbook_quarantine(files).collect())
    assert problems == [
        ("b/2024-05/bad.xlsx", "unreadable", ""),
        ("b/2024-05/lack.xlsx", "missing sheet", "VOMS"),
        ("b/2024-05/lack.xlsx", "missing sheet", "VRH"),
    ]
    dups = {r.path: (r.keep_path, r.copies) for r in wb.duplicate_workbooks(files).collect()}
    assert dups == {"b/2024-05/a.xlsx": ("b/2024-05/a.xlsx", 2), "b/2024-05/copy.xlsx": ("b/2024-05/a.xlsx", 2)}
