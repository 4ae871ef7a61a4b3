"""The valid and corrupt workbooks in this module are synthetic test data."""

import io
import re
import zipfile

from tabwright.plans.survey.answers import survey_workbook_ingest
from tabwright.sources.ingest import QUARANTINE, read_ingested
from tabwright.sources.workbooks import read_workbooks
from tests.support import assert_same_rows, records

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first listed sheet is stored second in the archive."""

    def build_sheet_xml(body):
        return f'<worksheet {SPREADSHEET_XMLNS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row>{body}</sheetData></worksheet>'

    relationships = {
        "a": ("worksheet", "other.xml"),
        "b": ("worksheet", "/xl/forms.xml"),
        "c": ("sharedStrings", "text.xml"),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    sheets_xml = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    parts = {
        "workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{sheets_xml}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "other.xml": build_sheet_xml('<row r="2"><c r="A2"><v>404</v></c></row>'),
        "forms.xml": build_sheet_xml(rows_xml),
        "text.xml": f"<sst {SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def test_preserves_cell_positions_and_flags_corrupt_files(spark, tmp_path):
    valid_workbook = workbook(
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><v>1</v></c><c r="AA2"><v>5</v></c></row>'
        '<row r="4"><c r="B4" t="s"><v>1</v></c><c r="D4"><v>5</v></c></row>'
        '<row><c/><c t="inlineStr"><is><t> a &amp; b_x000D_ </t></is></c><c><v>0</v></c></row>',
        "<si><r><t>Ca</t></r><r><t>fé</t></r><rPh><t>hint</t></rPh></si><si><t/></si>",
    )
    corrupt_workbooks = {
        "cut": valid_workbook[:200],
        "text": b"no workbook",
        "xml": workbook("<row>"),
        "link": workbook('<row><c t="s"><v>7</v></c></row>'),
    }
    for name, content in {
        "forms": valid_workbook,
        "blank": workbook(""),
        **corrupt_workbooks,
    }.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    expected = [
        ("forms.xlsx", 2, "ok", "Café", None, "1"),
        ("forms.xlsx", 5, "ok", None, " a & b\r ", "0"),
    ]
    expected += [
        (f"{name}.xlsx", 0, "unreadable", None, None, None)
        for name in corrupt_workbooks
    ]
    assert_same_rows(read_workbooks(spark, str(tmp_path), ["a", "b", "c"]), expected)


def test_ingest_preserves_numeric_cells_and_quarantines_unreadable_files(
    spark, medium_dir, tmp_path
):
    ingested_rows = survey_workbook_ingest(spark, medium_dir, str(tmp_path)).collect()
    rows_by_key = {(row.file_name, row.sheet_row): row for row in ingested_rows}
    quarantine_df = read_ingested(spark, str(tmp_path / "answers"), QUARANTINE).select(
        "file_name", "status"
    )
    assert_same_rows(
        quarantine_df,
        [(row.file_name, "unreadable") for row in ingested_rows if row.status != "ok"],
    )
    checked_cell_count = 0
    for file in records(medium_dir, "survey_workbooks"):
        if not zipfile.is_zipfile(io.BytesIO(file["content"])):
            assert rows_by_key[file["file_name"], 0].status == "unreadable"
            continue
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        [sheet_xml] = [
            xml for xml in map(archive.read, archive.namelist()) if b'r="Q1"' in xml
        ]
        for column_letter, row_number, value in re.findall(
            r'<c r="([A-Q])([0-9]+)"><v>(.+?)</v>', sheet_xml.decode()
        ):
            assert (
                rows_by_key[file["file_name"], int(row_number)][
                    3 + ord(column_letter) - ord("A")
                ]
                == value
            )
            checked_cell_count += 1
    assert checked_cell_count > 100
