"""Tests for inbox scanning and workbook decoding. The sheet XML and corrupt files are synthetic."""

import os
from collections import defaultdict

import pytest
from tallyline.plans import inbox as plans
from tallyline.sources.tables import read_table
from tests.support.books import line, order_sheet
from tests.support.compare import to_multiset
from tests.support.xlsx import build_zip, build_xlsx_package, build_workbook

SHARED_STRINGS = [
    "<t>007</t>",
    '<r><t xml:space="preserve">rich </t></r><r><t>text</t></r><rPh><t>x</t></rPh>',
]
CELL_CASES = [
    ('t="s"', "<v>0</v>", "007"),
    ('t="s"', "<v>1</v>", "rich text"),
    ('t="inlineStr"', "<is><t> NA\n&amp;é😀</t></is>", " NA\n&é😀"),
    ('t="inlineStr"', "<is><t>a_x000D_b_x005F_x0041_</t></is>", "a\rb_x0041_"),
    ('t="inlineStr"', "<is><t></t></is>", None),
    ("", "<v>3.3000000000000003</v>", "3.3"),
    ('t="n" s="3"', "<v>40.0</v>", "40"),
    ("", "<v>5E-2</v>", "0.05"),
    ("", "<v>1.2345678901234567E+21</v>", "1234567890123460000000"),
    ("", "<v>-0.0</v>", "0"),
    ("", "<f>A1*2</f><v>-14</v>", "-14"),
    ("", "<f>A1*2</f>", None),
    ('t="str"', '<f>"1"&amp;".0"</f><v>1.0</v>', "1.0"),
    ('t="b"', "<v>1</v>", "TRUE"),
    ('t="b"', "<v>0</v>", "FALSE"),
    ('t="e"', "<v>#REF!</v>", None),
]
VALUE_ROWS_XML = "".join(
    f"<row><c {attributes}>{content}</c></row>" for attributes, content, _ in CELL_CASES
)
SPARSE_ROWS_XML = '<row r="2"><c r="AB2"><v>1</v></c></row><row r="5"><c r="B5"><v>2</v></c></row><row r="9"><c/></row>'
LARGE_SHEET_ROW_COUNT = 200_000
DOCUMENT = build_workbook(order_sheet("P", line("A", 1, "1")))
UNREADABLE = {
    "empty.xlsx": b"",
    "_notes.txt": b"plain text",
    ".cut off.xlsx": DOCUMENT[:300],
    "garbled.xlsx": DOCUMENT[:60] + bytes(40) + DOCUMENT[100:],
    "letter.gz": build_zip({"letter.xml": "<letter/>"}),
    "no sheets.xlsx": build_xlsx_package({}),
    "broken midway.xlsx": build_xlsx_package({"S": "<row><c><v>1</v></c></row><row>"}),
    "long and broken.xlsx": build_xlsx_package(
        {"S": "<row><c><v>1</v></c></row>" * LARGE_SHEET_ROW_COUNT + "<row>"}
    ),
    "lost string.xlsx": build_xlsx_package({"S": '<row><c t="s"><v>3</v></c></row>'}),
    "row twice.xlsx": build_xlsx_package({"S": '<row r="2"><c><v>1</v></c></row>' * 2}),
    "endless.xlsx": build_xlsx_package(
        {"S": '<row r="999999999"><c><v>1</v></c></row>'}
    ),
}
FILES = {
    "values.xlsx": build_xlsx_package(
        {"First": VALUE_ROWS_XML, "Second": SPARSE_ROWS_XML}, SHARED_STRINGS
    ),
    "gaps.xlsx": build_xlsx_package(
        {"S": SPARSE_ROWS_XML},
        namespace="http://purl.oclc.org/ooxml/spreadsheetml/main",
    ),
    "blank.xlsx": build_xlsx_package({"S": ""}),
    "long.xlsx": build_xlsx_package(
        {"S": "<row><c><v>1</v></c></row>" * LARGE_SHEET_ROW_COUNT}
    ),
    "boundless.xlsx": build_xlsx_package(
        {"S": '<row><c r="XFD"><v>1</v></c></row>' * 2_100}
    ),
    "markup.xlsx": build_xlsx_package(
        {"S": '<row><c t="str"><v><![CDATA[</row>]]></v></c></row>' * 30_000}
    ),
    "Invoice 100% geprüft [v2]": DOCUMENT,
    **UNREADABLE,
}


def test_unreadable_files_are_recorded_in_side_output(spark, odd_dir, tmp_path):
    plans.read_workbooks(spark, odd_dir, str(tmp_path))
    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable"))
    expected_df = read_table(spark, odd_dir, "sheet_files").filter("header IS NULL")
    assert (
        to_multiset(unreadable_df.select("file_name"))
        == to_multiset(expected_df.select("file_name"))
        != {}
    )


def test_workbook_headers_and_cells_round_trip(spark, odd_dir):
    expected_headers_df = read_table(spark, odd_dir, "sheet_files").selectExpr(
        "file_name", "array_compact(header)"
    )
    actual_headers_df = plans.scan_inbox(spark, odd_dir).selectExpr(
        "file_name", "array_compact(header)"
    )
    assert to_multiset(actual_headers_df) == to_multiset(expected_headers_df)
    expected_cells_df = read_table(spark, odd_dir, "sheet_rows").selectExpr(
        "file_name", "get(cells, 3) AS text"
    )
    expected_cells_df = expected_cells_df.join(
        expected_headers_df.dropna(), "file_name", "left_semi"
    ).filter("text != ''")
    actual_cells_df = plans.read_workbooks(spark, odd_dir).filter(
        "row_idx > 0 AND col_idx = 4"
    )
    assert to_multiset(actual_cells_df.select("file_name", "cell_text")) == to_multiset(
        expected_cells_df
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_detects_duplicate_workbooks_by_cell_content(request, spark, data):
    data_dir = request.getfixturevalue(data)
    files = {
        row.file_name: row
        for row in read_table(spark, data_dir, "inbox_workbooks").collect()
    }
    cells_by_file = defaultdict(set)
    files_by_content = defaultdict(list)
    expected = []
    for name, *cell in plans.read_workbooks(spark, data_dir).collect():
        cells_by_file[name].add(tuple(cell))
    for name, content in cells_by_file.items():
        files_by_content[frozenset(content)].append(name)
    for names in files_by_content.values():
        earliest_name = min(names, key=lambda name: (files[name].arrived_at, name))
        expected += [
            (
                name,
                earliest_name,
                len(names),
                files[name].content == files[earliest_name].content,
            )
            for name in names
        ]

    actual_df = plans.same_data_workbooks(spark, data_dir)
    assert to_multiset(actual_df.drop("fingerprint")) == to_multiset(expected)
    assert (
        len(to_multiset(actual_df.select("fingerprint")))
        == len(files_by_content)
        < len(cells_by_file)
    )
