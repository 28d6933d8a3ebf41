"""Test ingestion of uploaded workbooks. The corrupt files and edge-case cells are synthetic."""

import io
import random
import re
import zipfile
from datetime import datetime, timedelta
from html import unescape
from pathlib import Path

import pytest
from fundatlas.plans.intake.release import (
    delivered_release_run,
    uploaded_legacy_release_run,
)
from tests.support.files import (
    HEADERS,
    SPREADSHEET_NS,
    RawCell,
    build_workbook,
)
from tests.support.results import assert_same_rows, read_parquet_rows
from tests.support.tables import add_rows, add_uploads, at

ROW = ["A", "ALDA", "PIRA", 1109, "District", 5, 5]
ERROR = RawCell('t="e"', "<v>#N/A</v>")

RAW_SHEET_XML = f"""<?xml version="1.0" encoding="UTF-8"?>
<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>
  <x:row><x:c t="s"><x:v>0</x:v></x:c><x:c r="AB1" t="str"><x:f>"TE"&amp;"C"</x:f><x:v>TEC</x:v></x:c>
    <x:c t="inlineStr"><x:is><x:t>Notes</x:t></x:is></x:c></x:row>
  <x:row r="7"><x:c r="A7" t="s"><x:v>1</x:v></x:c><x:c r="AB7"><x:f>1+2</x:f><x:v>1.25E+7</x:v></x:c></x:row>
  <x:row><x:c r="AC8" t="s"><x:v>2</x:v></x:c></x:row>
</x:sheetData></x:worksheet>"""
RAW_SHARED_STRINGS_XML = """
  <si><t>IM</t></si>
  <si><r><rPr><b/></rPr><t xml:space="preserve"> Wells </t></r><r><t>&amp; Pumps</t></r><rPh><t>hint</t></rPh></si>
  <si><t>one_x000D_two _x005F_x000D_</t></si>"""


MANY_YEARS = [f"FY{year}" for year in range(3000, 4001)]


@pytest.fixture(scope="module")
def one_very_wide_upload(tmp_path_factory) -> str:
    normal = [HEADERS, ROW]
    wide = [[*HEADERS, *MANY_YEARS], [*ROW, *range(1, len(MANY_YEARS) + 1)]]
    uploads = (
        build_workbook({"Location Coded": rows, "Legacy Portfolio": rows})
        for rows in (normal, wide)
    )
    return add_rows(
        add_uploads(tmp_path_factory.mktemp("wide"), *uploads), "boundary_files", []
    )


@pytest.mark.parametrize(
    ("sheet", "headers", "options"),
    [
        (
            "Legacy Portfolio",
            [
                "IM",
                "Province",
                " district",
                "Granularity",
                "TEC",
                "FY15",
                "fy31",
                "Amount",
            ],
            {},
        ),
        (
            "Grants",
            [
                "Award",
                "State",
                "Town",
                "Tier",
                "Year total",
                "Year 15",
                "year 31",
                "IM",
            ],
            {
                "mechanism": "AWARD",
                "province": "State",
                "district": "Town",
                "level": "Tier",
            }
            | {"total": "Year total", "year_prefix": "Year ", "sheet": "Grants"},
        ),
    ],
)
def test_legacy_release_from_uploads(
    spark, data_dir, output_dir, sheet, headers, options
):
    def make_upload(*rows, columns=headers):
        return build_workbook({sheet: [columns, *rows]})

    data_row = ["A", "ALDA", "PIRA", "District", 20, 4, 5, "a clashing header"]
    footer = [*[None] * 5, 8, 10]
    uploads = [
        (
            1,
            "one",
            at(1),
            make_upload(["replaced", *data_row[1:]], columns=[*headers, "Dropped"]),
        ),
        (2, "one", at(2), make_upload(data_row, data_row, footer)),
        (3, "one", at(3), make_upload(data_row[1:], columns=headers[1:])),
        (
            4,
            "two",
            at(1),
            make_upload(
                [1, 20, "District", "NOWHERE", "ALDA", "B"], columns=headers[5::-1]
            ),
        ),
    ]
    add_rows(
        data_dir,
        "legacy_boundaries",
        [{"provno": "01", "kabkot": "PIRA"}, {"provno": "02", "kabkot": "PIRA"}],
    )
    manifest = uploaded_legacy_release_run(
        spark, add_rows(data_dir, "workbook_files", uploads), output_dir, **options
    )
    counts = {
        "profile": 8,
        "discrepancies": 2,
        "review_list": 3,
        "mismatches": 1,
        "crosswalk": 2,
        "unmatched": 1,
    }
    totals = [("portfolio", 5, 19.0), ("geojoin", 9, 37.0), ("shapes", 9, 37.0)]
    assert_same_rows(
        manifest, [*totals, *((name, count, None) for name, count in counts.items())]
    )
    assert [
        upload["file_id"]
        for upload in read_parquet_rows(f"{output_dir}/intake/rejected_workbooks")
    ] == [3]


def parse_sheet_with_regex(
    content: bytes, sheet: str, schema: dict[str, str]
) -> list[tuple]:
    """Parse a sheet independently of the production reader. Supports only the simple XML in the sample files."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_match = re.search(f'name="{sheet}"[^>]*r:id="(.*?)"', parts["xl/workbook.xml"])
    if not rel_match:
        return []
    target = re.search(
        f'Id="{rel_match[1]}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else datetime(1899, 12, 30)
    )
    grid = {}
    for column, row_num, attrs, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target}"], re.DOTALL
    ):
        inner_xml = (
            shared_strings[int(inner_xml[3:-4])] if 't="s"' in attrs else inner_xml
        )
        text = unescape(re.sub("<f>.*?</f>|<[^>]*>", "", inner_xml)).strip(" \t")
        if text and 't="e"' not in attrs:
            grid.setdefault(int(row_num), {})[column] = (text, "t=" not in attrs)
    columns = {text.lower(): column for column, (text, _) in grid.pop(1).items()}

    def cast(cell, data_type):
        if cell is None or data_type == "string":
            return cell and cell[0]
        text, is_number = cell
        if data_type == "timestamp_ntz":
            return epoch + timedelta(days=float(text)) if is_number else None
        if not re.fullmatch(r"-?[\d.]+", text):
            return None
        return float(text) if data_type == "double" else int(text)

    return [
        (row_num, *(cast(row.get(columns.get(name)), schema[name]) for name in schema))
        for row_num, row in grid.items()
    ]
