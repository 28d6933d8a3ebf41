"""Build small XLSX workbooks and shapefile layers using only the standard library."""

import io
import struct
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Indices of the cell styles included in every generated workbook.
BUILT_IN_DATE, CUSTOM_DATE, RED_MONEY = 1, 2, 3
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}">
  <numFmts>
    <numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy"/>
    <numFmt numFmtId="165" formatCode="#,##0 &quot;days&quot;;[Red]\\-#,##0\\d"/>
  </numFmts>
  <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
  <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""

HEADERS = ["IM", "Province", "District", "KABKOT_ID", "Granularity", "TEC", "FY15"]


@dataclass(frozen=True)
class RawCell:
    """A worksheet cell defined by its raw attributes and inner XML."""

    attributes: str
    inner: str = ""


def styled_cell(number, style: int) -> RawCell:
    return RawCell(f's="{style}"', f"<v>{number}</v>")


def _cell_address(column: int, row: int) -> str:
    letters = ""
    while column >= 0:
        column, letters = column // 26 - 1, chr(65 + column % 26) + letters
    return f"{letters}{row}"


def _cell_xml(value, address: str) -> str:
    if isinstance(value, bool):
        value = RawCell('t="b"', f"<v>{int(value)}</v>")
    elif isinstance(value, str):
        value = RawCell(
            't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        )
    elif not isinstance(value, RawCell):
        value = RawCell("", f"<v>{value}</v>")
    return f'<c r="{address}" {value.attributes}>{value.inner}</c>'


def sheet_xml(rows) -> str:
    """Build worksheet XML from rows of values, omitting cells whose value is None."""
    body = ""
    for row_number, row in enumerate(rows, 1):
        cells = "".join(
            _cell_xml(value, _cell_address(index, row_number))
            for index, value in enumerate(row)
            if value is not None
        )
        body += f'<row r="{row_number}">{cells}</row>'
    return (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
    )


def _relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'


def build_workbook(
    sheets: dict, *, date1904: bool = False, shared: str = "", without: str = ""
) -> bytes:
    """Build an XLSX workbook from ``{sheet name: rows or XML}``, omitting the part named by ``without``, if any."""
    sheet_entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    targets = [
        ("worksheet", f"/xl/tabs/tab{index}.xml") for index in range(len(sheets))
    ]
    targets += [("styles", "styles.xml"), ("sharedStrings", "text.xml")]
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">
            <workbookPr date1904="{str(date1904).lower()}"/><sheets>{sheet_entries}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _relationships_xml(targets),
        "xl/styles.xml": STYLES_XML,
        "xl/text.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
    }
    for index, content in enumerate(sheets.values()):
        parts[f"xl/tabs/tab{index}.xml"] = (
            content if isinstance(content, str) else sheet_xml(content)
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            if name != without:
                archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_coded_workbook(*rows, headers=HEADERS, **options) -> bytes:
    """Build a workbook containing only a location-coded sheet."""
    return build_workbook({"Location Coded": [headers, *rows]}, **options)


def square_ring(
    x: float, y: float, size: float, *, hole: bool = False
) -> list[tuple[float, float]]:
    """Return a closed square ring, wound clockwise for an exterior or anticlockwise for a hole."""
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring[::-1] if hole else ring


def _pack_points(ring) -> bytes:
    return b"".join(struct.pack("<dd", *point) for point in ring)


def build_wkb(*polygons) -> bytes:
    """Encode polygons, each a list of rings, as a WKB MultiPolygon."""
    content = struct.pack("<BII", 1, 6, len(polygons))
    for rings in polygons:
        content += struct.pack("<BII", 1, 3, len(rings))
        content += b"".join(
            struct.pack("<I", len(ring)) + _pack_points(ring) for ring in rings
        )
    return content


def _pack_shape(rings) -> bytes:
    if rings is None or isinstance(rings, bytes):
        return rings or struct.pack("<i", 0)
    ring_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
    header = struct.pack(
        f"<i32xii{len(rings)}i", 5, len(rings), sum(map(len, rings)), *ring_offsets
    )
    return header + b"".join(map(_pack_points, rings))


def _with_header(body: bytes) -> bytes:
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


DISTRICT_FIELDS = [
    ("OBJECTID", "N", 9, 0),
    ("KABKOT", "C", 20, 0),
    ("KABKOT_ID", "N", 12, 0),
    ("PROVINSI", "C", 20, 0),
]


def layer(
    records, shapes, *, fields=DISTRICT_FIELDS, deleted=(), encoding: str = "latin-1"
) -> dict[str, bytes]:
    """Build a shapefile layer's files, keyed by extension. Each shape is a list of rings, None, or raw record bytes."""
    shp_body, shx_body = b"", b""
    for record_number, content in enumerate(map(_pack_shape, shapes), 1):
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">ii", record_number, len(content) // 2) + content
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + sum(field[2] for field in fields),
    )
    for name, field_type, width, decimals in fields:
        dbf += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals
        )
    dbf += b"\r"
    for record_number, record in enumerate(records, 1):
        dbf += b"*" if record_number in deleted else b" "
        for value, (_, field_type, width, _) in zip(record, fields):
            text = ("" if value is None else str(value)).encode(encoding)
            dbf += text.rjust(width) if field_type == "N" else text.ljust(width)
    return {
        "shp": _with_header(shp_body),
        "shx": _with_header(shx_body),
        "dbf": dbf + b"\x1a",
    }
