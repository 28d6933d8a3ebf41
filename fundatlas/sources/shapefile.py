"""Decode a polygon shapefile layer into raw attribute strings and WKB. Type casting is left to Spark."""

import re
import struct
from collections.abc import Iterator
from enum import Enum
from typing import Any, NamedTuple

import numpy as np

# Layers are split into record ranges of roughly this size so tasks can decode them in parallel.
BYTES_PER_RANGE = 4 * 1024 * 1024

# ESRI shapefile format constants. The non-polygon shape types are points, lines and multipatches.
_FILE_CODE = 9994
_VERSION = 1000
_HEADER_BYTES = 100
_NULL_SHAPE, _POLYGON_SHAPES = 0, (5, 15, 25)
_NON_POLYGON_SHAPE_TYPES = (1, 3, 8, 11, 13, 18, 21, 23, 28, 31)

# Well-known binary (WKB) constants.
_LITTLE_ENDIAN = 1
_WKB_POLYGON = 3
_WKB_MULTIPOLYGON = 6

# Header of each entry in a packed range: record number and shape size in bytes.
_RANGE_ENTRY, _RANGE_ENTRY_BYTES = "<II", 8


class Reading(Enum):
    """How much of a layer to read."""

    COUNTS = "counts"
    ATTRIBUTES = "attributes"
    SHAPES = "shapes"


class DbfField(NamedTuple):
    """A .dbf field descriptor and the field's byte range within each record."""

    name: str
    kind: str
    decimals: int
    place: slice


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _trim_to_declared_length(content: bytes, extension: str) -> memoryview:
    """Validate a .shp or .shx header and trim the content to the declared file length."""
    _require(len(content) >= _HEADER_BYTES, f"the {extension} file has no header")
    file_code, n_words = struct.unpack_from(">i20xi", content)
    (version,) = struct.unpack_from("<i", content, 28)
    is_valid = (file_code, version) == (
        _FILE_CODE,
        _VERSION,
    ) and 2 * n_words >= _HEADER_BYTES
    _require(is_valid, f"the {extension} file has no valid header")
    _require(len(content) >= 2 * n_words, f"the {extension} file is cut short")
    return memoryview(content)[: 2 * n_words]


def _parse_encoding(cpg: bytes | None) -> str:
    """Parse the encoding name or code page number in a .cpg file, falling back to Latin-1."""
    name = (
        (cpg or b"")
        .decode("ascii", "ignore")
        .strip()
        .upper()
        .removeprefix("ANSI ")
        .removeprefix("OEM ")
    )
    if iso_match := re.fullmatch(r"(?:ISO)?\W?8859\W?(\d+)|2859(\d)", name):
        name = f"iso8859-{iso_match[1] or iso_match[2]}"
    elif name.isdigit():
        name = f"cp{name}"
    try:
        b" ".decode(name, "replace")
    except (LookupError, ValueError):
        return "latin-1"
    return name


def _parse_dbf_header(dbf: bytes, encoding: str) -> tuple[list[DbfField], range]:
    """Return the field descriptors and the byte offset of each record."""
    n_records, header_size, record_size = struct.unpack_from("<4xIHH20x", dbf)
    _require(len(dbf) >= header_size, "the .dbf file is cut short")
    fields, start, cursor = [], 1, 32
    while cursor < header_size and dbf[cursor] != ord("\r"):
        raw_name, type_code, width, decimals = struct.unpack_from(
            "<11sB4xBB14x", dbf, cursor
        )
        name = raw_name.partition(b"\0")[0].decode(encoding, "replace").strip().lower()
        fields.append(
            DbfField(name, chr(type_code), decimals, slice(start, start + width))
        )
        start, cursor = start + width, cursor + 32
    _require(
        cursor < header_size and start <= record_size,
        "the .dbf file has no valid header",
    )
    return fields, range(
        header_size, header_size + n_records * record_size, record_size
    )


def _parse_rings(shape: memoryview) -> list[np.ndarray] | None:
    """Parse a shape record into one (x, y) coordinate array per ring, or None for a null shape."""
    (shape_type,) = struct.unpack_from("<i", shape)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type in _NON_POLYGON_SHAPE_TYPES:
        raise NotImplementedError(f"shape type {shape_type} is not a polygon")
    _require(shape_type in _POLYGON_SHAPES, f"there is no shape type {shape_type}")
    n_rings, n_points = struct.unpack_from("<II", shape, 36)
    points = np.frombuffer(shape, "<f8", 2 * n_points, 44 + 4 * n_rings).reshape(-1, 2)
    offsets = [*struct.unpack_from(f"<{n_rings}I", shape, 44), n_points]
    _require(
        all(start < end for start, end in zip(offsets, offsets[1:])),
        "a shape's rings are out of order",
    )
    return [points[start:end] for start, end in zip(offsets, offsets[1:])]


def _signed_double_area(ring: np.ndarray) -> float:
    """Return twice the ring's signed area, which is negative for a counterclockwise ring."""
    x, y = (ring - ring[0]).T
    return float(x[1:] @ y[:-1] - x[:-1] @ y[1:])


def _encloses(outer: np.ndarray, inner: np.ndarray) -> bool:
    """Return whether ``outer`` contains ``inner``. Rings may touch, so test the first vertex not on the boundary."""
    for point in inner:
        (x1, y1), (x2, y2) = (outer[:-1] - point).T, (outer[1:] - point).T
        cross_product = x1 * y2 - x2 * y1
        if not ((cross_product == 0) & (x1 * x2 + y1 * y2 <= 0)).any():
            return bool(
                np.count_nonzero(
                    ((y1 > 0) != (y2 > 0)) & ((cross_product > 0) == (y2 > y1))
                )
                % 2
            )
    return True


def _group_rings_into_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Assign each counterclockwise ring as a hole of the smallest clockwise ring that contains it.

    An orphan hole becomes its own polygon so that no area is lost.
    """
    if len(rings) < 2:
        return [[ring] for ring in rings]
    areas = np.array([_signed_double_area(ring) for ring in rings])
    bboxes = np.array([[*ring.min(axis=0), *-ring.max(axis=0)] for ring in rings])
    polygons = {index: [rings[index]] for index in np.flatnonzero(areas > 0)}
    for index in np.flatnonzero(~(areas > 0)):
        candidates = sorted(
            np.flatnonzero((areas > 0) & (bboxes <= bboxes[index]).all(axis=1)),
            key=areas.item,
        )
        shell_index = next(
            (shell for shell in candidates if _encloses(rings[shell], rings[index])),
            index,
        )
        polygons.setdefault(shell_index, []).append(rings[index])
    return [polygons[index] for index in sorted(polygons)]


def encode_multipolygon(rings: list[np.ndarray]) -> bytes:
    """Encode a shape's rings as a WKB MultiPolygon, preserving file order and exact coordinates."""
    polygons = _group_rings_into_polygons(rings)
    chunks = [struct.pack("<BII", _LITTLE_ENDIAN, _WKB_MULTIPOLYGON, len(polygons))]
    for polygon in polygons:
        chunks.append(struct.pack("<BII", _LITTLE_ENDIAN, _WKB_POLYGON, len(polygon)))
        chunks += [struct.pack("<I", len(ring)) + ring.tobytes() for ring in polygon]
    return b"".join(chunks)


def range_features(packed: bytes, encoding: str) -> Iterator[dict[str, Any]]:
    """Decode a packed range: the .dbf header followed by each record's number, attributes and optional shape."""
    fields, offsets = _parse_dbf_header(packed, encoding)
    field_definitions = [field[:3] for field in fields]
    cursor = offsets.start
    while cursor < len(packed):
        record_no, shape_size = struct.unpack_from(_RANGE_ENTRY, packed, cursor)
        shape_start = cursor + _RANGE_ENTRY_BYTES + offsets.step
        record, cursor = (
            packed[shape_start - offsets.step : shape_start],
            shape_start + shape_size,
        )
        rings = (
            _parse_rings(memoryview(packed)[shape_start:cursor]) if shape_size else None
        )
        yield {
            "record_no": record_no,
            "fields": field_definitions,
            "values": [
                record[field.place].rstrip(b" \0").decode(encoding, "replace") or None
                for field in fields
            ],
            "geometry": None if rings is None else encode_multipolygon(rings),
        }


class _Layer:
    """Reader for a layer's .shp, .shx and .dbf files. Headers are validated on construction."""

    def __init__(self, shp: bytes, shx: bytes, dbf: bytes, encoding: str) -> None:
        self._shapes = _trim_to_declared_length(shp, ".shp")
        self._index = _trim_to_declared_length(shx, ".shx")[_HEADER_BYTES:]
        self._dbf, (self._fields, self._offsets) = dbf, _parse_dbf_header(dbf, encoding)
        _require(len(dbf) >= self._offsets.stop, "the .dbf file is cut short")

    def _live_records(self) -> Iterator[tuple[int, bytes, memoryview]]:
        record_positions = zip(self._offsets, struct.iter_unpack(">II", self._index))
        for record_no, (offset, (start, length)) in enumerate(record_positions, 1):
            record = self._dbf[offset : offset + self._offsets.step]
            if not record.startswith(b"*"):
                yield record_no, record, self._shapes[
                    2 * start + 8 : 2 * (start + length) + 8
                ]

    def summary(self, reading: Reading) -> dict[str, Any]:
        """Return the layer status and record counts. In ``SHAPES`` mode, raise if any shape cannot be parsed."""
        n_shapes = len(self._index) // 8
        n_rows = len(self._offsets)
        if n_shapes != n_rows:
            return {
                "status": "count_mismatch",
                "error": f"{n_shapes} shapes, {n_rows} attribute records",
            }
        n_records = n_null_shapes = 0
        for _, _, shape in self._live_records():
            n_records += 1
            n_null_shapes += (
                _parse_rings(shape) is None
                if reading is Reading.SHAPES
                else shape[:4] == bytes(4)
            )
        counts = {
            "n_records": n_records,
            "n_deleted": n_rows - n_records,
            "n_null_shapes": n_null_shapes,
        }
        return {
            "status": "ok",
            "fields": [field[:3] for field in self._fields],
            **counts,
        }

    def ranges(self, reading: Reading) -> Iterator[bytes]:
        """Yield the non-deleted records as packed ranges for ``range_features``."""
        header = self._dbf[: self._offsets.start]
        entries = bytearray()
        for record_no, record, shape in self._live_records():
            shape = shape if reading is Reading.SHAPES else b""
            entries += struct.pack(_RANGE_ENTRY, record_no, len(shape)) + record + shape
            if len(entries) >= BYTES_PER_RANGE:
                yield header + entries
                entries.clear()
        if entries:
            yield header + entries


def layer_records(
    shp: bytes | None,
    shx: bytes | None,
    dbf: bytes | None,
    cpg: bytes | None,
    reading: Reading = Reading.SHAPES,
) -> Iterator[dict[str, Any]]:
    """Yield the decoded features of a layer's first range, the remaining packed ranges and a summary record.

    An invalid layer yields only the summary, which includes the error message.
    """
    missing_extensions = [
        ext
        for ext, content in ((".shp", shp), (".shx", shx), (".dbf", dbf))
        if content is None
    ]
    if missing_extensions:
        yield {
            "status": "incomplete",
            "error": f"no {' or '.join(missing_extensions)} file",
        }
        return
    encoding = _parse_encoding(cpg)
    try:
        layer = _Layer(shp, shx, dbf, encoding)
        summary = layer.summary(reading)
    except NotImplementedError as error:
        summary = {"status": "unsupported_shape", "error": str(error)}
    except (ValueError, struct.error) as error:
        summary = {"status": "damaged", "error": str(error)}
    if summary["status"] == "ok" and reading is not Reading.COUNTS:
        for range_no, packed in enumerate(layer.ranges(reading)):
            if range_no == 0:
                yield from range_features(packed, encoding)
            else:
                yield {"range_no": range_no, "packed": packed, "encoding": encoding}
    yield summary
