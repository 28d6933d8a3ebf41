"""Builders for small test datasets. All names, amounts and misspellings are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.files import build_coded_workbook, layer, square_ring, build_wkb

NAN = float("nan")
TEXT = pa.string()
WHOLE = pa.int64()
NUMBER = pa.float64()
BYTES = pa.binary()
INSTANT = pa.timestamp("us", "UTC")
WALL_CLOCK = pa.timestamp("us")

YEARS = [f"fy{year}" for year in range(14, 20)]
_PLACE_FIELDS = {"im": TEXT, "province": TEXT, "district": TEXT}
_SHEET_FIELDS = {
    **_PLACE_FIELDS,
    **{"kabkot_id": WHOLE, "granularity": TEXT, "sector": TEXT, "partner": TEXT},
    **{"startdate": WALL_CLOCK, "enddate": WALL_CLOCK, "tec": NUMBER},
    **dict.fromkeys(YEARS, NUMBER),
    "notes": TEXT,
}
_LOG_FIELDS = {
    "revision_id": WHOLE,
    "row_id": WHOLE,
    "change_type": TEXT,
    "revised_at": INSTANT,
    "received_at": INSTANT,
}
SCHEMAS = {
    "portfolio": {"row_id": WHOLE, **_SHEET_FIELDS},
    "portfolio_legacy": {
        **_PLACE_FIELDS,
        **{"granularity": TEXT, "sector": TEXT, "startdate": NUMBER, "tec": NUMBER},
        **dict.fromkeys(YEARS[1:5], NUMBER),
    },
    "portfolio_revisions": {**_LOG_FIELDS, **_SHEET_FIELDS},
    "district_recodes": {
        **{
            "recode_id": WHOLE,
            "province": TEXT,
            "district": TEXT,
            "new_district": TEXT,
        },
        **{"accepted": pa.bool_(), "proposed_at": INSTANT},
    },
    "workbook_files": {
        "file_id": WHOLE,
        "file_path": TEXT,
        "received_at": INSTANT,
        "file_bytes": BYTES,
    },
    "boundary_files": {"file_path": TEXT, "file_bytes": BYTES},
    "district_boundaries": {
        "objectid": WHOLE,
        "kabkot": TEXT,
        "kabkot_id": WHOLE,
        "provinsi": TEXT,
        "geometry": BYTES,
    },
    "province_boundaries": {
        "objectid": WHOLE,
        "provinsi": TEXT,
        "region_name": TEXT,
        "geometry": BYTES,
    },
    "legacy_boundaries": {
        **dict.fromkeys(["provno", "kabkotno", "kode2010", "provinsi", "kabkot"], TEXT),
        **{"kabcode_nu": WHOLE, "kode2010b": TEXT, "geometry": BYTES},
    },
}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2018-07-01 00:00 UTC."""
    return datetime(2018, 7, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples. Omitted trailing values are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_rows(data_dir, table_name: str, rows) -> str:
    """Append rows (dicts or tuples) to a table as one Parquet file and return the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table_name], row))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name].items()))
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def add_uploads(data_dir, *contents: bytes) -> str:
    """Append workbook uploads with unique paths and sequential file IDs starting at 1."""
    rows = [
        (file_id, f"office/{file_id}.xlsx", at(file_id), content)
        for file_id, content in enumerate(contents, 1)
    ]
    return add_rows(data_dir, "workbook_files", rows)


def add_layers(data_dir, layers: dict[str, dict[str, bytes]]) -> str:
    """Append layers keyed by path, writing one Parquet file per extension so each layer spans multiple files."""
    for extension in sorted(
        {extension for files in layers.values() for extension in files}
    ):
        rows = [
            (f"{path}.{extension}", files[extension])
            for path, files in layers.items()
            if extension in files
        ]
        add_rows(data_dir, "boundary_files", rows)
    return str(data_dir)


PROVINCES = [
    "ALDA",
    "ALDA",
    "BORÉ",
    "bore",
    "ALDA ",
    "NATIONWIDE",
    "Nationwide",
    "CETI",
    "",
    None,
]
DISTRICTS = [
    "PIRA",
    "PIRA",
    "pira",
    "PÍ RA",
    "BOLO",
    "KAUR",
    "KAURR",
    "SELU",
    "`",
    "NA",
    "NA ",
    " ",
    "",
    "😀",
    "～",
    None,
]
CODES = [1109, 1109, 3201, 3271, 1704, 9999, -1, None]
LEVELS = [
    "District",
    "District",
    "District",
    "Provincial",
    "Nationwide",
    "district",
    "",
    None,
]
MECHANISMS = [
    *["Umbrella"] * 12,
    "umbrella",
    "Umbrela",
    "NA",
    "",
    None,
    *(f"Fund {n}" for n in range(24)),
]
AMOUNTS = [
    None,
    None,
    None,
    None,
    0.0,
    0.0,
    -0.0,
    NAN,
    100.0,
    -100.0,
    50.25,
    2_000_000.0,
]
NOTES = [
    None,
    None,
    "",
    " ",
    "\t",
    "NA",
    'a "b", c\\',
    "one\ntwo",
    "#1",
    "予算 ✓",
    "x" * 40_000,
]
TIMES = [
    None,
    datetime(2015, 3, 8, 2, 30),
    datetime(2016, 11, 6, 1, 30, 0, 123456),
    datetime(1899, 12, 31),
]
START_DATES = [
    None,
    NAN,
    1949.0,
    1950.0,
    2015.5,
    2099.0,
    2100.0,
    18263.9,
    18264.0,
    42278.75,
    73050.9,
    73051.0,
    1e18,
]


def awkward_row(pick: random.Random) -> dict:
    """Generate a portfolio row by sampling edge-case values for each column."""
    pools = {
        "im": MECHANISMS,
        "province": PROVINCES,
        "district": DISTRICTS,
        "kabkot_id": CODES,
        "granularity": LEVELS,
    }
    pools |= {
        "sector": ["Health", "Water, Sanitation", "", None],
        "partner": [None],
        "notes": NOTES,
    }
    pools |= {
        "startdate": TIMES,
        "enddate": TIMES,
        "tec": [None, NAN, 100.0, 102.0, 101.5, 0.0],
    }
    pools |= {**dict.fromkeys(YEARS, AMOUNTS), "fy14": [None]}
    return {column: pick.choice(pool) for column, pool in pools.items()}


def generate_edge_case_revisions(
    pick: random.Random, count: int, n_rows: int
) -> list[dict]:
    """Generate shuffled upserts and deletes for known and unknown rows, with ties, late arrivals and duplicates."""
    revisions = []
    for revision_id in range(1, count + 1):
        revised_hour = pick.choice([0, 23.5, 24, 50, 51])
        change_type = pick.choice(["upsert", "upsert", "Delete", "delete"])
        metadata = (
            revision_id,
            pick.randint(1, n_rows + 10),
            change_type,
            at(revised_hour),
            at(revised_hour + pick.choice([0, 24, 24.01, 900])),
        )
        revision = {
            **dict(zip(_LOG_FIELDS, metadata)),
            **(
                awkward_row(pick)
                if change_type != "delete" or revision_id % 3 == 0
                else {}
            ),
        }
        revisions += [revision] * pick.choice([1, 1, 3])
    pick.shuffle(revisions)
    return revisions


def _build_reconciliation_cases() -> list[dict]:
    def build_rows(im, *amounts):
        base_row = {
            "im": im,
            "province": "ALDA",
            "district": "BOLO",
            "kabkot_id": 3201,
            "granularity": "District",
        }
        return [
            {**base_row, "tec": tec, "fy15": fy15, "fy16": fy16}
            for tec, fy15, fy16 in amounts
        ]

    return [
        *build_rows("agrees", (301.5, 100.0, 50.0), (301.5, 150.0, 0.0)),
        *build_rows("off by exactly two", (102.0, 100.0, None)),
        *build_rows("declared lower", (50.0, 100.0, -20.0)),
        *build_rows("no declared total", (None, 10.0, None), (NAN, 5.0, NAN)),
        *build_rows("no amounts", (500.0, 0.0, None)),
        *build_rows("amounts cancel", (7.0, 30.0, -30.0)),
        *build_rows(
            "total varies",
            (100.0, 10.0, 10.0),
            (400.0, 10.0, 0.0),
            (40.0, 10.0, None),
            (9.0, None, None),
        ),
        *build_rows(
            "pre-tallied",
            (80.0, 50.0, 30.0),
            (80.0, 50.0, 30.0),
            (81.0, 80.0, None),
            (None, 0.0, None),
        ),
        *[{}] * 3,
    ]


def write_edge_case_tables(data_dir) -> str:
    """Write every table as a multi-file dataset with nulls, NaNs, invalid names, and duplicate rows and keys."""
    rng = random.Random(7)
    portfolio_rows = [awkward_row(rng) for _ in range(110)]
    portfolio_rows += portfolio_rows[:6] + _build_reconciliation_cases()
    legacy_rows = [
        {**row, "startdate": rng.choice(START_DATES)}
        for row in [*portfolio_rows[40:], *map(awkward_row, [rng] * 40)]
    ]
    geometry = build_wkb([square_ring(0, 0, 1)])
    common_districts = [
        ("ALDA", "PIRA", 1109),
        ("ALDA", "BOLO", 3201),
        ("ALDA", "BOLO", 3271),
        ("BORÉ", "PIRA", 1109),
    ]
    districts = [
        *common_districts,
        ("BORÉ", "KAUR", 1704),
        (None, None, None),
        ("DUNA", "UNFUNDED", 5103),
        ("CETI", "-", 77),
    ]
    legacy_districts = [
        *common_districts,
        common_districts[0],
        ("ALDA", "KAUR", 1704),
        ("ALDA", None, 12),
        ("DUNA", "GONE", None),
        (None, "SELU", 13),
    ]
    provinces = [("ALDA", "East"), ("ALDA", "West"), ("BORÉ", "East"), ("BORÉ", None)]
    provinces += [(None, "Sea"), ("NATIONWIDE", "All")]
    tables = {
        "portfolio": [
            {"row_id": row_id, **row} for row_id, row in enumerate(portfolio_rows, 1)
        ],
        "portfolio_legacy": legacy_rows + legacy_rows[:5],
        "portfolio_revisions": generate_edge_case_revisions(
            rng, 120, len(portfolio_rows)
        ),
        "district_recodes": [
            (
                recode_id,
                *map(
                    rng.choice,
                    (PROVINCES, DISTRICTS, DISTRICTS, [True, True, False, None]),
                ),
                at(recode_id % 3),
            )
            for recode_id in range(1, 200)
        ],
        "district_boundaries": [
            (50 - index, name, code, province, geometry if index else None)
            for index, (province, name, code) in enumerate(districts)
        ],
        "province_boundaries": [
            (9 - index, *province, geometry) for index, province in enumerate(provinces)
        ],
        "legacy_boundaries": [
            (
                "01" if province and code else None,
                "02",
                "0102",
                province,
                name,
                code,
                "NA",
                geometry if index else None,
            )
            for index, (province, name, code) in enumerate(legacy_districts)
        ],
    }
    for table_name, rows in tables.items():
        for part in range(3):
            add_rows(data_dir, table_name, rows[part::3])
    add_uploads(
        data_dir,
        build_coded_workbook(["A", "ALDA", "PIRA", 1109, "District", 5, 5]),
        b"",
    )
    return add_layers(
        data_dir,
        {"districts": layer([(1, "PIRA", 1109, "ALDA")], [[square_ring(0, 0, 1)]])},
    )


def write_empty_tables(data_dir) -> str:
    """Write every table with its schema and no rows."""
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, [])
    return str(data_dir)
