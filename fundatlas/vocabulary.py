"""Domain constants for funding portfolios. All string comparisons are case-sensitive."""

# Geographic levels, as they appear in the `granularity` column.
DISTRICT = "District"
PROVINCIAL = "Provincial"
NATIONWIDE = "Nationwide"
LEVELS = (DISTRICT, PROVINCIAL, NATIONWIDE)

# Each level's 0/1 indicator column in the long table, and the name of its extract.
LEVEL_FLAGS = {"prov": PROVINCIAL, "dist": DISTRICT, "national": NATIONWIDE}
LEVEL_EXTRACTS = {"dist": DISTRICT, "prov": PROVINCIAL, "natl": NATIONWIDE}

# Placeholder in the `province` column for funding that is not tied to a province.
NATIONWIDE_PROVINCE = "NATIONWIDE"

# A known data entry error that appears in place of a district name.
JUNK_DISTRICT = "`"

# Case-insensitive prefix of the columns that each hold one fiscal year's amounts.
YEAR_PREFIX = "fy"

# Declared and computed totals match when their absolute difference is less than this.
TOLERANCE = 2

# Sheet names for the current and legacy layouts in an uploaded workbook.
CURRENT_SHEET = "Location Coded"
LEGACY_SHEET = "Legacy Portfolio"

# Columns required to prepare a portfolio, in addition to the year columns.
CURRENT_COLUMNS = ("im", "province", "district", "kabkot_id", "granularity", "tec")
LEGACY_COLUMNS = ("im", "province", "district", "granularity", "tec")

# The boundary attributes that make up each crosswalk.
DISTRICT_ATTRIBUTES = ("objectid", "kabkot", "kabkot_id", "provinsi")
PROVINCE_ATTRIBUTES = ("objectid", "provinsi", "region_name")
LEGACY_ATTRIBUTES = (
    "provno",
    "kabkotno",
    "kode2010",
    "provinsi",
    "kabkot",
    "kabcode_nu",
    "kode2010b",
)
