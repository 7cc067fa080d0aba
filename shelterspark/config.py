"""Column names, thresholds and frame sizes shared by every operator."""

from __future__ import annotations

# The seventeen worksheet columns of a daily return, in workbook order.
WORKSHEET_COLUMNS = (
    "OCCUPANCY_DATE",
    "ORGANIZATION_NAME",
    "PROGRAM_ID",
    "PROGRAM_NAME",
    "LOCATION_NAME",
    "LOCATION_POSTAL_CODE",
    "SECTOR",
    "OVERNIGHT_SERVICE_TYPE",
    "PROGRAM_MODEL",
    "PROGRAM_AREA",
    "CAPACITY_TYPE",
    "SERVICE_USER_COUNT",
    "ACTUAL_CAPACITY",
    "OCCUPIED_CAPACITY",
    "UNAVAILABLE_CAPACITY",
    "OCCUPANCY_RATE",
    "NOTES",
)

DATE = "OCCUPANCY_DATE"
LOCATION = "LOCATION_POSTAL_CODE"
SECTOR = "SECTOR"

# The six dimensions that, with the date, form the business key of a return.
KEY_DIMENSIONS = (
    "LOCATION_POSTAL_CODE",
    "SECTOR",
    "OVERNIGHT_SERVICE_TYPE",
    "PROGRAM_MODEL",
    "PROGRAM_AREA",
    "CAPACITY_TYPE",
)
BUSINESS_KEY = (DATE,) + KEY_DIMENSIONS

ACTUAL = "ACTUAL_CAPACITY"
OCCUPIED = "OCCUPIED_CAPACITY"
UNAVAILABLE = "UNAVAILABLE_CAPACITY"
RATE = "OCCUPANCY_RATE"
MEASURES = (ACTUAL, OCCUPIED, UNAVAILABLE, RATE)

# Worksheet columns that every delivery must have; the others may be absent.
REQUIRED_COLUMNS = BUSINESS_KEY + (ACTUAL, OCCUPIED, UNAVAILABLE)

# Worksheet columns that are carried as text after standardizing.
TEXT_COLUMNS = (
    "ORGANIZATION_NAME",
    "PROGRAM_ID",
    "PROGRAM_NAME",
    "LOCATION_NAME",
    "SERVICE_USER_COUNT",
    "NOTES",
)

# Load lineage attached to every bronze row.
INGESTION_TIME = "ingestion_time"
LOAD_ID = "load_id"
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"
LINEAGE_COLUMNS = (INGESTION_TIME, LOAD_ID, SOURCE_FILE, SOURCE_ROW)

BRONZE_COLUMNS = WORKSHEET_COLUMNS + LINEAGE_COLUMNS
STANDARD_COLUMNS = BUSINESS_KEY + MEASURES + TEXT_COLUMNS + LINEAGE_COLUMNS

# Cell values that spreadsheet exports and pandas readers treat as "missing":
# the empty string and the default NA markers, matched exactly.
MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Whitespace stripped from the ends of key text: ASCII space, tab and the
# other separator controls, plus every Unicode space character (the characters
# for which Python's str.isspace() is true).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A finite decimal number: sign, digits, optional point and fraction, optional
# exponent. Thousands separators, percent signs and words do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO calendar date, optionally followed by a midnight-style time of day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

FIXED_LOCATION = "fixed_location"
TEMPORARY_LOCATION = "temporary_or_unassigned"
LOCATION_TYPES = (FIXED_LOCATION, TEMPORARY_LOCATION)

NEAR_FULL = 0.95          # utilization at or above this is "near full"
OVER_CAPACITY = 1.0       # utilization above this is "over capacity"
RATE_TOLERANCE = 0.01     # reported vs recomputed rate tolerance
SHORT_FRAME, SHORT_MIN = 7, 3     # 7-row frame, 3 present values needed
LONG_FRAME, LONG_MIN = 28, 7      # 28-row frame, 7 present values needed
PEAK_QUANTILE = 0.95
GAP_QUANTILE = 0.75
NORMALIZE_EPS = 1e-9
# Pressure index weights for mean, peak, volatility and capacity loss.
PRESSURE_WEIGHTS = (0.4, 0.3, 0.2, 0.1)
DEMAND_FACTOR = 1.05
RANK_DECIMALS = 12

CHRONIC = "Chronic High Pressure"
PEAK_FRAGILE = "Peak Fragile"
STABLE = "Stable"
