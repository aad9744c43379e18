"""Small hand-made raw tables, written as Parquet so the jobs run on them exactly as on real inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starforge.schemas import AIRPORT_CODES, ARRIVAL_RECORDS, CITY_DEMOGRAPHICS, CITY_TEMPERATURE, LABEL_LINES

# A made-up label file: CRLF endings, tabs around '=', a comment holding a look-alike pair,
# a quoted ';' and a doubled quote inside a label, padding, a leading-zero code.
LABEL_TEXT = (
    "/* a comment with a look-alike pair: 7 = 'Ignored' ; */\r\n"
    "value i94cntyl\r\n"
    "  1 = 'NORLAND'\r\n"
    "  2\t=\t'SUDLAND ' ;\r\n"
    "value $i94prtl\r\n"
    "  'ALD' = 'ALDER, TX   '\r\n"
    "  'OHA' = 'O''HARA; PIER, NC'\r\n"
    "  '007' = 'No PORT Code (7)'\r\n"
    ";\r\n"
    "value i94model\r\n"
    "  1 = 'Air'\r\n"
    "  2 = 'Sea'\r\n"
    "  9 = 'Not reported' ;\r\n"
    "value i94addrl\r\n"
    "  'TX'='TEXAS'\r\n"
    "  'OH'='OHIO'\r\n"
    "  'FL'='FLORIDA'\r\n"
    "  'NC'='N. CAROLINA'\r\n"
    "  '99'='All Other Codes' ;\r\n"
)

TEMPERATURE_ROWS = [
    ("North America", "US", "Texas", "Alder", 4, 1, 2016, 70.5),
    ("North America", "US", "Texas", "Alder", 4, 1, 2016, 70.5),
    ("North America", "US", "Texas", "Alder", 4, 2, 2016, 72.5),
    ("North America", "US", "ohio", "Dogwood", 4, 1, 2016, 48.0),
    ("North America", "US", "North Carolina", "Birch", 4, 1, 2016, 61.0),
    ("North America", "US", "Texas", "Alder", 2, 30, 2016, 55.0),
    ("North America", "US", "Texas", "Alder", 4, 3, 2016, None),
    ("North America", "US", "Atlantis", "Elm", 4, 1, 2016, 80.0),
    ("Europe", "Spain", None, "Fir", 4, 1, 2016, 59.0),
]

DEMOGRAPHIC_ROWS = [
    ("Alder", "Texas", 33.0, 480, 520, 1000, 50, 200, 2.0, "TX", "White", 700),
    ("Alder", "Texas", 33.0, 480, 520, 1000, 50, 200, 2.0, "TX", "Asian", 300),
    ("Birch", "North Carolina", 41.5, 1040, 960, 2000, 110, 100, 3.5, "NC", "White", 1500),
    ("Cedar", "Florida", 60.0, None, None, 800, None, None, None, "FL", "White", 640),
]

AIRPORT_ROWS = [
    ("KALD", "large_airport", "Alder Field", 487.0, "NA", "US", "US-TX", "Alder", "KALD", "ALD", "ALD",
     "-96.851, 32.847"),
    ("00XY", "heliport", "Cedar Pad", None, "NA", "US", "US-FL", None, None, None, None, "-81.5, 28.125"),
    ("00XY", "heliport", "Cedar Pad", None, "NA", "US", "US-FL", None, None, None, None, "-81.5, 28.125"),
    ("PAXY", "small_airport", "Far Strip", 95.0, "NA", "US", "US-AK", "Gale", "PAXY", "GLE", None,
     "174.114, 52.712"),
    ("LEXX", "closed", "Fir Strip", 10.0, "EU", "ES", "ES-M", "Fir", None, None, None, "-3.56, 40.47"),
]

# cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate; other columns NULL.
ARRIVAL_ROWS = [
    (1.0, 2016.0, 4.0, 1.0, 2.0, "ALD", 20545.0, 1.0, "TX", 20554.0),
    (2.0, 2016.0, 4.0, 8.0, 1.0, "OHA", 20545.0, None, "ZZ", None),
    (3.0, 2016.0, 4.0, None, 1.0, "QQQ", 20554.0, 7.0, None, 20574.0),
    (4.0, 2016.0, 4.0, 1.0, 1.0, "ALD", 20554.0, 2.0, "TX", 20574.0),
]


def arrival_rows():
    width = len(ARRIVAL_RECORDS.fields)
    return [r + (None,) * (width - len(r)) for r in ARRIVAL_ROWS]


def label_rows(text: str = LABEL_TEXT):
    return [(i + 1, line + "\r") for i, line in enumerate(text.replace("\r\n", "\n").split("\n")) if line or i == 0]


def write_raw_tables(spark: SparkSession, folder: str) -> str:
    """Write the five made-up raw tables as ``<folder>/<name>.parquet``; returns the folder."""
    tables = {
        "arrival_records": (arrival_rows(), ARRIVAL_RECORDS),
        "city_temperature": (TEMPERATURE_ROWS, CITY_TEMPERATURE),
        "city_demographics": (DEMOGRAPHIC_ROWS, CITY_DEMOGRAPHICS),
        "airport_codes": (AIRPORT_ROWS, AIRPORT_CODES),
        "label_lines": (label_rows(), LABEL_LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
