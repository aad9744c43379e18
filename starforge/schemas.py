"""Declared schemas of the raw inputs and the stored star-schema tables.

Every reader passes one of these instead of inferring types, so a file with a
missing or reordered column fails loudly rather than loading mistyped data.
"""

from __future__ import annotations

from pyspark.sql import types as T


# Flat column types used by the tables below.
_TYPES = {
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat, all-nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ARRIVAL_RECORDS = _schema(
    "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, "
    "i94port STRING, arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, "
    "i94bir DOUBLE, i94visa DOUBLE, count DOUBLE, dtadfile STRING, visapost STRING, "
    "occup STRING, entdepa STRING, entdepd STRING, entdepu STRING, matflag STRING, "
    "biryear DOUBLE, dtaddto STRING, gender STRING, insnum STRING, airline STRING, "
    "admnum DOUBLE, fltno STRING, visatype STRING"
)

CITY_TEMPERATURE = _schema(
    "Region STRING, Country STRING, State STRING, City STRING, "
    "Month INT, Day INT, Year INT, AvgTemperature DOUBLE"
)

CITY_DEMOGRAPHICS = _schema(
    "City STRING, State STRING, median_age DOUBLE, male_population BIGINT, "
    "female_population BIGINT, total_population BIGINT, number_of_veterans BIGINT, "
    "foreign_born BIGINT, average_household_size DOUBLE, state_code STRING, "
    "Race STRING, count BIGINT"
)

AIRPORT_CODES = _schema(
    "ident STRING, type STRING, name STRING, elevation_ft DOUBLE, continent STRING, "
    "iso_country STRING, iso_region STRING, municipality STRING, gps_code STRING, "
    "iata_code STRING, local_code STRING, coordinates STRING"
)

LABEL_LINES = _schema("line_no BIGINT, line STRING")

CODE_LISTS = _schema("list_name STRING, code STRING, label STRING")

RAW_TABLES = {
    "arrival_records": ARRIVAL_RECORDS,
    "city_temperature": CITY_TEMPERATURE,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
    "label_lines": LABEL_LINES,
}

# Stored tables of the star schema.

IMMIGRATIONS = _schema(
    "cicid INT, i94yr INT, i94mon INT, i94cit INT, i94res INT, i94port STRING, "
    "arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, i94bir DOUBLE, "
    "i94visa DOUBLE, count DOUBLE, dtadfile STRING, visapost STRING, occup STRING, "
    "entdepa STRING, entdepd STRING, entdepu STRING, matflag STRING, biryear DOUBLE, "
    "dtaddto STRING, gender STRING, insnum STRING, airline STRING, admnum DOUBLE, "
    "fltno STRING, visatype STRING, descI94cit STRING, descI94res STRING, "
    "newI94port STRING, descrI94mode STRING, descrI94addr STRING, "
    "stdArrdate DATE, stdDepdate DATE"
)
IMMIGRATIONS_PARTITIONS = ["i94addr", "i94yr", "i94mon"]

TEMPERATURES = _schema(
    "Month INT, Day INT, Year INT, AvgTemperature DOUBLE, stateCode STRING, "
    "cityCode STRING, temperatureDate DATE"
)
TEMPERATURES_PARTITIONS = ["stateCode", "Year", "Month"]

CITIES = _schema(
    "City STRING, State STRING, median_age DOUBLE, male_population BIGINT, "
    "female_population BIGINT, total_population BIGINT, number_of_veterans BIGINT, "
    "foreign_born BIGINT, average_household_size DOUBLE, state_code STRING, "
    "city_code STRING"
)

POPULATION = _schema("city_code STRING, race STRING, count BIGINT")

AIRPORTS = _schema(
    "ident STRING, type STRING, name STRING, elevation_ft STRING, iso_country STRING, "
    "iso_region STRING, municipality STRING, gps_code STRING, iata_code STRING, "
    "local_code STRING, latitude STRING, longitude STRING, state_code STRING, "
    "city_code STRING"
)

DATE_EVENTS = _schema(
    "dateEvent DATE, day INT, week INT, month INT, year INT, weekday INT"
)

# A saved quality report: one offending key per line.
REPORT_KEYS = _schema("key STRING")
PORT_REPORT = _schema("i94port STRING")

STORED_TABLES = {
    "immigrations": (IMMIGRATIONS, IMMIGRATIONS_PARTITIONS),
    "temperatures": (TEMPERATURES, TEMPERATURES_PARTITIONS),
    "cities": (CITIES, []),
    "population": (POPULATION, []),
    "airports": (AIRPORTS, []),
    "dateevents": (DATE_EVENTS, []),
}
