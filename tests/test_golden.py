"""Hand-worked results of the loaders and checks on the made-up tables of ``tests.fixtures``."""

import datetime as dt

import pytest

from starforge.plans import arrival_reports, checks, load
from starforge.plans.warehouse import Warehouse
from tests.fixtures import write_raw_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_raw_tables(spark, str(tmp_path_factory.mktemp("raw")))


@pytest.fixture(scope="module")
def wh(spark, folder):
    return Warehouse(spark, folder)


def test_code_lists(wh):
    rows = {(r.list_name, r.code): r.label for r in wh.codes.table.collect()}
    assert len(rows) == 13
    assert rows[("i94cntyl", "2")] == "SUDLAND "
    assert rows[("i94prtl", "ALD")] == "ALDER, TX   "
    assert rows[("i94prtl", "OHA")] == "O'HARA; PIER, NC"
    assert rows[("i94prtl", "007")] == "No PORT Code (7)"
    assert ("i94cntyl", "7") not in rows
    assert sorted(c for (lst, c) in rows if lst == "i94addrl") == ["99", "FL", "NC", "OH", "TX"]


def test_temperatures(wh):
    got = sorted(((r.cityCode, r.temperatureDate, r.AvgTemperature) for r in wh.temperatures().collect()), key=repr)
    assert got == sorted([
        ("Alder_TX", None, 55.0),
        ("Alder_TX", dt.date(2016, 4, 1), 70.5),
        ("Alder_TX", dt.date(2016, 4, 2), 72.5),
        ("Birch_NC", dt.date(2016, 4, 1), 61.0),
        ("Dogwood_OH", dt.date(2016, 4, 1), 48.0),
    ], key=repr)


def test_cities_and_population(wh):
    cities = {r.city_code: r for r in wh.cities().collect()}
    assert sorted(cities) == ["Alder_TX", "Birch_NC", "Cedar_FL"]
    cedar = cities["Cedar_FL"]
    assert cedar.average_household_size == pytest.approx(2.5)
    assert (cedar.number_of_veterans, cedar.foreign_born) == (46, 111)
    assert (cedar.male_population, cedar.female_population) == (444, 356)
    assert cities["Alder_TX"].male_population == 480
    assert wh.population().count() == 4


def test_airports(wh):
    got = {r.ident: r for r in wh.airports().collect()}
    assert sorted(got) == ["00XY", "KALD", "PAXY"]
    k, c, p = got["KALD"], got["00XY"], got["PAXY"]
    assert (k.elevation_ft, k.iata_code, k.local_code, k.latitude, k.longitude, k.city_code) == (
        "487.0", "ALD", "ALD", "32.85N", "96.85W", "Alder_TX")
    assert (c.elevation_ft, c.iata_code, c.local_code, c.latitude, c.longitude, c.city_code) == (
        "0.0", "0XY", "00XY", "28.12N", "81.5W", "(Cedar Pad)_FL")
    assert (p.elevation_ft, p.iata_code, p.local_code, p.latitude, p.longitude, p.city_code) == (
        "95.0", "GLE", "PAXY", "52.71N", "174.11E", "Gale_AK")


def test_arrivals(wh):
    got = {r.cicid: r for r in wh.arrivals().collect()}
    assert sorted(got) == [1, 2, 3, 4]
    one, two, three, four = got[1], got[2], got[3], got[4]
    assert (one.descI94cit, one.descI94res, one.newI94port) == ("NORLAND", "SUDLAND ", "ALDER, TX   ")
    assert (one.descrI94mode, one.i94addr, one.descrI94addr) == ("Air", "TX", "TEXAS")
    assert (one.stdArrdate, one.stdDepdate) == (dt.date(2016, 4, 1), dt.date(2016, 4, 10))
    assert (two.descI94cit, two.descrI94mode, two.i94addr, two.stdDepdate) == (None, "Not reported", "99", None)
    assert (three.descI94cit, three.newI94port, three.descrI94mode, three.i94addr) == (
        None, None, "Not reported", "99")
    assert (four.descrI94mode, four.stdArrdate) == ("Sea", dt.date(2016, 4, 10))


def test_date_dimension(wh):
    got = sorted(tuple(r) for r in wh.date_dimension().collect())
    assert got == [
        (dt.date(2016, 4, 1), 1, 13, 4, 2016, 6),
        (dt.date(2016, 4, 10), 10, 14, 4, 2016, 1),
        (dt.date(2016, 4, 30), 30, 17, 4, 2016, 7),
    ]


def test_quality_checks(spark, folder):
    got = sorted(tuple(r) for r in load.quality_report(spark, folder).collect())
    assert got == [("states_without_temperatures", "FL"), ("temperature_cities_without_city", "Dogwood_OH")]
    assert sorted(r.i94port for r in load.unlinked_ports(spark, folder).collect()) == ["OHA", "QQQ"]
    # Cedar's only facility is a heliport without a municipality, filed under "(Cedar Pad)_FL".
    got = sorted(r.city_code for r in checks.cities_without_airports(spark, folder).collect())
    assert got == ["Birch_NC", "Cedar_FL"]


def test_state_summary(spark, folder):
    got = sorted(tuple(r) for r in arrival_reports.arrivals_by_state(spark, folder).collect())
    assert got == [("99", 2016, 4, 2, None, None, None), ("TX", 2016, 4, 2, 71.5, 1000, 1)]


def test_state_names_with_compass_words(spark, wh):
    from starforge.plans.warehouse import with_state_code

    # Made-up state names: title case, lower case and upper case variants.
    names = spark.createDataFrame(
        [("North Carolina",), ("north carolina",), ("NORTH CAROLINA",), ("ohio",), ("N. Carolina",), (None,)],
        "State STRING")
    got = {r.State: r.code for r in with_state_code(names, "State", wh.codes, "code").collect()}
    assert got == {"North Carolina": "NC", "north carolina": "NC", "NORTH CAROLINA": "NC", "ohio": "OH",
                   "N. Carolina": "NC", None: None}
