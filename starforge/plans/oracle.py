"""DuckDB statements of what the reports return, keyed by report name.

Each statement reads the raw tables registered as views under their own names
(``arrival_records``, ``city_temperature``, ``city_demographics``,
``airport_codes``, ``label_lines``) and defines its report independently of the
Spark plan, so the tests can compare the two. Reports whose result is only
bounded (sketches, samples, models) have no entry; storage and streaming jobs are
stated by what their stored tables hold once written or drained.
"""

from starforge.plans import arrival_reports as ar
from starforge.plans import checks as ck
from starforge.plans import load as ld
from starforge.plans import climate as cl
from starforge.plans import places as pl
from starforge.plans import profiles as pr
from starforge.plans import stays as st
from starforge.plans import warehouse as wh
from starforge.sources import labels as lb
from starforge.streaming import arrivals as sa

ORACLE_SQL: dict[str, str] = {
    "build_arrivals": wh.BUILD_ARRIVALS_SQL,
    "build_temperatures": wh.BUILD_TEMPERATURES_SQL,
    "build_cities": wh.BUILD_CITIES_SQL,
    "build_population": wh.BUILD_POPULATION_SQL,
    "build_airports": wh.BUILD_AIRPORTS_SQL,
    "build_date_dimension": wh.BUILD_DATE_DIMENSION_SQL,
    "read_partitioned_facts": wh.BUILD_TEMPERATURES_SQL,
    "arrivals_by_state_month": ar.ARRIVALS_BY_STATE_MONTH_SQL,
    "arrivals_by_state": ar.ARRIVALS_BY_STATE_SQL,
    "daily_arrivals_by_state": ar.DAILY_ARRIVALS_BY_STATE_SQL,
    "arrivals_by_country": ar.ARRIVALS_BY_COUNTRY_SQL,
    "arrivals_by_port_month": ar.ARRIVALS_BY_PORT_MONTH_SQL,
    "top_ports_by_month": ar.TOP_PORTS_BY_MONTH_SQL,
    "arrivals_by_mode_visa": ar.ARRIVALS_BY_MODE_VISA_SQL,
    "visatype_share_by_state": ar.VISATYPE_SHARE_BY_STATE_SQL,
    "arrivals_cube": ar.ARRIVALS_CUBE_SQL,
    "visa_mix_by_state": ar.VISA_MIX_BY_STATE_SQL,
    "arrivals_by_weekday": ar.ARRIVALS_BY_WEEKDAY_SQL,
    "arrivals_by_week": ar.ARRIVALS_BY_WEEK_SQL,
    "arrivals_by_age_gender": ar.ARRIVALS_BY_AGE_GENDER_SQL,
    "arrivals_by_airline_month": ar.ARRIVALS_BY_AIRLINE_MONTH_SQL,
    "missing_departures_by_state": ar.MISSING_DEPARTURES_BY_STATE_SQL,
    "month_over_month_arrivals": ar.MONTH_OVER_MONTH_ARRIVALS_SQL,
    "rolling_7day_arrivals": ar.ROLLING_7DAY_ARRIVALS_SQL,
    "arrivals_per_capita_by_state": ar.ARRIVALS_PER_CAPITA_BY_STATE_SQL,
    "port_state_mismatch": ar.PORT_STATE_MISMATCH_SQL,
    "file_lag_by_port": ar.FILE_LAG_BY_PORT_SQL,
    "top_countries_by_state": ar.TOP_COUNTRIES_BY_STATE_SQL,
    "stay_length_by_state": st.STAY_LENGTH_BY_STATE_SQL,
    "stay_length_by_country": st.STAY_LENGTH_BY_COUNTRY_SQL,
    "stay_length_histogram": st.STAY_LENGTH_HISTOGRAM_SQL,
    "stays_past_admit_until": st.STAYS_PAST_ADMIT_UNTIL_SQL,
    "monthly_temperature_by_state": cl.MONTHLY_TEMPERATURE_BY_STATE_SQL,
    "monthly_temperature_by_city": cl.MONTHLY_TEMPERATURE_BY_CITY_SQL,
    "state_day_arrivals_temperature": cl.STATE_DAY_ARRIVALS_TEMPERATURE_SQL,
    "temperature_arrivals_correlation": cl.TEMPERATURE_ARRIVALS_CORRELATION_SQL,
    "temperature_day_gaps": cl.TEMPERATURE_DAY_GAPS_SQL,
    "temperature_daily_anomaly": cl.TEMPERATURE_DAILY_ANOMALY_SQL,
    "temperature_trend_by_city": cl.TEMPERATURE_TREND_BY_CITY_SQL,
    "city_race_share": pl.CITY_RACE_SHARE_SQL,
    "state_population_by_race": pl.STATE_POPULATION_BY_RACE_SQL,
    "airports_by_state_type": pl.AIRPORTS_BY_STATE_TYPE_SQL,
    "airport_elevation_by_state": pl.AIRPORT_ELEVATION_BY_STATE_SQL,
    "city_summary_by_state": pl.CITY_SUMMARY_BY_STATE_SQL,
    "port_to_temperature_links": pl.PORT_TO_TEMPERATURE_LINKS_SQL,
    "fill_city_temperatures": cl.FILL_CITY_TEMPERATURES_SQL,
    "recover_dropped_temperatures": wh.RECOVERED_TEMPERATURES_SQL,
    "city_locations_from_airports": pl.CITY_LOCATIONS_FROM_AIRPORTS_SQL,
    "cities_without_airports": ck.CITIES_WITHOUT_AIRPORTS_SQL,
    "airports_without_city": ck.AIRPORTS_WITHOUT_CITY_SQL,
    "arrival_states_without_cities": ck.ARRIVAL_STATES_WITHOUT_CITIES_SQL,
    "unlinked_ports": ck.UNLINKED_PORTS_SQL,
    "quality_report": ck.QUALITY_REPORT_SQL,
    "temperature_coverage_by_state": ck.TEMPERATURE_COVERAGE_BY_STATE_SQL,
    "match_flag_consistency": ck.MATCH_FLAG_CONSISTENCY_SQL,
    "code_list_label_conflicts": ck.CODE_LIST_LABEL_CONFLICTS_SQL,
    "unmatched_state_names": ck.UNMATCHED_STATE_NAMES_SQL,
    "duplicate_record_report": ck.DUPLICATE_RECORD_REPORT_SQL,
    "late_record_report": ck.LATE_RECORD_REPORT_SQL,
    "city_grain_conflicts": ck.CITY_GRAIN_CONFLICTS_SQL,
    "population_sum_check": ck.POPULATION_SUM_CHECK_SQL,
    "incomplete_rows": ck.INCOMPLETE_ROWS_SQL,
    "invalid_airport_coordinates": ck.INVALID_AIRPORT_COORDINATES_SQL,
    "unknown_code_profile": ck.UNKNOWN_CODE_PROFILE_SQL,
    "arrivals_quarantine": ck.ARRIVALS_QUARANTINE_SQL,
    "date_dimension_gaps": ck.DATE_DIMENSION_GAPS_SQL,
    "describe_columns": pr.DESCRIBE_COLUMNS_SQL,
    "preview_arrivals": pr.PREVIEW_ARRIVALS_SQL,
    "append_new_dates": ld.APPEND_NEW_DATES_SQL,
    "reload_arrival_partitions": ld.RELOAD_ARRIVAL_PARTITIONS_SQL,
    "run_warehouse": ld.RUN_WAREHOUSE_SQL,
    "restart_warehouse_load": ld.STORED_TABLE_ROWS_SQL,
    "stream_arrivals_ingest": sa.INGESTED_ARRIVALS_SQL,
    "stream_arrivals_by_state_month": ar.ARRIVALS_BY_STATE_MONTH_SQL,
    "stream_date_dimension": wh.BUILD_DATE_DIMENSION_SQL,
    "stream_arrivals_quarantine": ck.ARRIVALS_QUARANTINE_SQL,
    "stream_daily_port_counts": sa.DAILY_PORT_COUNTS_SQL,
    "stream_late_records_by_month": ck.LATE_RECORD_REPORT_SQL,
}
