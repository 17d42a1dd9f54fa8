"""Jobs over a folder of the project's tables.

Each function takes a session and the folder holding readings.parquet and its
sibling tables (deliveries, stations, sites, limits), and returns the job's
result as a DataFrame. Nothing is collected: the caller writes, counts or
shows it. Column selections and filters reach the Parquet scans.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorq.operators import alerts as al
from sensorq.operators import backtest, cards, gapless, neighbours, sensors
from sensorq.operators import impute as imp
from sensorq.operators import normalize as norm
from sensorq.operators import quality as qa
from sensorq.operators import reports, restated
from sensorq.operators import rules as ru
from sensorq.operators import summaries as su
from sensorq.operators import versions
from sensorq.sources.tables import read_table
from sensorq.sources.workspace import scratch_dir

WITH_SITE = ("station_id", "site_id", "file_name", "landed_at")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def staged(spark: SparkSession, root: str, carry=norm.CARRY) -> DataFrame:
    """All readings normalized: one staged row per readings row."""
    return norm.normalize(readings(spark, root), carry=carry)


def _cards_and_sites(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "card_readings"), read_table(spark, root, "sites")


def imputed(spark: SparkSession, root: str) -> DataFrame:
    return imp.impute(staged(spark, root))


# Feed projections and label parsing ---------------------------------------


def project_raw(spark: SparkSession, root: str) -> DataFrame:
    """Series key and the fourteen raw sensor columns of every reading."""
    return norm.project_raw(readings(spark, root))


def select_batch(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Readings of delivery batch n (default 1: each station's first day)."""
    return norm.select_batch(readings(spark, root), n)


def normalize(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings to staged rows with event time, slot start and AM/PM flag."""
    return staged(spark, root)


def project_target(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows in the published target layout (no AM/PM flag)."""
    return norm.project_target(staged(spark, root))


def sort_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows ordered by station, event time (nulls first) and tie-breaks."""
    return norm.sort_by_time(staged(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (Date, Time) label pair with its event time and validity."""
    return norm.parse_event_time(readings(spark, root))


def parse_interval_label(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct interval label with slot start, hour, AM/PM and end check."""
    return norm.parse_interval_label(readings(spark, root))


def irradiance_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The five irradiance text columns as numbers."""
    return norm.irradiance_numeric(staged(spark, root))


def label_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stage the rows whose labels can be placed in time; return the others as written, with the reason."""
    folder = scratch_dir(spark, "labels")
    norm.write_by_label(readings(spark, root), f"{folder}/stage", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


# Routing and alerts ----------------------------------------------------------


def out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose container temperature lies strictly outside 10..35 (or NaN)."""
    return ru.out_of_range(staged(spark, root))


def incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Readings with any of the twelve measures missing."""
    return ru.incomplete(staged(spark, root))


def missing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One missing-data alert per station and day label with incomplete rows."""
    return al.missing_alerts(staged(spark, root))


def extreme_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One extreme-data alert per station and day label with out-of-range rows."""
    return al.extreme_alerts(staged(spark, root))


def site_daily_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day: stations and rows with missing or extreme findings."""
    return al.site_daily_alerts(staged(spark, root, WITH_SITE), read_table(spark, root, "sites"))


def _breaches(spark: SparkSession, root: str) -> DataFrame:
    rows = staged(spark, root, WITH_SITE)
    return ru.limit_breaches(
        rows, read_table(spark, root, "limits"),
        carry=("station_id", "site_id", "file_name", "date_time", "date"),
    )


def limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Every measure cell outside its configured band (site rules first)."""
    return _breaches(spark, root).select(
        "station_id", "site_id", "file_name", "date_time", "measure", "value", "low", "high",
        "rule_id",
    )


def limit_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per station, day label, measure and rule with breaches."""
    return al.limit_alerts(_breaches(spark, root))


# Imputation --------------------------------------------------------------------


def impute(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled readings: the three-tier fill over every station's series."""
    return imputed(spark, root)


def fill_previous_row(spark: SparkSession, root: str) -> DataFrame:
    """First tier only: a null takes the previous row's original value."""
    return imp.fill_previous_row(staged(spark, root))


def hour_end_times(spark: SparkSession, root: str) -> DataFrame:
    """Latest slot label per station, date and hour."""
    return imp.hour_end_times(staged(spark, root))


def hour_end_rows(spark: SparkSession, root: str) -> DataFrame:
    """Last row of each station hour after the first tier."""
    return imp.hour_end_rows(staged(spark, root))


def fill_previous_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hourly lookup: hour-end values with gaps from the previous hour's end."""
    return imp.fill_previous_hour(hour_end_rows(spark, root))


def fill_from_hourly(spark: SparkSession, root: str) -> DataFrame:
    """First tier, then remaining gaps from the hourly lookup (equals impute).

    The first tier and the hour ends share one shuffle of the readings.
    """
    rows = norm.project_target(staged(spark, root))
    first, ends = imp.first_tier_with_hour_ends(rows)
    return imp.fill_from_hourly(first, imp.fill_previous_hour(ends))


def impute_fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per station and measure, how many cells each imputation tier set."""
    return imp.impute_fill_counts(staged(spark, root))


def impute_cell_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every missing cell with its imputation tier and donor reading."""
    return imp.impute_cell_sources(staged(spark, root))


def impute_until_stable(spark: SparkSession, root: str) -> DataFrame:
    """The fill rule repeated on its own output until nothing changes."""
    return imp.impute_until_stable(staged(spark, root))


# Quality views -----------------------------------------------------------------


def extreme_runs(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of consecutive out-of-range readings per station."""
    return qa.extreme_runs(staged(spark, root))


def outage_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of consecutive missing values per station and measure."""
    return qa.outage_runs(staged(spark, root))


def measure_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, NaNs and the longest null stretch per station and measure."""
    return qa.measure_null_profile(staged(spark, root))


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each station's most recent reading."""
    return qa.latest_reading(staged(spark, root))


def stale_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations lagging the fleet's latest reading by more than a day."""
    return qa.stale_stations(staged(spark, root), read_table(spark, root, "stations"))


def daily_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: slots arrived, absent, rows, incomplete and extreme."""
    return qa.daily_completeness(staged(spark, root))


def absent_slots(spark: SparkSession, root: str) -> DataFrame:
    """15-minute slots within each station's span that no row covers."""
    return qa.absent_slots(staged(spark, root))


def duplicate_slots(spark: SparkSession, root: str) -> DataFrame:
    """Station slots delivered more than once and whether copies disagree."""
    return qa.duplicate_slots(staged(spark, root))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Resent and repeated rows collapsed to their first delivery."""
    return qa.dedupe_readings(readings(spark, root))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that landed after later slots of their station had landed."""
    return qa.late_readings(staged(spark, root))


def delivery_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Landing manifest against received rows, file by file."""
    return qa.delivery_reconcile(read_table(spark, root, "deliveries"), readings(spark, root))


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stations sending readings that the registry lacks."""
    return qa.orphan_readings(readings(spark, root), read_table(spark, root, "stations"))


def utc_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event times shifted from site-local wall clock to UTC."""
    return qa.utc_event_time(staged(spark, root, WITH_SITE), read_table(spark, root, "sites"))


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings with station registry and site attributes."""
    return qa.enrich_readings(
        staged(spark, root, WITH_SITE),
        read_table(spark, root, "stations"),
        read_table(spark, root, "sites"),
    )


# Summaries -------------------------------------------------------------------


def station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature and weather statistics per station after gap filling."""
    return su.station_daily_summary(imputed(spark, root))


def hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of gap-filled readings per station."""
    return su.hourly_means(imputed(spark, root))


def measure_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate container-temperature percentiles per station."""
    return su.measure_quantiles_approx(staged(spark, root))


def active_stations_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting stations per day."""
    return su.active_stations_approx(staged(spark, root))


def imputed_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, missing cells and how imputation filled them."""
    return imp.imputed_share_daily(staged(spark, root))


def stuck_sensor_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of an unchanging measure value covering at least an hour of slots."""
    return qa.stuck_sensor_runs(staged(spark, root))


def gapless_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and quarter hour: corrections applied, holes filled from cards, the rest imputed."""
    return gapless.gapless_series(staged(spark, root), *_cards_and_sites(spark, root))


def restated_fills(spark: SparkSession, root: str) -> DataFrame:
    """Fills whose first published value later deliveries changed, with both values."""
    return restated.restated_fills(staged(spark, root))


def imputation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of imputation on known values that were hidden, alone and by the hour."""
    return backtest.imputation_backtest(staged(spark, root))


# Sensors and yield -------------------------------------------------------------


def cooling_excess(spark: SparkSession, root: str) -> DataFrame:
    """Container temperature per day against what the weather lets expect."""
    return sensors.cooling_excess(staged(spark, root))


def pyranometer_drift(spark: SparkSession, root: str) -> DataFrame:
    """Irradiance sensors against the others of their station, with the trend per year."""
    return sensors.pyranometer_drift(staged(spark, root))


def night_irradiance_check(spark: SparkSession, root: str) -> DataFrame:
    """Irradiance below 0 around noon or clearly above it around midnight."""
    return sensors.night_irradiance_check(staged(spark, root, WITH_SITE), *_cards_and_sites(spark, root))


def card_clock_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a memory card's clock was twelve hours wrong."""
    return cards.card_clock_shifts(staged(spark, root), *_cards_and_sites(spark, root))


def neighbour_fill(spark: SparkSession, root: str) -> DataFrame:
    """Weather during long outages, estimated from other stations."""
    station_sites = su.station_sites(readings(spark, root))
    return neighbours.neighbour_fill(staged(spark, root), *_cards_and_sites(spark, root), station_sites)


def site_daily_yield(spark: SparkSession, root: str) -> DataFrame:
    """Expected energy per site and day from hourly irradiance and capacity."""
    return su.site_daily_yield(hourly_means(spark, root), readings(spark, root), read_table(spark, root, "sites"))


# Versions, registry and site reports ---------------------------------------------


def reading_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each station slot with the time it was valid."""
    return versions.reading_versions(staged(spark, root))


def registry_repair(spark: SparkSession, root: str) -> DataFrame:
    """The station registry with clean codes, missing sites and missing stations."""
    return versions.registry_repair(read_table(spark, root, "stations"), readings(spark, root))


def shared_outages(spark: SparkSession, root: str) -> DataFrame:
    """Times when all stations of a site were silent together."""
    station_sites = su.station_sites(readings(spark, root))
    return reports.shared_outages(staged(spark, root), station_sites, read_table(spark, root, "sites"))


def site_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report per site: origin of the data, sun, expected yield and alerts."""
    tables = [job(spark, root) for job in (gapless_series, site_daily_yield, site_daily_alerts)]
    return reports.site_month_report(*tables, su.station_sites(readings(spark, root)), read_table(spark, root, "sites"))


def day_types(spark: SparkSession, root: str) -> DataFrame:
    """Station days sorted into four kinds of weather, from sunny to overcast."""
    return reports.day_types(hourly_means(spark, root))
