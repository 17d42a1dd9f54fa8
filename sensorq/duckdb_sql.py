"""The jobs' results stated in DuckDB SQL, as a second route for checking them.

Each constant is a complete query over views named like the tables
(readings, deliveries, stations, sites, limits) and computes what the job of
the same name in sensorq.jobs returns. They use joins and window functions in
a different engine, so a match checks the Spark plans by another route. Run
them with TimeZone set to UTC.
"""

from sensorq.schema import MEASURES, TEXT_MEASURES

M = ", ".join(MEASURES)
# Series order with the tie-breaks of sensorq.schema.SERIES_ORDER (nulls first).
ORDER = "date_time, landed_at, file_name, date NULLS FIRST, time NULLS FIRST, " + ", ".join(
    f"{m} NULLS FIRST" for m in MEASURES
)
ORDER_DESC = "date_time DESC, landed_at DESC, file_name DESC, date DESC NULLS LAST, time DESC NULLS LAST, " + ", ".join(
    f"{m} DESC NULLS LAST" for m in MEASURES
)


def _cols(fmt, sep=", ", measures=MEASURES):
    return sep.join(fmt.format(m=m, i=i) for i, m in enumerate(measures))


# Staged rows: trimmed labels, strict event time, slot start, AM/PM flag.
STAGED_CTE = f"""
staged AS (
  SELECT station_id, site_id, file_name, landed_at,
    CASE WHEN regexp_full_match(trim(Date, ' ') || ' ' || left(trim(Time, ' '), 5),
                                '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(trim(Date, ' ') || ' ' || left(trim(Time, ' '), 5), '%d.%m.%Y %H:%M')
    END AS date_time,
    trim(Date, ' ') AS date, trim(Time, ' ') AS time, left(trim(Time, ' '), 5) AS hhmm,
    CASE WHEN TRY_CAST(left(trim(Time, ' '), 2) AS INTEGER) < 12 THEN 'AM' ELSE 'PM' END AS am_flag,
    Date AS raw_date, Time AS raw_time,
    {M}
  FROM readings
)"""

STAGED_COLS = f"station_id, file_name, landed_at, date_time, date, time, hhmm, am_flag, {M}"
TARGET_COLS = f"station_id, file_name, landed_at, date_time, date, time, hhmm, {M}"

INCOMPLETE_PRED = "(" + _cols("{m} IS NULL", " OR ") + ")"
EXTREME_PRED = "(Tcontainer_2 < 10 OR Tcontainer_2 > 35 OR isnan(Tcontainer_2))"


def _irr(expr):
    b = f"regexp_replace(trim({expr}, ' '), '<$', '')"
    return (
        f"CASE WHEN regexp_full_match({b}, '-?[0-9]+(\\.[0-9]+)?') "
        f"OR regexp_full_match({b}, '-?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?') "
        f"THEN CAST(replace({b}, ',', '') AS DOUBLE) END"
    )


def _value(m):
    return _irr(m) if m in TEXT_MEASURES else m


PROJECT_RAW_SQL = f"SELECT station_id, Date, Time, {M} FROM readings"

SELECT_BATCH_SQL = "SELECT * FROM readings WHERE Iterator = 1"

NORMALIZE_SQL = f"WITH {STAGED_CTE} SELECT {STAGED_COLS} FROM staged"

PROJECT_TARGET_SQL = f"WITH {STAGED_CTE} SELECT {TARGET_COLS} FROM staged"

SORT_BY_TIME_SQL = (
    f"WITH {STAGED_CTE} SELECT {STAGED_COLS} FROM staged "
    "ORDER BY station_id, date_time NULLS FIRST, landed_at, file_name"
)

OUT_OF_RANGE_SQL = f"WITH {STAGED_CTE} SELECT {STAGED_COLS} FROM staged WHERE {EXTREME_PRED}"

INCOMPLETE_SQL = f"WITH {STAGED_CTE} SELECT {STAGED_COLS} FROM staged WHERE {INCOMPLETE_PRED}"

PARSE_EVENT_TIME_SQL = f"""
WITH pairs AS (SELECT DISTINCT Date, Time FROM readings),
x AS (SELECT Date AS raw_date, Time AS raw_time, trim(Date, ' ') AS d, left(trim(Time, ' '), 5) AS h FROM pairs),
y AS (SELECT *, CASE WHEN regexp_full_match(d || ' ' || h, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(d || ' ' || h, '%d.%m.%Y %H:%M') END AS ts FROM x)
SELECT raw_date, raw_time, d AS date, h AS hhmm, ts AS date_time, ts IS NOT NULL AS valid
FROM y
"""

PARSE_INTERVAL_LABEL_SQL = """
WITH labels AS (SELECT DISTINCT Time FROM readings),
x AS (SELECT Time AS raw_time, trim(Time, ' ') AS t FROM labels)
SELECT raw_time, t AS time, left(t, 5) AS hhmm,
  TRY_CAST(left(t, 2) AS INTEGER) AS start_hour,
  CASE WHEN TRY_CAST(left(t, 2) AS INTEGER) < 12 THEN 'AM' ELSE 'PM' END AS am_flag,
  CASE WHEN regexp_full_match(left(t, 5), '([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN CAST(left(t, 2) AS INTEGER) END AS hour_of_day,
  CASE WHEN t IS NULL THEN NULL
       WHEN regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN ((CAST(substr(t, 1, 2) AS INTEGER) * 60 + CAST(substr(t, 4, 2) AS INTEGER) + 15) % 1440)
            = (CAST(substr(t, 7, 2) AS INTEGER) * 60 + CAST(substr(t, 10, 2) AS INTEGER))
       ELSE false END AS end_ok
FROM x
"""

IRRADIANCE_NUMERIC_SQL = (
    f"WITH {STAGED_CTE} SELECT station_id, file_name, landed_at, date_time, "
    + ", ".join(f"{_irr(m)} AS {m}" for m in TEXT_MEASURES)
    + " FROM staged"
)

LABEL_QUARANTINE_SQL = f"""
WITH {STAGED_CTE}
SELECT {STAGED_COLS},
  CASE WHEN raw_date IS NULL THEN 'date_null'
       WHEN raw_time IS NULL THEN 'time_null'
       WHEN NOT regexp_full_match(date, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}')
            OR try_strptime(date, '%d.%m.%Y') IS NULL THEN 'date_bad'
       ELSE 'time_bad' END AS reason
FROM staged WHERE date_time IS NULL
"""


def _alert_sql(kind, pred, subject, body):
    return f"""
WITH {STAGED_CTE}
SELECT station_id, date, '{kind}' AS kind, count(*) AS n_rows,
  min(date_time) AS first_time, max(date_time) AS last_time,
  '{subject}' AS subject, '{body}' AS body
FROM staged WHERE {pred} GROUP BY station_id, date
"""


MISSING_ALERTS_SQL = _alert_sql(
    "missing", INCOMPLETE_PRED, "Alert - Missing Data",
    "There are missing values streaming from source. Please check missingdata stage path",
)
EXTREME_ALERTS_SQL = _alert_sql(
    "extreme", EXTREME_PRED, "Alert - Extreme Data",
    "Sensors incoming data exceeded or dropped from configured threshold. "
    "Please check extremedata stage path",
)

SITE_DAILY_ALERTS_SQL = f"""
WITH {STAGED_CTE},
d AS (
  SELECT site_id, CAST(date_time AS DATE) AS day,
    count(DISTINCT CASE WHEN {INCOMPLETE_PRED} OR {EXTREME_PRED} THEN station_id END) AS stations,
    count(*) FILTER (WHERE {INCOMPLETE_PRED}) AS missing_rows,
    count(*) FILTER (WHERE {EXTREME_PRED}) AS extreme_rows,
    count(*) AS total_rows
  FROM staged WHERE date_time IS NOT NULL GROUP BY 1, 2)
SELECT d.site_id, s.site_code, d.day, d.stations, d.missing_rows, d.extreme_rows, d.total_rows
FROM d LEFT JOIN sites s ON s.site_id = d.site_id
WHERE d.missing_rows > 0 OR d.extreme_rows > 0
"""

_NAME_MAP = "CASE lower(trim(measure, ' ')) " + " ".join(
    f"WHEN '{m.lower()}' THEN '{m}'" for m in MEASURES
) + " END"

BREACH_CTE = f"""
rules AS (
  SELECT site_id, measure, arg_min(rule_id, rule_id) AS rule_id,
         arg_min(low, rule_id) AS low, arg_min(high, rule_id) AS high
  FROM (SELECT rule_id, site_id, {_NAME_MAP} AS measure,
               CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
               CASE WHEN isnan(high) THEN NULL ELSE high END AS high FROM limits)
  WHERE measure IS NOT NULL GROUP BY site_id, measure),
cells AS (
  {" UNION ALL ".join(f"SELECT station_id, site_id, file_name, date_time, date, '{m}' AS measure, {_value(m)} AS value FROM staged" for m in MEASURES)}),
applied AS (
  SELECT c.*, coalesce(s.rule_id, d.rule_id) AS rule_id,
    CASE WHEN s.rule_id IS NOT NULL THEN s.low ELSE d.low END AS low,
    CASE WHEN s.rule_id IS NOT NULL THEN s.high ELSE d.high END AS high
  FROM cells c
  LEFT JOIN rules s ON s.site_id = c.site_id AND s.measure = c.measure
  LEFT JOIN rules d ON d.site_id IS NULL AND d.measure = c.measure
  WHERE c.value IS NOT NULL),
breaches AS (
  SELECT * FROM applied
  WHERE rule_id IS NOT NULL AND (isnan(value) OR value < low OR value > high))"""

LIMIT_BREACHES_SQL = f"""
WITH {STAGED_CTE}, {BREACH_CTE}
SELECT station_id, site_id, file_name, date_time, measure, value, low, high, rule_id FROM breaches
"""

LIMIT_ALERTS_SQL = f"""
WITH {STAGED_CTE}, {BREACH_CTE}
SELECT station_id, date, measure, rule_id, count(*) AS n_rows,
  min(date_time) AS first_time, max(date_time) AS last_time,
  min(CASE WHEN NOT isnan(value) THEN value END) AS min_value,
  max(CASE WHEN NOT isnan(value) THEN value END) AS max_value
FROM breaches GROUP BY station_id, date, measure, rule_id
"""

# Series positions and the first imputation tier, by plain station windows.
SERIES_CTE = f"""
placed AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {ORDER}) AS rn,
         date_trunc('hour', date_time) AS hr
  FROM staged WHERE date_time IS NOT NULL),
p AS (
  SELECT *, {_cols("coalesce({m}, lag({m}) OVER (PARTITION BY station_id ORDER BY rn)) AS p_{m}")},
            lag(date_time) OVER (PARTITION BY station_id ORDER BY rn) AS prev_time
  FROM placed),
hours AS (
  SELECT station_id, hr, min(rn) AS first_rn, max(rn) AS end_rn FROM placed GROUP BY 1, 2)"""

FILL_PREVIOUS_ROW_SQL = f"""
WITH {STAGED_CTE}, {SERIES_CTE}
SELECT station_id, file_name, landed_at, date_time, date, time, hhmm, am_flag,
  {_cols("p_{m} AS {m}")}
FROM p
UNION ALL SELECT {STAGED_COLS} FROM staged WHERE date_time IS NULL
"""

IMPUTE_SQL = f"""
WITH {STAGED_CTE}, {SERIES_CTE}
SELECT p.station_id, p.file_name, p.landed_at, p.date_time, p.date, p.time, p.hhmm,
  {_cols("coalesce(p.p_{m}, e.p_{m}, pe.p_{m}) AS {m}")}
FROM p
JOIN hours h ON h.station_id = p.station_id AND h.hr = p.hr
LEFT JOIN p e ON e.station_id = p.station_id AND e.rn = h.end_rn
LEFT JOIN p pe ON pe.station_id = p.station_id AND pe.rn = h.first_rn - 1
UNION ALL SELECT {TARGET_COLS} FROM staged WHERE date_time IS NULL
"""

FILL_FROM_HOURLY_SQL = IMPUTE_SQL

HOUR_END_TIMES_SQL = f"""
WITH {STAGED_CTE}
SELECT station_id, date, CAST(hour(date_time) AS INTEGER) AS hour, max(hhmm) AS last_hhmm,
  count(*) AS n_rows
FROM staged WHERE date_time IS NOT NULL GROUP BY 1, 2, 3
"""

_HOUR_ROWS = f"""
hour_rows AS (
  SELECT p.station_id, p.date, CAST(hour(p.date_time) AS INTEGER) AS hour, p.date_time,
    {_cols("p.p_{m} AS {m}")}
  FROM p JOIN hours h ON h.station_id = p.station_id AND h.end_rn = p.rn)"""

HOUR_END_ROWS_SQL = f"""
WITH {STAGED_CTE}, {SERIES_CTE}, {_HOUR_ROWS}
SELECT * FROM hour_rows
"""

FILL_PREVIOUS_HOUR_SQL = f"""
WITH {STAGED_CTE}, {SERIES_CTE}, {_HOUR_ROWS}
SELECT station_id, date, hour, date_time,
  {_cols("coalesce({m}, lag({m}) OVER (PARTITION BY station_id ORDER BY date_time)) AS {m}")}
FROM hour_rows
"""

_CELLS = f"""
tiers AS (
  SELECT p.station_id, p.file_name, p.landed_at, p.date_time,
    {_cols('''CASE WHEN p.{m} IS NOT NULL THEN 'observed'
         WHEN p.p_{m} IS NOT NULL THEN 'previous_row'
         WHEN e.p_{m} IS NOT NULL THEN 'hour_end'
         WHEN pe.p_{m} IS NOT NULL THEN 'previous_hour_end'
         ELSE 'unfilled' END AS t{i},
    CASE WHEN p.{m} IS NOT NULL THEN NULL
         WHEN p.p_{m} IS NOT NULL THEN p.prev_time
         WHEN e.{m} IS NOT NULL THEN e.date_time
         WHEN e.p_{m} IS NOT NULL THEN e.prev_time
         WHEN pe.{m} IS NOT NULL THEN pe.date_time
         WHEN pe.p_{m} IS NOT NULL THEN pe.prev_time END AS d{i}''', ''',
    ''')}
  FROM p
  JOIN hours h ON h.station_id = p.station_id AND h.hr = p.hr
  LEFT JOIN p e ON e.station_id = p.station_id AND e.rn = h.end_rn
  LEFT JOIN p pe ON pe.station_id = p.station_id AND pe.rn = h.first_rn - 1
  UNION ALL
  SELECT station_id, file_name, landed_at, date_time,
    {_cols("CASE WHEN {m} IS NULL THEN 'unfilled' ELSE 'observed' END AS t{i}, CAST(NULL AS TIMESTAMP) AS d{i}")}
  FROM staged WHERE date_time IS NULL),
cells AS (
  {" UNION ALL ".join(f"SELECT station_id, file_name, landed_at, date_time, '{m}' AS measure, t{i} AS tier, d{i} AS donor_time FROM tiers" for i, m in enumerate(MEASURES))})"""

IMPUTE_CELL_SOURCES_SQL = f"""
WITH {STAGED_CTE}, {SERIES_CTE}, {_CELLS}
SELECT * FROM cells WHERE tier <> 'observed'
"""

IMPUTE_FILL_COUNTS_SQL = f"""
WITH {STAGED_CTE}, {SERIES_CTE}, {_CELLS}
SELECT station_id, measure, count(*) AS n_cells,
  count(*) FILTER (WHERE tier = 'observed') AS observed,
  count(*) FILTER (WHERE tier = 'previous_row') AS previous_row,
  count(*) FILTER (WHERE tier = 'hour_end') AS hour_end,
  count(*) FILTER (WHERE tier = 'previous_hour_end') AS previous_hour_end,
  count(*) FILTER (WHERE tier = 'unfilled') AS unfilled
FROM cells GROUP BY station_id, measure
"""

_RUN_BASE = f"""
placed AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {ORDER}) AS rn
  FROM staged WHERE date_time IS NOT NULL)"""

EXTREME_RUNS_SQL = f"""
WITH {STAGED_CTE}, {_RUN_BASE},
marked AS (
  SELECT *, rn - row_number() OVER (PARTITION BY station_id ORDER BY rn) AS grp
  FROM placed WHERE {EXTREME_PRED})
SELECT station_id, min(date_time) AS first_time, max(date_time) AS last_time, count(*) AS n_rows,
  min(CASE WHEN NOT isnan(Tcontainer_2) THEN Tcontainer_2 END) AS min_value,
  max(CASE WHEN NOT isnan(Tcontainer_2) THEN Tcontainer_2 END) AS max_value
FROM marked GROUP BY station_id, grp
"""

_OUTAGES = f"""
cells AS (
  {" UNION ALL ".join(f"SELECT station_id, rn, date_time, '{m}' AS measure FROM placed WHERE {m} IS NULL" for m in MEASURES)}),
runs AS (
  SELECT station_id, measure, min(date_time) AS first_time, max(date_time) AS last_time, count(*) AS n_rows
  FROM (SELECT *, rn - row_number() OVER (PARTITION BY station_id, measure ORDER BY rn) AS grp FROM cells)
  GROUP BY station_id, measure, grp)"""

OUTAGE_RUNS_SQL = f"""
WITH {STAGED_CTE}, {_RUN_BASE}, {_OUTAGES}
SELECT * FROM runs
"""

MEASURE_NULL_PROFILE_SQL = f"""
WITH {STAGED_CTE}, {_RUN_BASE}, {_OUTAGES},
prof AS (
  {" UNION ALL ".join(f"SELECT station_id, '{m}' AS measure, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL) AS n_null, " + (f"count(*) FILTER (WHERE isnan({m}))" if m not in TEXT_MEASURES else "0") + " AS n_nan FROM staged GROUP BY station_id" for m in MEASURES)})
SELECT p.station_id, p.measure, p.n_rows, p.n_null, CAST(p.n_nan AS BIGINT) AS n_nan,
  coalesce((SELECT max(n_rows) FROM runs r WHERE r.station_id = p.station_id AND r.measure = p.measure), 0) AS longest_run
FROM prof p
"""

LATEST_READING_SQL = f"""
WITH {STAGED_CTE}
SELECT {STAGED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {ORDER_DESC}) AS r
  FROM staged WHERE date_time IS NOT NULL) WHERE r = 1
"""

STALE_STATIONS_SQL = f"""
WITH {STAGED_CTE},
last AS (SELECT station_id, max(date_time) AS last_time FROM staged GROUP BY station_id),
fleet AS (SELECT max(date_time) AS fleet_last FROM staged)
SELECT l.station_id, s.station_code, l.last_time,
  (epoch_us(f.fleet_last) - epoch_us(l.last_time)) / 3600000000.0 AS hours_behind
FROM last l CROSS JOIN fleet f LEFT JOIN stations s ON s.station_id = l.station_id
WHERE l.last_time IS NULL OR l.last_time < f.fleet_last - INTERVAL 24 HOUR
"""

DAILY_COMPLETENESS_SQL = f"""
WITH {STAGED_CTE}
SELECT station_id, CAST(date_time AS DATE) AS day, count(DISTINCT date_time) AS slots,
  96 - count(DISTINCT date_time) AS absent, count(*) AS rows,
  count(*) FILTER (WHERE {INCOMPLETE_PRED}) AS incomplete_rows,
  count(*) FILTER (WHERE {EXTREME_PRED}) AS extreme_rows
FROM staged WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

ABSENT_SLOTS_SQL = f"""
WITH {STAGED_CTE},
span AS (SELECT station_id, min(date_time) AS lo, max(date_time) AS hi FROM staged
         WHERE date_time IS NOT NULL GROUP BY station_id),
expected AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS slot_time FROM span)
SELECT e.station_id, e.slot_time FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.station_id = e.station_id AND s.date_time = e.slot_time)
"""

DUPLICATE_SLOTS_SQL = f"""
WITH {STAGED_CTE}
SELECT station_id, date_time, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
  count(DISTINCT ({M})) AS n_versions, count(DISTINCT ({M})) > 1 AS conflict
FROM staged WHERE date_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

DEDUPE_READINGS_SQL = f"""
SELECT station_id, site_id, Iterator, file_name, landed_at, Date, Time, {M} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, Date, Time, {M} ORDER BY landed_at, file_name) AS r
  FROM readings) WHERE r = 1
"""

LATE_READINGS_SQL = f"""
WITH {STAGED_CTE},
p AS (SELECT station_id, date_time, file_name, landed_at FROM staged WHERE date_time IS NOT NULL),
slots AS (SELECT station_id, date_time, min(landed_at) AS fl FROM p GROUP BY 1, 2),
newer AS (SELECT station_id, date_time,
  min(fl) OVER (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS newer_landed
  FROM slots)
SELECT p.station_id, p.date_time, p.file_name, p.landed_at, n.newer_landed,
  (epoch_us(p.landed_at) - epoch_us(n.newer_landed)) / 3600000000.0 AS delay_hours
FROM p JOIN newer n USING (station_id, date_time) WHERE n.newer_landed < p.landed_at
"""

DELIVERY_RECONCILE_SQL = """
WITH r AS (SELECT file_name, count(*) AS n, min(station_id) AS sid FROM readings GROUP BY file_name)
SELECT coalesce(d.file_name, r.file_name) AS file_name, coalesce(d.station_id, r.sid) AS station_id,
  d.declared_rows, coalesce(r.n, 0) AS received_rows,
  CASE WHEN coalesce(r.n, 0) = 0 THEN 'never_arrived'
       WHEN d.file_name IS NULL THEN 'unannounced'
       WHEN d.declared_rows IS NULL THEN 'undeclared'
       WHEN d.declared_rows <> r.n THEN 'count_mismatch'
       ELSE 'ok' END AS status
FROM deliveries d FULL OUTER JOIN r ON r.file_name = d.file_name
"""

ORPHAN_READINGS_SQL = """
SELECT station_id, count(*) AS n_rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  min(site_id) AS site_id
FROM readings WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id
"""

UTC_EVENT_TIME_SQL = f"""
WITH {STAGED_CTE}
SELECT r.station_id, r.site_id, r.file_name, r.landed_at, r.date_time, s.utc_offset,
  r.date_time - (CASE WHEN substr(s.utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END
                 * (CAST(substr(s.utc_offset, 2, 2) AS INTEGER) * 60 + CAST(substr(s.utc_offset, 5, 2) AS INTEGER)))
               * INTERVAL 1 MINUTE AS date_time_utc
FROM staged r LEFT JOIN sites s ON s.site_id = r.site_id
"""

ENRICH_READINGS_SQL = f"""
WITH {STAGED_CTE}
SELECT r.station_id, r.file_name, r.landed_at, r.date_time, r.date, r.time, r.hhmm, r.am_flag,
  {_cols("r.{m}")}, st.station_code, st.model, st.site_id AS registry_site_id, r.site_id,
  si.site_code, si.utc_offset
FROM staged r LEFT JOIN stations st ON st.station_id = r.station_id
LEFT JOIN sites si ON si.site_id = r.site_id
"""


def _nn(m):
    return f"CASE WHEN NOT isnan({m}) THEN {m} END"


STATION_DAILY_SUMMARY_SQL = f"""
WITH {STAGED_CTE}, imputed AS ({IMPUTE_SQL.replace("WITH " + STAGED_CTE + ", ", "SELECT * FROM (WITH " + STAGED_CTE + ", ", 1)}))
SELECT station_id, CAST(date_time AS DATE) AS day,
  min({_nn("Tambient")}) AS tambient_min, max({_nn("Tambient")}) AS tambient_max, avg({_nn("Tambient")}) AS tambient_mean,
  min({_nn("Tcontainer_1")}) AS tcontainer_1_min, max({_nn("Tcontainer_1")}) AS tcontainer_1_max, avg({_nn("Tcontainer_1")}) AS tcontainer_1_mean,
  min({_nn("Tcontainer_2")}) AS tcontainer_2_min, max({_nn("Tcontainer_2")}) AS tcontainer_2_max, avg({_nn("Tcontainer_2")}) AS tcontainer_2_mean,
  avg({_nn("Humidity")}) AS humidity_mean, max({_nn("WS")}) AS ws_max, count(*) AS n_rows
FROM imputed WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_MEANS_SQL = f"""
WITH {STAGED_CTE}, imputed AS ({IMPUTE_SQL.replace("WITH " + STAGED_CTE + ", ", "SELECT * FROM (WITH " + STAGED_CTE + ", ", 1)}))
SELECT station_id, date_trunc('hour', date_time) AS hour_start,
  avg({_nn("Tambient")}) AS tambient, avg({_nn("Tcontainer_1")}) AS tcontainer_1,
  avg({_nn("Tcontainer_2")}) AS tcontainer_2, avg({_nn("Humidity")}) AS humidity, avg({_nn("WS")}) AS ws,
  {", ".join(f"avg({_irr(m)}) AS {n}" for m, n in zip(TEXT_MEASURES, ["gt_row1", "gt_row2", "gt_row3", "gt_row4", "gh"]))},
  count(*) AS n_rows
FROM imputed WHERE date_time IS NOT NULL GROUP BY 1, 2
"""


IMPUTED_SHARE_DAILY_SQL = f"""
WITH {STAGED_CTE}, {SERIES_CTE}, {_CELLS}
SELECT station_id, CAST(date_time AS DATE) AS day, count(*) AS n_cells,
  count(*) FILTER (WHERE tier <> 'observed') AS missing_cells,
  count(*) FILTER (WHERE tier = 'previous_row') AS previous_row,
  count(*) FILTER (WHERE tier = 'hour_end') AS hour_end,
  count(*) FILTER (WHERE tier = 'previous_hour_end') AS previous_hour_end,
  count(*) FILTER (WHERE tier = 'unfilled') AS unfilled,
  CASE WHEN count(*) FILTER (WHERE tier <> 'observed') > 0 THEN
    count(*) FILTER (WHERE tier IN ('previous_row', 'hour_end', 'previous_hour_end'))::DOUBLE
    / count(*) FILTER (WHERE tier <> 'observed') END AS filled_share
FROM cells WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

_STUCK = [m for m in MEASURES if m != "APE"]


def _same(m):
    cond = f"{m} IS NOT NULL AND prev_{m} IS NOT NULL AND {m} = prev_{m}"
    if m not in TEXT_MEASURES:
        cond += f" AND NOT isnan({m}) AND NOT isnan(prev_{m})"
    return f"coalesce({cond}, false)"


STUCK_SENSOR_RUNS_SQL = f"""
WITH {STAGED_CTE}, {_RUN_BASE},
lagged AS (
  SELECT *, lag(date_time) OVER (PARTITION BY station_id ORDER BY rn) AS prev_time,
    {", ".join(f"lag({m}) OVER (PARTITION BY station_id ORDER BY rn) AS prev_{m}" for m in _STUCK)}
  FROM placed),
cells AS (
  {" UNION ALL ".join(f"SELECT station_id, rn, date_time, prev_time, '{m}' AS measure, CAST({m} AS VARCHAR) AS value FROM lagged WHERE {_same(m)}" for m in _STUCK)}),
runs AS (
  SELECT station_id, measure, any_value(value) AS value, arg_min(prev_time, rn) AS first_time,
    max(date_time) AS last_time, count(*) + 1 AS n_rows,
    count(DISTINCT date_time) + CASE WHEN arg_min(prev_time, rn) < min(date_time) THEN 1 ELSE 0 END AS n_slots
  FROM (SELECT *, rn - row_number() OVER (PARTITION BY station_id, measure ORDER BY rn) AS grp FROM cells)
  GROUP BY station_id, measure, grp)
SELECT * FROM runs WHERE n_slots >= 4
"""

# Name of each job to the SQL stating its result.
BY_JOB = {
    "project_raw": PROJECT_RAW_SQL,
    "select_batch": SELECT_BATCH_SQL,
    "normalize": NORMALIZE_SQL,
    "project_target": PROJECT_TARGET_SQL,
    "sort_by_time": SORT_BY_TIME_SQL,
    "out_of_range": OUT_OF_RANGE_SQL,
    "incomplete": INCOMPLETE_SQL,
    "parse_event_time": PARSE_EVENT_TIME_SQL,
    "parse_interval_label": PARSE_INTERVAL_LABEL_SQL,
    "irradiance_numeric": IRRADIANCE_NUMERIC_SQL,
    "label_quarantine": LABEL_QUARANTINE_SQL,
    "missing_alerts": MISSING_ALERTS_SQL,
    "extreme_alerts": EXTREME_ALERTS_SQL,
    "site_daily_alerts": SITE_DAILY_ALERTS_SQL,
    "limit_breaches": LIMIT_BREACHES_SQL,
    "limit_alerts": LIMIT_ALERTS_SQL,
    "impute": IMPUTE_SQL,
    "fill_previous_row": FILL_PREVIOUS_ROW_SQL,
    "hour_end_times": HOUR_END_TIMES_SQL,
    "hour_end_rows": HOUR_END_ROWS_SQL,
    "fill_previous_hour": FILL_PREVIOUS_HOUR_SQL,
    "fill_from_hourly": FILL_FROM_HOURLY_SQL,
    "impute_cell_sources": IMPUTE_CELL_SOURCES_SQL,
    "impute_fill_counts": IMPUTE_FILL_COUNTS_SQL,
    "extreme_runs": EXTREME_RUNS_SQL,
    "outage_runs": OUTAGE_RUNS_SQL,
    "measure_null_profile": MEASURE_NULL_PROFILE_SQL,
    "latest_reading": LATEST_READING_SQL,
    "stale_stations": STALE_STATIONS_SQL,
    "daily_completeness": DAILY_COMPLETENESS_SQL,
    "absent_slots": ABSENT_SLOTS_SQL,
    "duplicate_slots": DUPLICATE_SLOTS_SQL,
    "dedupe_readings": DEDUPE_READINGS_SQL,
    "late_readings": LATE_READINGS_SQL,
    "delivery_reconcile": DELIVERY_RECONCILE_SQL,
    "orphan_readings": ORPHAN_READINGS_SQL,
    "utc_event_time": UTC_EVENT_TIME_SQL,
    "enrich_readings": ENRICH_READINGS_SQL,
    "station_daily_summary": STATION_DAILY_SUMMARY_SQL,
    "hourly_means": HOURLY_MEANS_SQL,
    "imputed_share_daily": IMPUTED_SHARE_DAILY_SQL,
    "stuck_sensor_runs": STUCK_SENSOR_RUNS_SQL,
}
