"""DuckDB SQL stating what the batch jobs return, over views named after the
input tables. The tests run each statement and compare it with the Spark job;
the two are written independently, so agreement checks the Spark plans.

Session time zone UTC is assumed for rendering timestamps.
"""

# The instant an ISO-8601 reading time denotes, or NULL (offset honoured, none
# means UTC; other layouts and impossible values give NULL).
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _event_time(col: str = "timestamp") -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_ISO}') THEN try_cast("
        f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} "
        f"ELSE {col} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _bucket(expr: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({expr}) // {seconds * 1_000_000}) * {seconds})"


def _window_averages(seconds: int) -> str:
    return f"""
WITH r AS (SELECT *, {_event_time()} AS et FROM meter_readings)
SELECT meter_id,
       {_bucket('et', seconds)} AS window_start,
       {_bucket('et', seconds)} + INTERVAL {seconds} SECOND AS window_end,
       avg(voltage) AS avg_voltage, avg("current") AS avg_current,
       avg(active_power) AS avg_active_power, avg(reactive_power) AS avg_reactive_power,
       avg(power_factor) AS avg_power_factor
FROM r WHERE et IS NOT NULL
GROUP BY 1, 2, 3
"""


EVENT_TIME_SQL = f"""
SELECT source_file, line_no, arrived_at, timestamp, {_event_time()} AS event_time
FROM meter_readings
"""

CANONICAL_TIMESTAMP_SQL = f"""
WITH r AS (SELECT *, {_event_time()} AS et FROM meter_readings)
SELECT source_file, line_no, arrived_at, timestamp,
       CASE WHEN et IS NULL THEN NULL
            WHEN epoch_us(et) % 1000000 <> 0 THEN strftime(et AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'
            ELSE strftime(et AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' END AS canonical_timestamp
FROM r
"""

FIVE_MINUTE_AVERAGES_SQL = _window_averages(300)

HOURLY_AVERAGES_SQL = _window_averages(3600)

VOLTAGE_SERIES_FROM_READINGS_SQL = f"""
SELECT window_start AS time, meter_id, avg_voltage FROM ({_window_averages(300)})
ORDER BY time, meter_id NULLS LAST
"""


def _panel(metric: str) -> str:
    return f"""
SELECT window_start AS time, meter_id, {metric} FROM window_history
ORDER BY time, meter_id NULLS LAST
"""


VOLTAGE_PANEL_SQL = _panel("avg_voltage")
POWER_FACTOR_PANEL_SQL = _panel("avg_power_factor")
CURRENT_PANEL_SQL = _panel("avg_current")
ACTIVE_POWER_PANEL_SQL = _panel("avg_active_power")

DASHBOARD_SERIES_SQL = """
SELECT window_start AS time, meter_id, 'avg_voltage' AS metric, avg_voltage AS value FROM window_history
UNION ALL SELECT window_start, meter_id, 'avg_power_factor', avg_power_factor FROM window_history
UNION ALL SELECT window_start, meter_id, 'avg_current', avg_current FROM window_history
UNION ALL SELECT window_start, meter_id, 'avg_active_power', avg_active_power FROM window_history
"""

FIRST_DELIVERIES_SQL = """
SELECT r.* FROM meter_readings r
WHERE r.arrived_at = (SELECT min(arrived_at) FROM meter_readings f WHERE f.source_file = r.source_file)
"""

QUARANTINE_READINGS_SQL = f"""
SELECT source_file, line_no, arrived_at, meter_id, timestamp,
       CASE WHEN meter_id IS NULL THEN 'no_meter' ELSE 'bad_timestamp' END AS reason
FROM meter_readings
WHERE meter_id IS NULL OR ({_event_time()}) IS NULL
"""

_FLOORED = 'CASE WHEN "current" < 0 THEN 0.0 ELSE "current" END'
_POWER = f"(voltage * ({_FLOORED}) * load_factor)"
_FACTOR = (
    f"CASE WHEN {_POWER} IS NULL THEN NULL "
    f"ELSE least(greatest({_POWER} / (voltage * ({_FLOORED}) + 0.000001), 0.0), 1.0) END"
)

FLOORED_CURRENT_SQL = f'SELECT sample_id, {_FLOORED} AS "current" FROM sensor_samples'
SAMPLE_ACTIVE_POWER_SQL = f"SELECT sample_id, {_POWER} AS active_power FROM sensor_samples"
SAMPLE_REACTIVE_POWER_SQL = f"SELECT sample_id, {_POWER} * reactive_ratio AS reactive_power FROM sensor_samples"
SAMPLE_POWER_FACTOR_SQL = f"SELECT sample_id, {_FACTOR} AS power_factor FROM sensor_samples"

# Micro-kWh of one second of P watts, P rounded to 3 decimals, half away from zero.
_INCREMENT = (
    f"CAST(sign(round(round({_POWER}, 3) * 1000)) * "
    f"((abs(CAST(round(round({_POWER}, 3) * 1000) AS BIGINT)) + 1800) // 3600) AS BIGINT)"
)

SAMPLE_ENERGY_INCREMENT_SQL = f"SELECT sample_id, {_INCREMENT} AS energy_increment_ukwh FROM sensor_samples"

SAMPLE_METER_IDS_SQL = """
SELECT sample_id, CASE WHEN meter_number IS NULL THEN NULL ELSE printf('MTR-%05d', meter_number) END AS meter_id
FROM sensor_samples
"""

SAMPLE_ISO_TIMESTAMPS_SQL = """
WITH s AS (SELECT sample_id, make_timestamptz(CAST(round(epoch_seconds * 1000000) AS BIGINT)) AS t,
                  CAST(round(epoch_seconds * 1000000) AS BIGINT) AS us FROM sensor_samples)
SELECT sample_id,
       CASE WHEN us % 1000000 <> 0 THEN strftime(t AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'
            ELSE strftime(t AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' END AS timestamp
FROM s
"""

SAMPLE_LABELS_SQL = """
SELECT sample_id, strftime(to_timestamp(floor(epoch_seconds)) AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS batch_label
FROM sensor_samples
"""

OPENING_ENERGY_SQL = """
SELECT r.source_file, r.arrived_at, r.line_no, r.meter_id, coalesce(e.total_energy_kwh, 0.0) AS opening_kwh
FROM meter_readings r LEFT JOIN energy_registers e ON r.meter_id = e.meter_id
"""

# Register after each counted row: with P the running sum of increments in the
# meter's order and x the opening register, max(x + P, P - min(P so far)).
_COUNTED = f"""
SELECT source_file, arrived_at, line_no, meter_id, {_event_time()} AS event_time, timestamp, active_power,
       coalesce(CAST(sign(round(active_power * 1000)) * ((abs(CAST(round(active_power * 1000) AS BIGINT)) + 1800) // 3600) AS BIGINT), 0) AS inc
FROM meter_readings
WHERE meter_id IS NOT NULL AND ({_event_time()}) IS NOT NULL
"""


def _register_rows(opening: bool) -> str:
    x = "coalesce(CAST(round(e.total_energy_kwh * 1000000) AS BIGINT), 0)" if opening else "0"
    join = "LEFT JOIN energy_registers e ON c.meter_id = e.meter_id" if opening else ""
    order = "event_time, arrived_at, source_file, line_no, timestamp NULLS FIRST, active_power NULLS FIRST"
    return f"""
WITH c AS ({_COUNTED}),
p AS (SELECT c.*, {x} AS x,
             sum(inc) OVER (PARTITION BY c.meter_id ORDER BY {order}
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ps
      FROM c {join}),
q AS (SELECT *, min(ps) OVER (PARTITION BY meter_id ORDER BY {order}
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pmin FROM p)
SELECT source_file, arrived_at, line_no, meter_id, event_time, timestamp, active_power,
       CAST(greatest(x + ps, ps - pmin) AS DOUBLE) / 1000000 AS total_energy_kwh,
       row_number() OVER (PARTITION BY meter_id ORDER BY {order}) AS rn
FROM q
"""


def _register(opening: bool) -> str:
    return f"""
SELECT source_file, arrived_at, line_no, meter_id, event_time, total_energy_kwh FROM ({_register_rows(opening)})
"""


REGISTER_FROM_NOTHING_SQL = _register(False)
REGISTER_RESUMED_SQL = _register(True)

CLOSING_SNAPSHOT_SQL = f"""
WITH r AS ({_register_rows(True)}),
last AS (SELECT meter_id, arg_max(total_energy_kwh, rn) AS closing
         FROM r GROUP BY meter_id)
SELECT coalesce(l.meter_id, e.meter_id) AS meter_id, coalesce(l.closing, e.total_energy_kwh) AS total_energy_kwh
FROM last l FULL OUTER JOIN energy_registers e ON l.meter_id = e.meter_id
"""

DAILY_ROLLOVER_SQL = CLOSING_SNAPSHOT_SQL

_DATA_LINES = r"""
SELECT file_name, line_no, line, modified_at, regexp_replace(line, '\r$', '') AS text
FROM reading_lines
WHERE line_no >= 2 AND NOT starts_with(regexp_extract(file_name, '([^/]*)$', 1), '_')
  AND trim(regexp_replace(line, '\r$', '')) <> ''
"""


def _f(i: int) -> str:
    raw = f"string_split(text, ',')[{i + 1}]"
    unq = f"regexp_replace({raw}, '^\"(.*)\"$', '\\1')"
    return f"nullif({unq}, '')"


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(i: int) -> str:
    return f"CASE WHEN regexp_matches({_f(i)}, '{_NUMBER}') THEN CAST({_f(i)} AS DOUBLE) END"


_NAMES = ["meter_id", "timestamp", "voltage", '"current"', "active_power", "reactive_power",
          "frequency", "power_factor", "total_energy_kwh"]
_SHORT = ["meter_id", "ts", "voltage", "current_amp", "active_pow", "reactive_pow",
          "frequency", "power_fact", "total_energy_kwh"]


def _scan(names) -> str:
    cols = [f"{_f(0)} AS {names[0]}", f"{_f(1)} AS {names[1]}"] + [
        f"{_num(i)} AS {names[i]}" for i in range(2, 9)
    ]
    return f"WITH d AS ({_DATA_LINES}) SELECT file_name, line_no, {', '.join(cols)} FROM d"


SCAN_LINES_SQL = _scan(_NAMES)
SCAN_LINES_SHORT_NAMES_SQL = _scan(_SHORT)

_NUMBERS_OK = " AND ".join(f"coalesce(regexp_matches({_f(i)}, '{_NUMBER}'), false)" for i in range(2, 9))

QUARANTINE_LINES_SQL = f"""
WITH d AS ({_DATA_LINES}),
c AS (SELECT *, CASE
        WHEN len(string_split(text, ',')) <> 9 THEN 'field_count'
        WHEN {_f(0)} IS NULL THEN 'no_meter'
        WHEN ({_event_time(_f(1))}) IS NULL THEN 'bad_timestamp'
        WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number' END AS reason
      FROM d)
SELECT file_name, line_no, reason, line FROM c WHERE reason IS NOT NULL
"""

INGEST_LINES_SQL = f"""
WITH d AS ({_DATA_LINES}),
c AS (SELECT *, len(string_split(text, ',')) = 9 AND {_f(0)} IS NOT NULL
                AND ({_event_time(_f(1))}) IS NOT NULL AND {_NUMBERS_OK} AS ok FROM d)
SELECT {_f(0)} AS meter_id, {_f(1)} AS timestamp,
       {', '.join(f'CAST({_f(i)} AS DOUBLE) AS {_NAMES[i]}' for i in range(2, 9))},
       file_name AS source_file, line_no, modified_at AS arrived_at
FROM c WHERE ok
"""

# The readings of each collector file's latest version.
COLLECTOR_READINGS_SQL = INGEST_LINES_SQL.replace(
    "FROM reading_lines", "FROM (SELECT * FROM collector_lines QUALIFY modified_at = max(modified_at) OVER (PARTITION BY file_name))"
)

EXPORT_AND_READ_BACK_SQL = """
SELECT meter_id, timestamp, voltage, "current", active_power, reactive_power, frequency, power_factor,
       total_energy_kwh FROM meter_readings
"""

EXPORT_BY_LABEL_SQL = f"""
WITH r AS (SELECT {_event_time()} AS et FROM meter_readings)
SELECT strftime(et AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS batch_label,
       'readings_' || strftime(et AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') || '.csv' AS file_name,
       count(*) AS rows
FROM r WHERE et IS NOT NULL GROUP BY 1, 2
"""


def _delivered(extra_filter: str = "") -> str:
    return f"""
r AS (SELECT *, {_event_time()} AS et FROM meter_readings {extra_filter}),
firsts AS (SELECT source_file, min(arrived_at) AS arrived_at FROM r GROUP BY 1),
d AS (SELECT r.* FROM r JOIN firsts USING (source_file, arrived_at))"""


# One micro-batch per first delivery, in (arrived_at, source_file) order; the
# watermark before a batch is the greatest earlier event time minus 5 minutes.
_REPLAY = f"""
WITH {_delivered()},
dl AS (SELECT source_file, arrived_at, max(et) AS mx FROM d GROUP BY 1, 2),
wm AS (SELECT source_file, arrived_at,
              max(mx) OVER (ORDER BY arrived_at, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 5 MINUTE AS w FROM dl),
x AS (SELECT d.*, wm.w, {_bucket('et', 300)} AS ws, {_bucket('et', 300)} + INTERVAL 300 SECOND AS we
      FROM d JOIN wm USING (source_file, arrived_at)),
kept AS (SELECT * FROM x WHERE et IS NOT NULL AND NOT coalesce(we <= w, false)),
fin AS (SELECT max(et) - INTERVAL 5 MINUTE AS f FROM d),
g AS (SELECT meter_id, ws AS window_start, we AS window_end,
             avg(voltage) AS avg_voltage, avg("current") AS avg_current, avg(active_power) AS avg_active_power,
             avg(reactive_power) AS avg_reactive_power, avg(power_factor) AS avg_power_factor
      FROM kept GROUP BY 1, 2, 3)
"""

CLOSED_WINDOWS_BY_FILE_SQL = _REPLAY + "SELECT * FROM g WHERE window_end <= (SELECT f FROM fin)"

OPEN_WINDOWS_AT_STOP_SQL = _REPLAY + "SELECT * FROM g WHERE NOT coalesce(window_end <= (SELECT f FROM fin), false)"

LATE_ROWS_PER_DELIVERY_SQL = _REPLAY.replace(
    "kept AS (SELECT * FROM x WHERE et IS NOT NULL AND NOT coalesce(we <= w, false)),",
    "kept AS (SELECT * FROM x WHERE et IS NOT NULL AND we <= w),",
) + "SELECT source_file, arrived_at, count(*) AS dropped_rows FROM kept GROUP BY 1, 2"

DELIVERY_LAG_SQL = f"""
WITH r AS (SELECT *, {_event_time()} AS et FROM meter_readings),
f AS (SELECT source_file, min(arrived_at) AS arrived_at FROM meter_readings GROUP BY 1)
SELECT source_file, arrived_at, count(*) AS rows, max(et) AS max_event_time,
       (epoch_us(arrived_at) - epoch_us(max(et))) / 1000000.0 AS lag_seconds
FROM r SEMI JOIN f USING (source_file, arrived_at) GROUP BY 1, 2
"""

VOLTAGE_EXCURSIONS_SQL = """
SELECT meter_id, window_start, window_end, avg_voltage,
       CASE WHEN avg_voltage < 230.0 * 0.9 THEN 'under' ELSE 'over' END AS excursion
FROM window_history WHERE avg_voltage < 230.0 * 0.9 OR avg_voltage > 230.0 * 1.1
"""

METER_DAILY_ENERGY_SQL = f"""
WITH r AS ({_register_rows(True)}),
d AS (SELECT meter_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
             arg_max(total_energy_kwh, rn) AS closing_kwh
      FROM r GROUP BY 1, 2)
SELECT d.meter_id, day, readings, closing_kwh,
       round(closing_kwh - coalesce(lag(closing_kwh) OVER (PARTITION BY d.meter_id ORDER BY day), e.total_energy_kwh, 0.0), 6) AS energy_kwh
FROM d LEFT JOIN energy_registers e ON d.meter_id = e.meter_id
"""

OUTAGE_INTERVALS_SQL = f"""
WITH r AS (SELECT *, {_event_time()} AS event_time FROM meter_readings),
c AS (SELECT *, sum(CASE WHEN voltage <> 0 THEN 1 ELSE 0 END) OVER (
          PARTITION BY meter_id ORDER BY event_time, arrived_at, source_file, line_no,
                                        timestamp NULLS FIRST, active_power NULLS FIRST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
      FROM r WHERE meter_id IS NOT NULL AND event_time IS NOT NULL AND voltage IS NOT NULL)
SELECT meter_id, min(event_time) AS start, max(event_time) AS "end", count(*) AS readings
FROM c WHERE voltage = 0 GROUP BY meter_id, island
"""

COLLECTOR_HEALTH_SQL = _REPLAY + """,
h AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS collector, date_trunc('hour', arrived_at) AS hour,
             source_file, CAST(meter_id IS NULL OR et IS NULL AS BIGINT) AS bad,
             CAST(coalesce(et IS NOT NULL AND we <= w, false) AS BIGINT) AS late FROM x)
SELECT collector, hour, count(DISTINCT source_file) AS files, count(*) AS rows,
       sum(bad) AS quarantined_rows, sum(late) AS late_rows
FROM h GROUP BY 1, 2
"""

_REPAIRED = "translate(trim(meter_id, ' '), 'abcdefghijklmnopqrstuvwxyz_', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-')"
_IS_METER = f"coalesce(regexp_full_match({_REPAIRED}, 'MTR-[0-9]{{5,}}'), false)"

CURATED_READINGS_SQL = f"""
WITH d AS (SELECT DISTINCT r.* FROM meter_readings r
           WHERE arrived_at = (SELECT max(arrived_at) FROM meter_readings l WHERE l.source_file = r.source_file))
SELECT {_REPAIRED} AS meter_id, {_event_time()} AS event_time, voltage, "current", active_power, reactive_power,
       frequency, power_factor, total_energy_kwh, source_file, line_no, arrived_at
FROM d WHERE {_IS_METER} AND ({_event_time()}) IS NOT NULL
"""

REPORTING_GAPS_SQL = f"""
WITH r AS (SELECT {_REPAIRED} AS meter_id, {_event_time()} AS et FROM meter_readings WHERE {_IS_METER}),
m AS (SELECT meter_id FROM r UNION SELECT {_REPAIRED} FROM energy_registers WHERE {_IS_METER}),
w AS (SELECT unnest(range(576)) AS i),
seen AS (SELECT DISTINCT meter_id, epoch_us(et) // 300000000 - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') // 300000000 AS i FROM r),
missing AS (SELECT meter_id, i, i - row_number() OVER (PARTITION BY meter_id ORDER BY i) AS run
            FROM (SELECT * FROM m, w) ANTI JOIN seen USING (meter_id, i))
SELECT meter_id, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_minutes(5 * min(i)) AS gap_start,
       TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_minutes(5 * (max(i) + 1)) AS gap_end, count(*) AS missing_windows
FROM missing GROUP BY meter_id, run
"""

UNUSUAL_CONSUMPTION_SQL = f"""
WITH c AS ({_window_averages(300)}),
h AS (SELECT meter_id, avg(avg_active_power) AS usual_power, stddev_samp(avg_active_power) AS s
      FROM (SELECT DISTINCT * FROM window_history) GROUP BY 1 HAVING count(DISTINCT avg_active_power) > 1)
SELECT meter_id, window_start, window_end, avg_active_power, usual_power, (avg_active_power - usual_power) / s AS deviation
FROM c JOIN h USING (meter_id) WHERE abs(avg_active_power - usual_power) > 3 * s
"""

COMPACTED_WINDOWS_SQL = """
SELECT DISTINCT meter_id, window_start, window_end, avg_voltage, avg_current, avg_active_power, avg_reactive_power, avg_power_factor
FROM window_history
"""


def _exact_means(rows: str) -> str:
    means = ", ".join(
        f'sum(CAST({c} AS DECIMAL(18, 3)))::DOUBLE / count({c}) AS {name}'
        for name, c in [("avg_voltage", "voltage"), ("avg_current", '"current"'), ("avg_active_power", "active_power"),
                        ("avg_reactive_power", "reactive_power"), ("avg_power_factor", "power_factor")]
    )
    return f"SELECT meter_id, {_bucket('et', 300)} AS window_start, {means} FROM {rows} WHERE et IS NOT NULL GROUP BY 1, 2"


_MEAN_NAMES = ("avg_voltage", "avg_current", "avg_active_power", "avg_reactive_power", "avg_power_factor")

REPAIRED_WINDOWS_SQL = _REPLAY + f""",
latest AS (SELECT source_file, max(arrived_at) AS arrived_at FROM r GROUP BY 1),
l AS (SELECT r.* FROM r SEMI JOIN latest USING (source_file, arrived_at)),
old AS (SELECT *, true AS held FROM ({_exact_means('kept')}) WHERE window_start + INTERVAL 5 MINUTE <= (SELECT f FROM fin)),
new AS (SELECT *, true AS held FROM ({_exact_means('l')}) WHERE window_start + INTERVAL 5 MINUTE <= (SELECT f FROM fin))
SELECT CASE WHEN new.held THEN new.meter_id ELSE old.meter_id END AS meter_id,
       coalesce(new.window_start, old.window_start) AS window_start,
       coalesce(new.window_start, old.window_start) + INTERVAL 5 MINUTE AS window_end,
       CASE WHEN old.held IS NULL THEN 'insert' WHEN new.held IS NULL THEN 'delete' ELSE 'update' END AS action,
       {', '.join(f'new.{c}' for c in _MEAN_NAMES)}
FROM old FULL OUTER JOIN new ON old.meter_id IS NOT DISTINCT FROM new.meter_id AND old.window_start = new.window_start
WHERE old.held IS NULL OR new.held IS NULL OR {' OR '.join(f'old.{c} IS DISTINCT FROM new.{c}' for c in _MEAN_NAMES)}
"""

_REACTIVE = f"({_POWER} * reactive_ratio)"

SAMPLE_ROUNDED_MEASURES_SQL = f"""
SELECT sample_id, round(voltage, 3) AS voltage, round({_FLOORED}, 3) AS "current",
       round({_POWER}, 3) AS active_power, round({_REACTIVE}, 3) AS reactive_power,
       round(frequency, 3) AS frequency, round({_FACTOR}, 3) AS power_factor
FROM sensor_samples
"""

READINGS_FROM_SAMPLES_SQL = f"""
WITH s AS (
  SELECT sample_id, epoch_seconds, printf('MTR-%05d', meter_number) AS meter_id,
         CAST(round(epoch_seconds * 1000000) AS BIGINT) AS us,
         round(voltage, 3) AS voltage, round({_FLOORED}, 3) AS "current",
         round({_POWER}, 3) AS active_power, round({_REACTIVE}, 3) AS reactive_power,
         round(frequency, 3) AS frequency, round({_FACTOR}, 3) AS power_factor,
         coalesce({_INCREMENT}, 0) AS inc
  FROM sensor_samples WHERE meter_number IS NOT NULL),
p AS (SELECT s.*, coalesce(CAST(round(e.total_energy_kwh * 1000000) AS BIGINT), 0) AS x,
             sum(inc) OVER (PARTITION BY s.meter_id ORDER BY epoch_seconds, sample_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ps
      FROM s LEFT JOIN energy_registers e ON s.meter_id = e.meter_id),
q AS (SELECT *, min(ps) OVER (PARTITION BY meter_id ORDER BY epoch_seconds, sample_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pmin FROM p)
SELECT sample_id, meter_id,
       CASE WHEN us % 1000000 <> 0 THEN strftime(make_timestamptz(us) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'
            ELSE strftime(make_timestamptz(us) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' END AS timestamp,
       voltage, "current", active_power, reactive_power, frequency, power_factor,
       CAST(greatest(x + ps, ps - pmin) AS DOUBLE) / 1000000 AS total_energy_kwh
FROM q
"""

# First, last, lowest and highest point of each meter in two hours.
VOLTAGE_OVERVIEW_SQL = """
WITH p AS (SELECT window_start AS time, meter_id, avg_voltage, epoch_us(window_start) // 7200000000 AS slice
           FROM window_history WHERE avg_voltage IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY meter_id, slice ORDER BY time, avg_voltage) AS a,
             row_number() OVER (PARTITION BY meter_id, slice ORDER BY time DESC, avg_voltage DESC) AS b,
             row_number() OVER (PARTITION BY meter_id, slice ORDER BY avg_voltage, time) AS c,
             row_number() OVER (PARTITION BY meter_id, slice ORDER BY avg_voltage DESC, time) AS d FROM p)
SELECT DISTINCT time, meter_id, avg_voltage FROM n WHERE least(a, b, c, d) = 1 ORDER BY time, meter_id NULLS LAST, avg_voltage
"""

# Registers per meter and newest snapshot before the reading.
REGISTER_SINCE_SNAPSHOTS_SQL = f"""
WITH r AS (SELECT *, {_event_time()} AS event_time FROM meter_readings WHERE meter_id IS NOT NULL),
c AS (SELECT r.*, s.taken_at AS snapshot_at, coalesce(CAST(round(s.total_energy_kwh * 1000000) AS BIGINT), 0) AS x,
             coalesce(CAST(sign(round(active_power * 1000)) * ((abs(CAST(round(active_power * 1000) AS BIGINT)) + 1800) // 3600) AS BIGINT), 0) AS inc
      FROM r ASOF LEFT JOIN register_snapshots s ON r.meter_id = s.meter_id AND r.event_time >= s.taken_at
      WHERE event_time IS NOT NULL),
p AS (SELECT *, sum(inc) OVER w AS ps FROM c
      WINDOW w AS (PARTITION BY meter_id, snapshot_at ORDER BY event_time, arrived_at, source_file, line_no, timestamp,
                   active_power NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT *, min(ps) OVER w AS low FROM p
      WINDOW w AS (PARTITION BY meter_id, snapshot_at ORDER BY event_time, arrived_at, source_file, line_no, timestamp,
                   active_power NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT source_file, arrived_at, line_no, meter_id, event_time, snapshot_at, CAST(greatest(x + ps, ps - low) AS DOUBLE) / 1000000 AS total_energy_kwh
FROM q
"""

_TIES = "source_file, arrived_at, line_no, meter_id, event_time, timestamp, active_power"
_STORED_REGISTERS = _register_rows(True).replace("WHERE meter_id IS NOT NULL", "WHERE arrived_at < TIMESTAMPTZ '2026-03-03 00:00:00+00' AND meter_id IS NOT NULL")

# Readings of the first day whose register changes with those that arrived later.
REGISTER_CORRECTIONS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY {_TIES} ORDER BY rn) AS n FROM ({_STORED_REGISTERS})),
c AS (SELECT *, row_number() OVER (PARTITION BY {_TIES} ORDER BY rn) AS n FROM ({_register_rows(True)}))
SELECT s.source_file, s.arrived_at, s.line_no, s.meter_id, s.event_time, s.total_energy_kwh AS stored_kwh, c.total_energy_kwh AS corrected_kwh
FROM s JOIN c ON s.source_file = c.source_file AND s.arrived_at = c.arrived_at AND s.line_no = c.line_no AND s.meter_id = c.meter_id
  AND s.event_time = c.event_time AND s.timestamp = c.timestamp AND s.active_power IS NOT DISTINCT FROM c.active_power AND s.n = c.n
WHERE s.total_energy_kwh <> c.total_energy_kwh
"""
