"""DuckDB reference queries for the streaming jobs' expected output after all input is processed."""

from driftwork.plans.audits_sql import COMBINATION_KEY, DEBT, TRUSTED_RATINGS
from driftwork.plans.bands_sql import LEVELS
from driftwork.plans.loads_sql import CURRENT_RATINGS
from driftwork.plans.metrics_sql import FINITE_MEANS, LONG_READINGS

RATED_BALANCES = f"""
    SELECT snapshot_dt, rating, count(*) AS matches, sum({DEBT}) AS balance
    FROM ({TRUSTED_RATINGS}) r JOIN loan_details d USING (loan_id, snapshot_dt)
    WHERE greatest(r.loaded_at, d.loaded_at)::DATE <= snapshot_dt + 45 GROUP BY ALL"""

RATING_MOVE_COUNTS = f"""
    WITH ratings AS (
        FROM ({CURRENT_RATINGS})
        WHERE source_code = 'СВ ПВР' AND snapshot_dt = last_day(snapshot_dt) AND rating IS NOT NULL)
    SELECT *, loans / sum(loans) OVER (PARTITION BY date_to, rating_from) AS share
    FROM (SELECT d.snapshot_dt AS date_to, o.rating AS rating_from, d.rating AS rating_to,
                 count(*) AS loans
          FROM ratings o JOIN ratings d
            ON d.loan_id = o.loan_id AND d.snapshot_dt = last_day(o.snapshot_dt + 1)
          GROUP BY ALL)"""

COMBINATION_STATES = f"""
    SELECT {COMBINATION_KEY}, count(calib_id) AS row_count, min(loaded_at) AS first_loaded_at,
           count(calib_id) = 0 AS missing
    FROM (SELECT DISTINCT {COMBINATION_KEY} FROM expected_day_types)
    LEFT JOIN calibration_rows USING ({COMBINATION_KEY}) GROUP BY ALL"""

INGESTED_MINUTES = f"""
    SELECT service_id, date_trunc('minute', ts) AS ts, count(*) AS readings, {FINITE_MEANS}
    FROM (SELECT DISTINCT * FROM metric_readings WHERE received_at <= ts + INTERVAL 1455 MINUTE)
    GROUP BY ALL"""

DAY_WINDOWS = f"""
    SELECT service_id, metric, window_end, count(*) AS value_count, avg(value) AS mean,
           stddev_samp(value) AS std
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest(range(25))) AS window_end
          FROM ({LONG_READINGS}) WHERE value IS NOT NULL)
    WHERE window_end - INTERVAL 24 HOUR < ts AND ts <= window_end GROUP BY ALL"""

CURRENT_LEVELS = f"""
    SELECT *, coalesce(10 * (level - min_level) / nullif(max_level - min_level, 0)
                       NOT BETWEEN 0.5 AND 9.5, false) AS flagged
    FROM (SELECT bundle_id, series_no, count(*) AS points, max(pos) AS last_pos,
                 arg_max(level, pos) AS level, min(level) AS min_level, max(level) AS max_level
          FROM ({LEVELS}) GROUP BY bundle_id, series_no)"""
