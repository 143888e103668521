"""DuckDB reference queries for the metric jobs, using a dense grid with one row per metric."""

from driftwork.plans.metrics import EVENT_TYPES
from driftwork.sources.tables import METRICS

LONG_READINGS = " UNION ALL ".join(
    f"""SELECT service_id, host, ts, '{name}' AS metric, if(isfinite({name}), {name}, NULL) AS value
    FROM metric_readings"""
    for name in METRICS
)
FINITE_MEANS = ", ".join(
    f"avg({name}) FILTER (isfinite({name})) AS {name}" for name in METRICS
)

_MINUTES = f"""
    SELECT service_id AS id, metric, date_trunc('minute', ts) AS ts, avg(value) AS value
    FROM ({LONG_READINGS}) GROUP BY ALL"""
_LABELS = """
    SELECT service_id, date_trunc('minute', ts) AS ts, bool_or(incident) AS incident
    FROM metric_readings GROUP BY ALL"""


def lookback_sql(points: str) -> str:
    """Build SQL for the last 24 hours 15 minutes of each id's `(id, metric, ts, value)` points."""
    return f"FROM ({points}) QUALIFY ts >= max(ts) OVER (PARTITION BY id) - INTERVAL 1455 MINUTE"


def _grid_sql(points: str) -> str:
    return f"""
    WITH points AS ({points})
    SELECT id, metric, ts, value, p.id IS NOT NULL AS observed
    FROM (SELECT id, metric, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
          FROM points GROUP BY id, metric)
    LEFT JOIN points p USING (id, metric, ts)"""


def _interpolation_sql(points: str) -> str:
    return f"""
    SELECT id, metric, ts, observed, coalesce(
               value, a.v + (b.v - a.v) * (epoch(ts) - a.t) / (b.t - a.t), a.v, b.v) AS value
    FROM (SELECT *, last_value(known IGNORE NULLS) OVER (PARTITION BY id, metric ORDER BY ts) AS a,
                 last_value(known IGNORE NULLS) OVER (PARTITION BY id, metric ORDER BY ts DESC) AS b
          FROM (SELECT *, if(value IS NULL, NULL, {{t: epoch(ts), v: value}}) AS known
                FROM ({_grid_sql(points)})))"""


def rolling_stats_sql(points: str) -> str:
    """Build SQL for each minute's scaled value, one-day rolling statistics and log-odds term."""
    return f"""
    SELECT id, metric, ts, observed, scaled, avg(scaled) OVER one_day AS mean,
           stddev_samp(scaled) OVER one_day AS std,
           w_value * scaled + w_mean * mean + w_std * std AS term,
           row_number() OVER (PARTITION BY id, metric ORDER BY ts) AS grid_points,
           ts = max(ts) OVER (PARTITION BY id) AS is_newest
    FROM (SELECT *, (value - center) / spread AS scaled
          FROM ({_interpolation_sql(points)}) JOIN metric_model USING (metric))
    WINDOW one_day AS (PARTITION BY id, metric ORDER BY ts ROWS 1439 PRECEDING)"""


SCORE = "if(count(term) = 4, 1 / (1 + exp(3 - sum(term))), NULL)"


def _pivot_columns_sql(column: str, suffix: str = "") -> str:
    return ", ".join(
        f"max({column}) FILTER (metric = '{m}') AS {m}{suffix}" for m in METRICS
    )


_FEATURES = f"{_pivot_columns_sql('scaled')}, {_pivot_columns_sql('mean', '_mean')}, {_pivot_columns_sql('std', '_std')}"
_HISTORY = f"({rolling_stats_sql(_MINUTES)}) WHERE grid_points > 1"
_LATEST = (
    f"({rolling_stats_sql(lookback_sql(_MINUTES))}) WHERE grid_points > 1 AND is_newest"
)

FILLED_MINUTES = f"""
    SELECT id AS service_id, ts, {_pivot_columns_sql("value")} FROM ({_interpolation_sql(_MINUTES)}) GROUP BY ALL"""
FEATURE_HISTORY = (
    f"SELECT id AS service_id, ts, {_FEATURES} FROM {_HISTORY} GROUP BY ALL"
)
LATEST_FEATURES = (
    f"SELECT id AS service_id, ts, {_FEATURES} FROM {_LATEST} GROUP BY ALL"
)
SCORE_HISTORY = f"""
    SELECT id AS service_id, ts, observed, {SCORE} AS score FROM {_HISTORY} GROUP BY ALL"""
LATEST_SCORES = f"""
    SELECT id AS service_id, ts, grid_points::INT AS grid_points, {SCORE} AS score
    FROM {_LATEST} GROUP BY ALL"""
SCORE_CONTRIBUTIONS = f"WITH features AS ({LATEST_FEATURES})" + " UNION ALL ".join(f"""
    SELECT service_id, ts, metric, w_value * {name} AS from_value,
           w_mean * {name}_mean AS from_mean, w_std * {name}_std AS from_std,
           from_value + from_mean + from_std AS log_odds
    FROM features JOIN metric_model ON metric = '{name}'""" for name in METRICS)

SCALED_READINGS = f"""
    SELECT service_id, host, ts, metric, value, (value - center) / spread AS scaled
    FROM ({LONG_READINGS}) JOIN metric_model USING (metric)"""

RECENT_READINGS = """
    SELECT * FROM metric_readings
    QUALIFY ts >= date_trunc('minute', max(ts) OVER (PARTITION BY service_id))
                  - INTERVAL 1455 MINUTE"""

REGULAR_GRID = f"""
    SELECT service_id, ts, count(host) AS readings, {FINITE_MEANS}
    FROM (SELECT service_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
          FROM metric_readings GROUP BY service_id)
    LEFT JOIN metric_readings USING (service_id, ts) GROUP BY ALL"""

_EVENT_MEANS = ", ".join(
    f"avg(value) FILTER (event_type = '{name}' AND isfinite(value)) AS {name}_value"
    for name in EVENT_TYPES
)
EVENT_MINUTES = f"""
    SELECT date_trunc('minute', ts) AS ts, count(*) AS event_count, {_EVENT_MEANS}
    FROM events WHERE ts IS NOT NULL AND event_type IN {EVENT_TYPES} GROUP BY ALL"""

METRIC_GAPS = f"""
    SELECT id AS service_id, metric, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS minutes,
           CASE WHEN known = 0 THEN 'whole' WHEN known_before = 0 THEN 'leading'
                WHEN known_before = known THEN 'trailing' ELSE 'inner' END AS kind
    FROM (SELECT *, count(value) OVER (PARTITION BY id, metric ORDER BY ts) AS known_before,
                 count(value) OVER (PARTITION BY id, metric) AS known
          FROM ({_grid_sql(_MINUTES)}))
    WHERE value IS NULL GROUP BY id, metric, known_before, known"""

ALERT_EPISODES = f"""
    SELECT service_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS minutes,
           max(score) AS peak_score, coalesce(bool_or(incident), false) AS confirmed
    FROM (SELECT *, epoch(ts) / 60 - row_number() OVER (PARTITION BY service_id ORDER BY ts) AS run
          FROM ({SCORE_HISTORY}) LEFT JOIN ({_LABELS}) USING (service_id, ts) WHERE score >= 0.5)
    GROUP BY service_id, run"""

THRESHOLD_REPORT = f"""
    SELECT pct::INT AS threshold_pct,
           count(*) FILTER (score >= pct / 100 AND incident) AS true_alerts,
           count(*) FILTER (score >= pct / 100 AND NOT incident) AS false_alerts,
           count(*) FILTER (score < pct / 100 AND incident) AS missed,
           count(*) FILTER (score < pct / 100 AND NOT incident) AS quiet,
           true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
           true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
    FROM (SELECT *, unnest(range(1, 100)) AS pct
          FROM (SELECT score, incident
                FROM ({SCORE_HISTORY}) JOIN ({_LABELS}) USING (service_id, ts)
                UNION ALL SELECT NULL, NULL))
    GROUP BY pct"""

SCALER_DRIFT = f"""
    SELECT service_id, ts::DATE AS day, metric, count(*) AS value_count, avg(scaled) AS scaled_mean,
           stddev_samp(scaled) AS scaled_std, count(*) FILTER (abs(scaled) > 3) AS outliers
    FROM ({SCALED_READINGS}) WHERE value IS NOT NULL GROUP BY ALL"""

FITTED_SCALER = f"""
    SELECT metric, count(value) AS value_count, coalesce(avg(value), 0) AS center,
           if(count(DISTINCT value) > 1, stddev_pop(value), 1) AS spread
    FROM (SELECT unnest({list(METRICS)}) AS metric)
    LEFT JOIN (FROM ({_MINUTES}) WHERE ts < '2024-03-07') USING (metric) GROUP BY metric"""
