"""DuckDB reference queries for the band jobs, using whole-series windows and exhaustive search."""

from driftwork.plans.metrics_sql import LONG_READINGS

LEVELS = """
    SELECT *, sum(delta) OVER (PARTITION BY bundle_id, series_no ORDER BY pos) AS level
    FROM (SELECT DISTINCT * FROM series_steps WHERE isfinite(delta))"""

NORMALIZED_SERIES = f"""
    SELECT bundle_id, series_no, pos, level - avg(level) OVER series AS centered,
           10 * (level - min(level) OVER series)
           / nullif(max(level) OVER series - min(level) OVER series, 0) AS scaled
    FROM ({LEVELS}) WINDOW series AS (PARTITION BY bundle_id, series_no)"""

RESCALED_POINTS = f"""
    SELECT bundle_id, series_no, pos, scaled AS x FROM ({NORMALIZED_SERIES}) WHERE x IS NOT NULL"""

_SIDES = f"""
    SELECT *, CASE WHEN x < 0.5 THEN 'low' WHEN x > 9.5 THEN 'high' END AS side
    FROM ({RESCALED_POINTS})"""

_SERIES_COLUMNS = ", ".join(
    f"max(x) FILTER (series_no = {n}) AS s{n}" for n in range(1, 11)
)
PIVOTED_SERIES = f"""
    SELECT bundle_id, pos, {_SERIES_COLUMNS}
    FROM ({RESCALED_POINTS}) WHERE series_no BETWEEN 1 AND 10 GROUP BY ALL"""

OUT_OF_BAND_POINTS = f"SELECT * FROM ({_SIDES}) WHERE side IS NOT NULL"

OUT_OF_BAND_COUNTS = f"""
    SELECT bundle_id, count(x) AS points, count(*) FILTER (x < 1) AS below,
           count(*) FILTER (x > 9.5) AS above, below + above AS flagged
    FROM (SELECT DISTINCT bundle_id FROM series_steps)
    LEFT JOIN ({RESCALED_POINTS}) USING (bundle_id) GROUP BY bundle_id"""

EXCURSIONS = f"""
    SELECT bundle_id, series_no, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS points,
           side, max(greatest(0.5 - x, x - 9.5)) AS depth
    FROM (SELECT *, row_number() OVER (PARTITION BY bundle_id, series_no ORDER BY pos)
                 - row_number() OVER (PARTITION BY bundle_id, series_no, side ORDER BY pos) AS run
          FROM ({_SIDES}))
    WHERE side IS NOT NULL GROUP BY bundle_id, series_no, side, run"""

LOSS_CURVES = f"""
    SELECT bundle_id, pct::INT AS alpha_pct,
           count(*) FILTER (x < pct / 10 OR x > 10 - pct / 10) AS flagged,
           pow(flagged - 100, 2) AS loss
    FROM (SELECT *, unnest(range(101)) AS pct FROM ({RESCALED_POINTS})) GROUP BY bundle_id, pct"""


def _best_candidates_sql(distances_sql: str, target: str) -> str:
    """Build SQL over `(grp, distance)` rows that picks each group's candidate nearest the target count."""
    return f"""
    WITH tallies AS (SELECT grp, distance, count(*) AS n FROM ({distances_sql}) GROUP BY ALL),
    candidates AS (
        SELECT grp, (distance + lead(distance, 1, 1) OVER outwards) / 2 AS alpha,
               (sum(n) OVER outwards)::BIGINT AS flagged
        FROM tallies WINDOW outwards AS (PARTITION BY grp ORDER BY distance)
        UNION ALL SELECT DISTINCT grp, 0, 0 FROM tallies)
    FROM (SELECT *, max(flagged) OVER (PARTITION BY grp) AS points FROM candidates)
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY abs(flagged - {target}), flagged) = 1"""


def _bands_sql(group_alias: str, group_expr: str, target: str) -> str:
    distances_sql = f"SELECT {group_expr} AS grp, least(x, 10 - x) / 10 AS distance FROM ({RESCALED_POINTS})"
    return f"""
    SELECT grp AS {group_alias}, points, alpha, 10 * alpha AS low, 10 * (1 - alpha) AS high, flagged,
           pow(flagged - {target}, 2) AS loss
    FROM ({_best_candidates_sql(distances_sql, target)})"""


BUNDLE_BANDS = _bands_sql("bundle_id", "bundle_id", "100")
SHARED_BAND = _bands_sql("target", "100 * count(DISTINCT bundle_id) OVER ()", "grp")

_METRIC_DISTANCES = f"""
    SELECT {{service_id: service_id, metric: metric, lo: lo, hi: hi}} AS grp,
           least(value - lo, hi - value) / (hi - lo) AS distance
    FROM (SELECT *, min(value) OVER series AS lo, max(value) OVER series AS hi
          FROM ({LONG_READINGS}) WHERE value IS NOT NULL
          WINDOW series AS (PARTITION BY service_id, metric))
    WHERE lo < hi"""

METRIC_BANDS = f"""
    SELECT grp.service_id, grp.metric, points, alpha, grp.lo + alpha * (grp.hi - grp.lo) AS low,
           grp.hi - alpha * (grp.hi - grp.lo) AS high, flagged
    FROM ({_best_candidates_sql(_METRIC_DISTANCES, "points / 100")})"""
