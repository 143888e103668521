"""DuckDB reference queries for the move and track jobs that do not require a linear solver."""

FITTED_SEGMENTS = """
    WITH shortfalls AS (
        SELECT DISTINCT *, duration AS d, x1 - x0 - v0 * d - a0 * d * d / 2 AS p,
               (v1 - v0 - a0 * d) * d AS q, (a1 - a0) * d * d AS r
        FROM axis_moves WHERE isfinite(x0 + v0 + a0 + x1 + v1 + a1 + duration) AND duration > 0)
    SELECT move_id, x0 AS c0, v0 AS c1, a0 / 2 AS c2, (10 * p - 4 * q + r / 2) / d ** 3 AS c3,
           (7 * q - 15 * p - r) / d ** 4 AS c4, (6 * p - 3 * q + r / 2) / d ** 5 AS c5,
           36 * c3 * c3 * d + 144 * c3 * c4 * d ** 2 + (192 * c4 * c4 + 240 * c3 * c5) * d ** 3
           + 720 * c4 * c5 * d ** 4 + 720 * c5 * c5 * d ** 5 AS cost
    FROM shortfalls"""

SEGMENT_SAMPLES = f"""
    SELECT move_id, sample_no, duration * sample_no / n AS t,
           c0 + c1 * t + c2 * t ** 2 + c3 * t ** 3 + c4 * t ** 4 + c5 * t ** 5 AS position,
           c1 + 2 * c2 * t + 3 * c3 * t ** 2 + 4 * c4 * t ** 3 + 5 * c5 * t ** 4 AS velocity,
           2 * c2 + 6 * c3 * t + 12 * c4 * t ** 2 + 20 * c5 * t ** 3 AS acceleration,
           6 * c3 + 24 * c4 * t + 60 * c5 * t ** 2 AS jerk
    FROM (SELECT *, floor(duration * frequency)::BIGINT + 1 AS n, unnest(range(1, n)) AS sample_no
          FROM ({FITTED_SEGMENTS}) JOIN (SELECT DISTINCT * FROM axis_moves) USING (move_id)
          WHERE isfinite(frequency) AND frequency > 0)"""

EASED_SAMPLES = """
    WITH samples AS (
        SELECT *, x1 - x0 AS d, floor(d / mean_velocity * frequency)::BIGINT AS n,
               unnest(range(1, n)) AS sample_no
        FROM (SELECT DISTINCT * FROM axis_moves)
        WHERE isfinite(x0 + x1 + mean_velocity + frequency)
          AND mean_velocity <> 0 AND frequency > 0)
    SELECT move_id, sample_no, sample_no / frequency AS t,
           x0 + d * (10 * u ** 3 - 15 * u ** 4 + 6 * u ** 5) AS position,
           30 * d * u ** 2 * (1 - u) ** 2 * frequency / n AS velocity
    FROM (SELECT *, sample_no / n AS u FROM samples)"""


def _is_vector_sql(column: str) -> str:
    return f"len({column}) = dims AND len([c FOR c IN {column} IF isfinite(c)]) = dims"


TRACK_STATUSES = f"""
    WITH ordered AS (
        SELECT *, lag(t) OVER (track ORDER BY seq) AS earlier, max(len(pos)) OVER track AS dims,
               seq = min(seq) OVER track AS opens, seq = max(seq) OVER track AS closes
        FROM (SELECT DISTINCT * FROM track_points) WINDOW track AS (PARTITION BY track_id)),
    judged AS (
        SELECT track_id, count(*) AS points, max(dims)::INT AS width,
               max(t) FILTER (closes) - max(t) FILTER (opens) AS span,
               CASE WHEN points < 2 THEN 'too_short'
                    WHEN count(*) FILTER (dims > 0 AND {_is_vector_sql("pos")}) < points
                         THEN 'bad_position'
                    WHEN NOT bool_and({_is_vector_sql("vel")} AND {_is_vector_sql("acc")})
                         FILTER (opens OR closes) THEN 'bad_end_state'
                    WHEN count(*) FILTER (isfinite(t) AND (opens OR t > earlier)) = points
                         THEN 'timed'
                    WHEN count(t) = 2 AND isfinite(span) AND span > 0 THEN 'untimed'
                    ELSE 'bad_time' END AS status
        FROM ordered GROUP BY track_id)
    SELECT track_id, points, status, if(status IN ('timed', 'untimed'), width, NULL) AS dims,
           if(status IN ('timed', 'untimed'), span, NULL) AS duration
    FROM judged"""
