"""DuckDB reference queries for the forecast jobs, iterating one month at a time."""

from driftwork.plans.migration_sql import (
    ELIGIBLE_FLOWS,
    MIGRATION_MATRIX,
    RATING_HISTORY,
)

_ON_SCALE = "rating_from BETWEEN 1 AND 26 AND rating_to BETWEEN 1 AND 26"
_CELLS = f"SELECT * FROM {MIGRATION_MATRIX} WHERE dpd < 93 AND {_ON_SCALE}"
_CLOSING = f"""
    SELECT * FROM ({RATING_HISTORY}) WHERE snapshot_dt = '2023-03-31' AND product_type = 'ПК'"""

RATING_MATRIX = f"""
    WITH pooled AS (
        SELECT segment, rating_from, rating_to, sum(balance) AS balance
        FROM ({_CELLS}) GROUP BY ALL),
    dense AS (
        SELECT s.segment, i::INT AS rating_from, j::INT AS rating_to,
               coalesce(balance, 0) AS balance
        FROM (SELECT *, unnest(range(1, 27)) AS j
              FROM (SELECT DISTINCT segment, unnest(range(1, 27)) AS i FROM pooled)) s
        LEFT JOIN pooled p
          ON p.segment IS NOT DISTINCT FROM s.segment AND rating_from = i AND rating_to = j)
    SELECT *, CASE WHEN rating_from = 26 OR sum(balance) OVER origin = 0
                   THEN (rating_from = rating_to)::DOUBLE
                   ELSE balance::DOUBLE / sum(balance) OVER origin END AS probability
    FROM dense WINDOW origin AS (PARTITION BY segment, rating_from)"""

HORIZON_MATRICES = f"""
    WITH RECURSIVE monthly AS MATERIALIZED ({RATING_MATRIX}),
    powers AS (
        SELECT segment, 1 AS months, rating_from, rating_to, probability FROM monthly
        UNION ALL
        SELECT p.segment, months + 1, p.rating_from, m.rating_to, sum(p.probability * m.probability)
        FROM powers p JOIN monthly m
          ON m.segment IS NOT DISTINCT FROM p.segment AND m.rating_from = p.rating_to
        WHERE months < 60 GROUP BY ALL)
    SELECT * FROM powers WHERE months IN (3, 6, 12, 24, 36, 60)"""

# `paths` holds the probability of each rating by month for every initial state in `opening`.
_AGEING = f"""
    WITH RECURSIVE opening AS MATERIALIZED (
        SELECT * FROM ({_CLOSING}) WHERE rating BETWEEN 1 AND 26 AND balance > 0),
    steps AS MATERIALIZED (
        SELECT segment, mob, rating_from, rating_to, sum(balance)::DOUBLE
               / sum(sum(balance)) OVER (PARTITION BY segment, mob, rating_from) AS part
        FROM ({_CELLS}) WHERE rating_from < 26 GROUP BY segment, mob, rating_from, rating_to),
    paths AS (
        SELECT DISTINCT segment, mob, rating AS origin, 0 AS month_no, rating, 1::DOUBLE AS chance
        FROM opening
        UNION ALL
        SELECT p.segment, p.mob, origin, month_no + 1, coalesce(rating_to, rating),
               sum(chance * coalesce(part, 1))
        FROM paths p LEFT JOIN steps s
          ON s.segment IS NOT DISTINCT FROM p.segment AND rating_from = rating
         AND s.mob = least(p.mob + month_no + 1, 12)
        WHERE month_no < 36 GROUP BY ALL),
    amounts AS (
        SELECT loan_id, o.segment, month_no, p.rating, balance, balance * chance AS amount
        FROM opening o JOIN paths p
          ON p.segment IS NOT DISTINCT FROM o.segment AND p.mob = o.mob AND origin = o.rating)"""

BALANCE_FORECAST = f"""{_AGEING}
    SELECT month_no, segment, rating::INT AS rating, sum(amount) AS balance
    FROM (SELECT month_no, segment, rating, amount FROM amounts
          UNION ALL SELECT DISTINCT month_no, segment, unnest(range(1, 27)), 0 FROM paths)
    WHERE month_no <= 24 GROUP BY ALL"""

DEFAULT_OUTLOOK = f"""{_AGEING}
    SELECT loan_id, sum(balance) FILTER (month_no = 0) AS balance,
           coalesce(sum(amount) FILTER (month_no = 12 AND rating = 26), 0) AS default_12,
           coalesce(sum(amount) FILTER (month_no = 36 AND rating = 26), 0) AS default_36
    FROM amounts GROUP BY ALL"""

UNCOVERED_PORTFOLIO = f"""
    SELECT c.segment, rating, least(c.mob + 1, 12) AS next_mob,
           count(DISTINCT loan_id) AS loans, sum(c.balance) AS balance
    FROM ({_CLOSING}) c ANTI JOIN {MIGRATION_MATRIX} m
      ON m.segment IS NOT DISTINCT FROM c.segment AND rating_from IS NOT DISTINCT FROM rating
     AND m.mob = least(c.mob + 1, 12)
    GROUP BY ALL"""

BACKTEST = f"""
    WITH moves AS (SELECT * FROM ({ELIGIBLE_FLOWS}) WHERE balance > 0 AND {_ON_SCALE}),
    shares AS (
        SELECT segment, rating_from, rating_to, sum(balance)::DOUBLE
               / sum(sum(balance)) OVER (PARTITION BY segment, rating_from) AS part
        FROM moves WHERE date_to <= '2022-09-30' GROUP BY segment, rating_from, rating_to),
    figures AS (
        SELECT date_to, m.segment, coalesce(s.rating_to, m.rating_from) AS rating,
               balance * coalesce(part, 1) AS predicted, 0 AS actual
        FROM moves m LEFT JOIN shares s
          ON s.segment IS NOT DISTINCT FROM m.segment AND s.rating_from = m.rating_from
        UNION ALL SELECT date_to, segment, rating_to, 0, balance FROM moves)
    SELECT date_to, segment, rating, sum(predicted) AS predicted, sum(actual) AS actual
    FROM figures WHERE date_to > '2022-09-30' GROUP BY ALL"""
