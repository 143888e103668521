"""DuckDB reference queries for the audit jobs."""

from driftwork.plans.migration_sql import RATING_HISTORY

TRUSTED_RATINGS = "SELECT * FROM risk_snapshots WHERE source_code = 'СВ ПВР'"
DEBT = "coalesce(due_amt, 0) + coalesce(overdue_amt, 0)"
COMBINATION_KEY = "month_begin, day_type, segment, report_day_type"

JOIN_OUTCOMES = f"""
    WITH rated AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({TRUSTED_RATINGS})),
    details AS (
        SELECT id, application_no, {DEBT} AS debt
        FROM rated JOIN loan_details USING (loan_id, snapshot_dt)),
    detailed AS (SELECT id, sum(debt) AS detail_debt FROM details GROUP BY id),
    matching AS (
        SELECT id, count(*) AS found, sum(debt) AS matched_debt
        FROM details JOIN applications ON application_no = app_id::VARCHAR GROUP BY id)
    SELECT snapshot_dt,
           CASE WHEN detail_debt IS NULL THEN 'no_details' WHEN found IS NULL THEN 'no_application'
                WHEN found = 1 THEN 'single' ELSE 'multiplied' END AS outcome,
           count(*) AS rating_rows, coalesce(sum(found), 0)::BIGINT AS matches,
           coalesce(sum(detail_debt), 0) AS detail_balance,
           coalesce(sum(matched_debt), 0) AS matched_balance
    FROM rated LEFT JOIN detailed USING (id) LEFT JOIN matching USING (id) GROUP BY ALL"""

MISSING_SNAPSHOTS = f"""
    WITH rated AS (SELECT DISTINCT loan_id, snapshot_dt AS month_end FROM ({TRUSTED_RATINGS})),
    detailed AS (SELECT DISTINCT loan_id, snapshot_dt AS month_end FROM loan_details),
    days AS (
        SELECT loan_id, unnest(generate_series(born, gone, INTERVAL 1 DAY))::DATE AS month_end
        FROM (SELECT loan_id, min(month_end) AS born, max(month_end) AS gone
              FROM (FROM rated UNION ALL FROM detailed) GROUP BY loan_id))
    SELECT loan_id, month_end, r.loan_id IS NOT NULL AS has_rating,
           d.loan_id IS NOT NULL AS has_details
    FROM days LEFT JOIN rated r USING (loan_id, month_end)
    LEFT JOIN detailed d USING (loan_id, month_end)
    WHERE month_end = last_day(month_end) AND NOT (has_rating AND has_details)"""

UNPAIRED_BALANCES = f"""
    WITH panel AS ({RATING_HISTORY}),
    dated AS (SELECT *, max(snapshot_dt) OVER (PARTITION BY loan_id) AS last_dt FROM panel)
    SELECT o.snapshot_dt, o.segment, o.rating,
           if(last_dt > last_day(o.snapshot_dt + 1), 'gap', 'exit') AS reason,
           count(DISTINCT o.loan_id) AS loans, sum(o.balance) AS balance
    FROM dated o ANTI JOIN panel d
      ON d.loan_id = o.loan_id AND d.snapshot_dt = last_day(o.snapshot_dt + 1)
    WHERE o.snapshot_dt < '2023-03-31' GROUP BY ALL"""

ROLL_RATES = f"""
    WITH states AS (
        SELECT loan_id, snapshot_dt, sum({DEBT}) AS debt, max(coalesce(days_past_due, 0)) AS dpd,
               CASE WHEN dpd <= 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2
                    WHEN dpd <= 92 THEN 3 ELSE 4 END AS band
        FROM loan_details WHERE snapshot_dt = last_day(snapshot_dt) GROUP BY loan_id, snapshot_dt)
    SELECT *, balance::DOUBLE / sum(balance) OVER (PARTITION BY date_to, band_from) AS share
    FROM (SELECT d.snapshot_dt AS date_to, o.band AS band_from, d.band AS band_to,
                 count(*) AS loans, sum(d.debt) AS balance
          FROM states o JOIN states d
            ON d.loan_id = o.loan_id AND d.snapshot_dt = last_day(o.snapshot_dt + 1)
          GROUP BY ALL HAVING balance > 0)"""

_PATHS = f"""
    SELECT loan_id, snapshot_dt AS day, max(rating) AS rating FROM ({TRUSTED_RATINGS})
    WHERE snapshot_dt = last_day(snapshot_dt) AND rating BETWEEN 1 AND 26 GROUP BY ALL"""

RATING_MOMENTUM = f"""
    WITH paths AS ({_PATHS}),
    counts AS (
        SELECT b.rating AS rating_from,
               ['up', 'none', 'down'][sign(b.rating - a.rating) + 2] AS last_move,
               count(*) AS moves, count(*) FILTER (c.rating < b.rating) AS upgrades,
               count(*) FILTER (c.rating > b.rating) AS downgrades
        FROM paths a
        JOIN paths b ON b.loan_id = a.loan_id AND b.day = last_day(a.day + 1)
        JOIN paths c ON c.loan_id = a.loan_id AND c.day = last_day(b.day + 1)
        WHERE b.rating < 26
          AND NOT list_has_any([b.day, c.day], [DATE '2021-12-31', DATE '2022-04-30'])
        GROUP BY ALL)
    SELECT *, downgrades / moves AS downgrade_rate,
           downgrade_rate * sum(moves) OVER origin / nullif(sum(downgrades) OVER origin, 0)
           AS downgrade_lift
    FROM counts WINDOW origin AS (PARTITION BY rating_from)"""

VINTAGE_CURVES = f"""
    WITH paths AS ({_PATHS}),
    issues AS (SELECT loan_id, min(issue_dt) AS issued FROM loan_details GROUP BY ALL),
    months AS (
        SELECT date_trunc('quarter', issued)::DATE AS vintage,
               date_diff('month', issued, b.day)::INT AS mob,
               count(*) AS at_risk, count(*) FILTER (b.rating = 26) AS defaults
        FROM issues JOIN paths a USING (loan_id)
        JOIN paths b ON b.loan_id = a.loan_id AND b.day = last_day(a.day + 1)
        ANTI JOIN paths d ON d.loan_id = a.loan_id AND d.day < b.day AND d.rating = 26
        WHERE mob > 0 GROUP BY ALL)
    SELECT *, defaults / at_risk AS rate,
           1 - product(1 - rate) OVER (PARTITION BY vintage ORDER BY mob) AS cumulative
    FROM months"""

COMBINATION_COUNTS = f"""
    SELECT {COMBINATION_KEY}, count(*) AS row_count FROM calibration_rows GROUP BY ALL"""

MISSING_COMBINATIONS = f"""
    SELECT DISTINCT {COMBINATION_KEY}
    FROM ({COMBINATION_COUNTS}) RIGHT JOIN expected_day_types USING ({COMBINATION_KEY})
    WHERE row_count IS NULL"""

MONTHLY_COVERAGE = f"""
    WITH combinations AS (
        SELECT month_begin, true AS wanted, row_count
        FROM (SELECT DISTINCT {COMBINATION_KEY} FROM expected_day_types)
        LEFT JOIN ({COMBINATION_COUNTS}) USING ({COMBINATION_KEY})
        UNION ALL
        SELECT month_begin, false, row_count
        FROM ({COMBINATION_COUNTS}) ANTI JOIN expected_day_types USING ({COMBINATION_KEY}))
    SELECT month_begin, count(*) FILTER (wanted) AS expected,
           count(row_count) FILTER (wanted) AS covered, expected - covered AS missing,
           count(*) FILTER (NOT wanted) AS unexpected,
           coalesce(sum(row_count) FILTER (NOT wanted), 0)::BIGINT AS unexpected_rows,
           covered / nullif(expected, 0) AS coverage
    FROM combinations GROUP BY month_begin"""
