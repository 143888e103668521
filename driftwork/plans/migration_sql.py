"""DuckDB reference queries for the migration jobs, using plain joins that fan out on duplicates."""

from datetime import date

from driftwork.operators.matrix import Run
from driftwork.plans.migration import END, STANDARD_REFRESHES, START

STANDARD_RUN = Run(1, START, END, 12)

SEGMENTED_APPLICATIONS = """
    SELECT app_id, product, sub_product, gov_support,
           CASE WHEN sub_product = 'ИЖС' THEN 0 WHEN gov_support THEN 1
                WHEN NOT gov_support THEN 2 END AS segment
    FROM applications LEFT JOIN product_map USING (product)"""

SUB_PRODUCTS = f"SELECT DISTINCT sub_product FROM ({SEGMENTED_APPLICATIONS})"

PERIOD_RATINGS = f"""
    SELECT * FROM risk_snapshots
    WHERE source_code = 'СВ ПВР' AND snapshot_dt BETWEEN '{START}' AND '{END}'"""


def history_sql(
    run: Run, by_segment: bool = False, loaded_before: date = date.max
) -> str:
    """Build SQL for a run's loan panel, using only rows loaded before the given date."""
    return f"""
    SELECT loan_id, snapshot_dt, rating,
           {"sub_product, gov_support, NULL AS" if by_segment else ""} product_type,
           segment, issue_dt,
           least(date_diff('month', issue_dt, snapshot_dt), {run.max_mob})::INT AS mob,
           least(coalesce(days_past_due, 0), 1261) AS dpd,
           sum(coalesce(due_amt, 0) + coalesce(overdue_amt, 0)) AS balance
    FROM risk_snapshots r
    JOIN loan_details d USING (loan_id, snapshot_dt)
    JOIN ({SEGMENTED_APPLICATIONS}) ON application_no = app_id::VARCHAR
    WHERE source_code = 'СВ ПВР' AND snapshot_dt BETWEEN '{run.start}' AND '{run.end}'
      AND greatest(r.loaded_at, d.loaded_at) < '{loaded_before}'
    GROUP BY ALL"""


def flows_sql(panel: str, by_loan: bool = False) -> str:
    """Build SQL for a loan panel's transition flows, either aggregated or per loan."""
    return f"""
    WITH panel AS ({panel})
    SELECT {"o.loan_id," if by_loan else ""}
           o.snapshot_dt AS date_from, d.snapshot_dt AS date_to, o.product_type, o.segment,
           o.rating AS rating_from, d.rating AS rating_to, d.mob, d.dpd, sum(d.balance) AS balance
    FROM panel o JOIN panel d
      ON d.loan_id = o.loan_id AND d.snapshot_dt = last_day(o.snapshot_dt + 1)
    GROUP BY ALL"""


def matrix(run: Run, by_segment: bool = False) -> str:
    """Build SQL for the migration matrix of a single run."""
    return f"""(
    SELECT {"segment" if by_segment else 1} AS product_code, rating_from, rating_to, mob, dpd,
           balance, balance::DOUBLE
           / sum(balance) OVER (PARTITION BY segment, rating_from, mob, dpd) AS share,
           {run.run_id}::BIGINT AS run_id, now() AS created_at, segment
    FROM (
        SELECT segment, rating_from, rating_to, mob, dpd, sum(balance) AS balance
        FROM ({flows_sql(history_sql(run, by_segment))})
        WHERE dpd < 93 AND date_to NOT IN ('2021-12-31', '2022-04-30')
          AND {"true" if by_segment else "product_type = 'ПК'"}
        GROUP BY ALL HAVING sum(balance) > 0)
    UNION ALL
    SELECT 1, 26, 26, {run.max_mob}, 1261, 1000, 1, {run.run_id}, now(),
           {0 if by_segment else "NULL"})"""


def _month_end(months_since_year_0: int) -> date:
    year, month = divmod(months_since_year_0, 12)
    return date.fromordinal(date(year, month + 1, 1).toordinal() - 1)


RATING_HISTORY = history_sql(STANDARD_RUN)
LOAN_MOVES = flows_sql(RATING_HISTORY, by_loan=True)
TRANSITION_FLOWS = flows_sql(RATING_HISTORY)
MIGRATION_MATRIX = matrix(STANDARD_RUN)
MATRIX_BY_SEGMENT = matrix(Run(2, START, END, 12), by_segment=True)

ELIGIBLE_FLOWS = f"""
    SELECT * FROM ({TRANSITION_FLOWS})
    WHERE product_type = 'ПК' AND dpd < 93 AND date_to NOT IN ('2021-12-31', '2022-04-30')"""

_LAST_REFRESHES = {run.run_id: run for run in STANDARD_REFRESHES}
REFRESHED_RUNS = " UNION ALL ".join(map(matrix, _LAST_REFRESHES.values()))

BACKFILLED_RUNS = " UNION ALL ".join(
    matrix(
        Run(int(f"{_month_end(month):%Y%m}"), _month_end(month - 12), _month_end(month))
    )
    for month in range(2022 * 12 + 9, 2023 * 12 + 7)
)

RUN_DIFFERENCES = f"""
    SELECT coalesce(o.segment, n.segment) AS segment,
           coalesce(o.rating_from, n.rating_from) AS rating_from,
           coalesce(o.rating_to, n.rating_to) AS rating_to,
           coalesce(o.mob, n.mob) AS mob, coalesce(o.dpd, n.dpd) AS dpd,
           o.balance AS old_balance, n.balance AS new_balance,
           o.share AS old_share, n.share AS new_share,
           coalesce(n.share, 0) - coalesce(o.share, 0) AS share_change,
           CASE WHEN o.run_id IS NULL THEN 'added' WHEN n.run_id IS NULL THEN 'removed'
                ELSE 'both' END AS status
    FROM {matrix(Run(1, START, date(2022, 10, 31)))} o
    FULL JOIN {matrix(Run(2, date(2022, 3, 31), END))} n
      ON o.segment IS NOT DISTINCT FROM n.segment AND o.mob = n.mob AND o.dpd = n.dpd
     AND o.rating_from IS NOT DISTINCT FROM n.rating_from
     AND o.rating_to IS NOT DISTINCT FROM n.rating_to"""

PERIOD_SHARES = f"""
    SELECT *, sum(balance) OVER origin AS total,
           balance::DOUBLE / ((sum(balance) OVER origin)::DOUBLE + 0.0001) AS share
    FROM ({TRANSITION_FLOWS}) WHERE dpd < 93
    WINDOW origin AS (PARTITION BY date_from, product_type, rating_from, dpd, mob)"""

RATING_DRIFT = f"""
    SELECT date_to, segment,
           coalesce(sum(balance) FILTER (rating_to < rating_from), 0) AS upgraded,
           coalesce(sum(balance) FILTER (rating_to = rating_from), 0) AS unchanged,
           coalesce(sum(balance) FILTER (rating_to > rating_from), 0) AS downgraded,
           sum(balance::DOUBLE * (rating_to - rating_from)) / sum(balance) AS mean_notches
    FROM ({TRANSITION_FLOWS})
    WHERE product_type = 'ПК' AND dpd < 93 AND balance > 0
      AND rating_from BETWEEN 1 AND 26 AND rating_to BETWEEN 1 AND 26
    GROUP BY ALL"""
