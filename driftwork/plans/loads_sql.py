"""DuckDB reference queries for the load jobs, fully recomputed after every load."""

from datetime import date

from driftwork.plans.loads import LOAD_CUTOFFS
from driftwork.plans.migration_sql import STANDARD_RUN, flows_sql, history_sql

_FLOW_KEY = (
    "date_from, date_to, product_type, segment, rating_from, rating_to, mob, dpd"
)

_AFTER_EACH_LOAD = " UNION ALL ".join(
    f"SELECT *, {load_no} AS load_no FROM ({flows_sql(history_sql(STANDARD_RUN, loaded_before=cutoff))})"
    for load_no, cutoff in enumerate([*LOAD_CUTOFFS, date.max], start=1)
)

MERGED_FLOWS = f"""
    SELECT {_FLOW_KEY}, arg_max(balance, load_no) AS balance, min(load_no) AS first_load,
           max(load_no) FILTER (balance IS DISTINCT FROM earlier) AS last_load
    FROM (SELECT *, lag(balance) OVER (PARTITION BY {_FLOW_KEY} ORDER BY load_no) AS earlier
          FROM ({_AFTER_EACH_LOAD}))
    GROUP BY {_FLOW_KEY}"""

CURRENT_RATINGS = """
    SELECT loan_id, snapshot_dt, source_code, rating, loaded_at FROM risk_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_dt, source_code
        ORDER BY loaded_at DESC, rating DESC NULLS LAST) = 1"""
