"""Incremental updates to the stored loan tables from new and late-arriving rows."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from driftwork.functions.clock import utc_day_start
from driftwork.functions.credit import next_period_end, previous_period_end
from driftwork.operators.panel import FLOW_KEY, SNAPSHOT_KEY, LoanBook
from driftwork.operators.relational import join_null_safe
from driftwork.sources.folders import materialize


def _loaded_before(cutoff: date | None, default: bool) -> Column:
    return lit(default) if cutoff is None else col("loaded_at") < utc_day_start(cutoff)


def build_restatement(
    book: LoanBook, since: date | None, until: date | None
) -> LoanBook:
    """Build a loan book whose flows are the delta caused by rows loaded in [`since`, `until`).

    It contains only the affected loans and the months around the affected dates. Each loan appears
    as two loans: its current state, and a reversal of its previous state with negated amounts.
    Flows are linear in amounts, so anything the load did not change cancels out.
    """
    known_before = _loaded_before(since, False)
    known_now = _loaded_before(until, True)
    all_records = book.risk_snapshots.unionByName(
        book.loan_details, allowMissingColumns=True
    )
    affected_loans = materialize(
        all_records.filter(known_now & ~known_before)
        .groupBy("loan_id")
        .agg(
            previous_period_end(F.min("snapshot_dt")).alias("first_dt"),
            next_period_end(F.max("snapshot_dt")).alias("last_dt"),
        )
    )

    def build_signed_entries(df: DataFrame) -> DataFrame:
        signs = when(known_before, lit([1, -1])).otherwise(lit([1]))
        return (
            df.filter(known_now)
            .join(affected_loans, "loan_id")
            .filter(col("snapshot_dt").between(col("first_dt"), col("last_dt")))
            .withColumn("sign", explode(signs))
            .withColumn("loan_id", struct("loan_id", "sign"))
        )

    signed_amounts = {
        name: col(name) * col("sign") for name in ("due_amt", "overdue_amt")
    }
    return replace(
        book,
        risk_snapshots=build_signed_entries(book.risk_snapshots),
        loan_details=build_signed_entries(book.loan_details).withColumns(
            signed_amounts
        ),
    )


def get_flow_upserts(
    existing: DataFrame, changes: DataFrame, load_id: int
) -> DataFrame:
    """Return the flows that a load inserts or whose balance it changes, with their new values."""
    is_new = col("first_load").isNull()
    return (
        join_null_safe(
            changes.withColumnRenamed("balance", "change"), existing, FLOW_KEY, "left"
        )
        .filter(is_new | (col("change") != 0))
        .select(
            *FLOW_KEY,
            (coalesce("balance", lit(0)) + col("change")).alias("balance"),
            coalesce("first_load", lit(load_id)).alias("first_load"),
            lit(load_id).alias("last_load"),
        )
    )


def get_rating_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ratings that are new or supersede the stored one per loan, date and source.

    The latest `loaded_at` takes precedence, then the highest rating, with nulls ranked lowest. This
    ordering makes loads idempotent and lets them be applied in any order.
    """
    keys = [*SNAPSHOT_KEY, "source_code"]
    version = struct("loaded_at", "rating")
    latest_incoming = incoming.groupBy(*keys).agg(F.max(version).alias("best"))
    return (
        join_null_safe(
            latest_incoming, existing.select(*keys, version.alias("held")), keys, "left"
        )
        .filter(col("held").isNull() | (col("best") > col("held")))
        .select(*keys, "best.rating", "best.loaded_at")
    )
