"""Jobs that incrementally update stored loan tables."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from driftwork.functions.clock import utc_day_start, utc_day
from driftwork.operators import loads
from driftwork.operators.panel import (
    FLOW_KEY,
    SNAPSHOT_KEY,
    loan_moves,
    rating_history,
    sum_flows,
)
from driftwork.plans.migration import END, MAX_MOB, START, read_book
from driftwork.sources.stored import Layout, StoredTable, store_path
from driftwork.sources.tables import read_table

LOAD_CUTOFFS = (date(2022, 7, 1), date(2023, 1, 1), date(2023, 4, 3))

FLOWS_SCHEMA = """
    date_from date, date_to date, product_type string, segment int, rating_from int, rating_to int,
    mob int, dpd int, balance decimal(38,2), first_load int, last_load int"""
RATINGS_SCHEMA = "loan_id bigint, snapshot_dt date, source_code string, rating int, loaded_at timestamp"

# A regular load touches a few dates across many loans, while a correction touches a few loans.
BY_LOAN_AND_DATE = Layout(bucket_by=["loan_id"], sort_by=["snapshot_dt", "loan_id"])


def merge_late_flows(
    spark: SparkSession,
    tables: str,
    *,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
    take_rest: bool = True,
    start: date = START,
    end: date = END,
    store: str | None = None,
) -> DataFrame:
    """Incrementally update the stored rating flows from new and late-arriving snapshots.

    Batch n covers the rows loaded before the n-th cutoff and, with `take_rest`, a final batch covers
    the remaining rows. Completed batches are skipped, so a restart resumes at the incomplete one. A
    scheduled job should disable `take_rest` and append one cutoff per run.
    """
    if list(cutoffs) != sorted(cutoffs):
        raise ValueError("cutoffs must be in ascending order")
    book = read_book(spark, tables)
    table = StoredTable(
        spark, store_path(spark, store, "rating_flows"), FLOWS_SCHEMA, FLOW_KEY
    )
    periods = list(pairwise([None, *cutoffs, None] if take_rest else [None, *cutoffs]))
    for batch_id in range(table.versions.next_number(), len(periods)):
        restatement = loads.build_restatement(book, *periods[batch_id])
        with loan_moves(
            rating_history(restatement, start, end, MAX_MOB)
        ) as transitions:
            table.write(
                loads.get_flow_upserts(
                    table.read(), sum_flows(transitions), batch_id + 1
                ),
                batch_id,
            )
    return table.read()


def upsert_rating_snapshots(
    spark: SparkSession,
    tables: str,
    *,
    years: Sequence[int] = (),
    store: str | None = None,
) -> DataFrame:
    """Upsert yearly loads into a table with one current rating per loan, date and source.

    `years` filters on the year of `loaded_at` (default: all). Loads are idempotent and can run in
    any order.
    """
    ratings = read_table(spark, tables, "risk_snapshots")
    path = store_path(spark, store, "current_ratings")
    table = StoredTable(
        spark, path, RATINGS_SCHEMA, [*SNAPSHOT_KEY, "source_code"], BY_LOAN_AND_DATE
    )
    loaded_at = col("loaded_at")
    for year in years or sorted(
        ratings.agg(collect_set(F.year(utc_day(loaded_at)))).first()[0]
    ):
        since = utc_day_start(date(year, 1, 1))
        until = utc_day_start(date(year + 1, 1, 1))
        batch_df = ratings.filter((loaded_at >= since) & (loaded_at < until))
        batch_id = table.versions.next_number()
        table.write(
            loads.get_rating_upserts(
                table.lookup(batch_df, SNAPSHOT_KEY, batch_id), batch_df
            ),
            batch_id,
        )
    return table.read()
