"""Confidence intervals for transition matrix shares using a loan-level Poisson bootstrap.

A loan's monthly observations are not independent, so all its transitions share one weight per
replicate. The weight comes from a hash of the loan, the replicate and the seed, so it is consistent
across tasks without a weights table (Chamandy et al., "Estimating Uncertainty for Massive Data
Streams", 2012). Each task pre-aggregates its loans into one vector of replicates per cell.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from driftwork.functions.credit import money_sum
from driftwork.operators.matrix import MATRIX_ROW_KEY
from driftwork.operators.panel import CELL_KEY
from driftwork.operators.relational import normalize_shares, estimate_task_count
from driftwork.sources.folders import materialize

# Salt a cell's loans across up to this many tasks. This does not affect the result.
TASKS_PER_CELL = 64

# Poisson(1) CDF, scaled to the range of a 53-bit random integer.
POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**53 / math.e / math.factorial(k) for k in range(18)]
).astype(np.uint64)

# The increment and the two shift-and-multiply steps of the SplitMix64 generator.
SPLITMIX_STEP = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

# Resampling groups contain complete matrix rows, across all days-past-due values.
ORIGIN_KEYS = ["segment", "rating_from", "mob"]

INTERVALS_SCHEMA = """
    segment int, rating_from int, rating_to int, mob int, dpd int, loans bigint,
    balance decimal(38,2), share double, share_low double, share_high double, std_error double,
    replicates int"""


def loan_weights(hashes: np.ndarray, num_replicates: int) -> np.ndarray:
    """Derive a Poisson weight for each loan and replicate from the loans' 64-bit hashes."""
    bits = hashes.view(np.uint64)[:, None] + SPLITMIX_STEP * np.arange(
        num_replicates, dtype=np.uint64
    )
    for shift, multiplier in SPLITMIX_MIXERS:
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    return np.searchsorted(POISSON_CDF_THRESHOLDS, bits >> 11)


def _sum_runs(cells: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    return cells[run_starts], np.add.reduceat(vectors, run_starts)


def _cells_with_draws(
    transitions: DataFrame, num_replicates: int, seed: int
) -> DataFrame:
    """Return positive-balance cells with `draws`, the concatenated per-task replicate balances."""

    def bootstrap_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = []
        for batch in batches:
            cell, loan_hash, amount = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            partial_sums.append(
                _sum_runs(
                    cell, amount[:, None] * loan_weights(loan_hash, num_replicates)
                )
            )
        if partial_sums:
            cell, draws = _sum_runs(
                *map(np.concatenate, zip(*partial_sums, strict=True))
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(len(cell) + 1) * num_replicates, draws.ravel()
            )
            yield pa.record_batch({"cell": cell, "draws": vectors})

    loans = materialize(
        transitions.groupBy(*CELL_KEY, "loan_id").agg(F.sum("balance").alias("balance"))
    )
    cell = to_json(array(*CELL_KEY)).alias("cell")
    draws = (
        loans.repartition(
            estimate_task_count(transitions),
            *CELL_KEY,
            pmod(F.hash("loan_id"), TASKS_PER_CELL)
        )
        .sortWithinPartitions(*CELL_KEY)
        .select(cell, xxhash64("loan_id", lit(seed)), col("balance").cast("double"))
        .toDF("cell", "loan", "amount")
        .mapInArrow(bootstrap_partition, "cell string, draws array<double>")
        .groupBy("cell")
        .agg(flatten(collect_list("draws")).alias("draws"))
    )
    totals = loans.groupBy(*CELL_KEY, cell).agg(
        count("*").alias("loans"), money_sum("balance").alias("balance")
    )
    cells = (
        totals.where(col("balance") > 0).join(draws.hint("merge"), "cell").drop("cell")
    )
    return cells.repartition(estimate_task_count(transitions), *ORIGIN_KEYS)


def share_intervals(
    transitions: DataFrame,
    num_replicates: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each cell's share, its standard error and a percentile interval containing the share.

    `transitions` holds the eligible transitions, each with its `loan_id`. A replicate containing a
    cell's matrix row but not the cell contributes a share of 0. Replicates missing the row are
    excluded, and the `replicates` column reports how many were used.
    """
    if num_replicates < 2 or not 0 < confidence < 1:
        raise ValueError("need at least 2 replicates and a confidence between 0 and 1")

    def compute_intervals(cells: pd.DataFrame) -> pd.DataFrame:
        partial_sums = (
            draws.reshape(-1, num_replicates) for draws in cells.pop("draws")
        )
        balances = np.maximum([vectors.sum(axis=0) for vectors in partial_sums], 0)
        row_totals = (
            pd.DataFrame(balances).groupby(cells["dpd"]).transform("sum").to_numpy()
        )
        shares = np.sort(balances / np.where(row_totals > 0, row_totals, np.nan))
        num_valid = (row_totals > 0).sum(axis=1)
        share = cells["share"].to_numpy()
        tail_index = ((num_valid - 1) * (1 - confidence) / 2).astype(int)
        sum_of_squares = pd.Series(np.nansum((shares - share[:, None]) ** 2, axis=1))
        return cells.assign(
            share_low=np.fmin(shares[cells.index, tail_index], share),
            share_high=np.fmax(shares[cells.index, num_valid - 1 - tail_index], share),
            std_error=np.sqrt(sum_of_squares / num_valid),
            replicates=num_valid,
        )

    cells = normalize_shares(
        _cells_with_draws(transitions, num_replicates, seed), MATRIX_ROW_KEY
    )
    return cells.groupBy(*ORIGIN_KEYS).applyInPandas(
        compute_intervals, INTERVALS_SCHEMA
    )
