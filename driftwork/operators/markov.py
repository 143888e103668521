"""Markov chain forecasts based on monthly rating transition matrices.

Spark aggregates the loan book by rating, so NumPy only handles one 26-by-26 matrix per segment and
loan age, regardless of the number of loans.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from driftwork.functions.credit import DEFAULT_RATING, MONEY, money_sum, is_valid_rating
from driftwork.operators.matrix import (
    is_absorbing_row,
    filter_on_scale_moves,
    pool_transitions,
)
from driftwork.operators.relational import join_null_safe

RATINGS = np.arange(1, DEFAULT_RATING + 1)


def rating_matrix(cells: DataFrame) -> DataFrame:
    """Build a dense transition matrix per segment. Default and unobserved ratings are absorbing."""
    rating_scale = sequence(lit(1), lit(DEFAULT_RATING))
    cell_key = col("rating_from") * DEFAULT_RATING + col("rating_to")
    dense = (
        pool_transitions(
            filter_on_scale_moves(cells), ["segment", "rating_from", "rating_to"]
        )
        .groupBy("segment")
        .agg(
            map_from_entries(collect_list(struct(cell_key, "balance"))).alias(
                "balances"
            )
        )
        .withColumn("rating_from", explode(rating_scale))
        .withColumn("rating_to", explode(rating_scale))
        .withColumn(
            "balance",
            coalesce(try_element_at("balances", cell_key), lit(0)).cast(MONEY),
        )
        .drop("balances")
    )
    row_total = (
        F.sum("balance")
        .over(Window.partitionBy("segment", "rating_from"))
        .cast("double")
    )
    is_absorbing = (row_total == 0) | (col("rating_from") == DEFAULT_RATING)
    diagonal = (col("rating_from") == col("rating_to")).cast("double")
    return dense.withColumn(
        "probability",
        when(is_absorbing, diagonal).otherwise(col("balance") / row_total),
    )


def _transition_matrix(cells: pd.DataFrame, weight_col: str) -> np.ndarray:
    weights = np.zeros((DEFAULT_RATING, DEFAULT_RATING))
    weights[cells["rating_from"] - 1, cells["rating_to"] - 1] = cells[weight_col]
    weights[-1] = 0
    weights += np.diag(weights.sum(axis=1) == 0)
    return weights / weights.sum(axis=1, keepdims=True)


def horizon_matrices(monthly_matrix: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute n-month transition probabilities from a `rating_matrix` for each horizon."""

    def compute_matrix_powers(cells: pd.DataFrame) -> pd.DataFrame:
        matrix = _transition_matrix(cells, "probability")
        powers = [np.eye(DEFAULT_RATING)]
        for _ in range(max(horizons)):
            powers.append(powers[-1] @ matrix)
        indices = cells["rating_from"] - 1, cells["rating_to"] - 1
        return pd.concat(
            cells.assign(months=n, probability=powers[n][indices]) for n in horizons
        )

    schema = (
        "segment int, months int, rating_from int, rating_to int, probability double"
    )
    return (
        monthly_matrix.drop("balance")
        .groupBy("segment")
        .applyInPandas(compute_matrix_powers, schema)
    )


def absorption_stats(monthly_matrix: DataFrame) -> DataFrame:
    """Compute each rating's probability of eventual default and expected months to default.

    The expected months are conditional on defaulting.
    """

    def solve_absorption(cells: pd.DataFrame) -> pd.DataFrame:
        matrix = _transition_matrix(cells, "probability")
        reaches_default = np.linalg.matrix_power(matrix > 0, DEFAULT_RATING)[:-1, -1]
        at_risk_states = np.flatnonzero(reaches_default)
        # Sum the exit probabilities to get the diagonal, which is more accurate than 1 - P[i, i].
        exit_probs = matrix - np.diag(matrix.diagonal())
        outflow = (np.diag(exit_probs.sum(axis=1)) - exit_probs)[
            np.ix_(at_risk_states, at_risk_states)
        ]
        default_probs = np.linalg.solve(outflow, matrix[at_risk_states, -1])
        result = pd.DataFrame(
            {"rating": RATINGS[:-1], "probability": 0.0, "months": np.nan}
        )
        result.loc[at_risk_states, "probability"] = np.minimum(default_probs, 1)
        result.loc[at_risk_states, "months"] = (
            np.linalg.solve(outflow, default_probs) / default_probs
        )
        return result.assign(segment=cells["segment"].iloc[0])

    schema = "segment int, rating int, probability double, months double"
    return (
        monthly_matrix.drop("balance")
        .groupBy("segment")
        .applyInPandas(solve_absorption, schema)
    )


def _cells_by_age(cells: DataFrame) -> DataFrame:
    pooled = pool_transitions(
        filter_on_scale_moves(cells), ["segment", "mob", "rating_from", "rating_to"]
    )
    return pooled.withColumn("balance", col("balance").cast("double"))


def _transition_matrices_by_age(cells: pd.DataFrame) -> Mapping[int, np.ndarray]:
    matrices = {
        mob: _transition_matrix(rows, "balance") for mob, rows in cells.groupby("mob")
    }
    return defaultdict(lambda: np.eye(DEFAULT_RATING), matrices)


def _project_amounts(
    amounts: np.ndarray,
    matrices: Mapping[int, np.ndarray],
    mob: int,
    max_mob: int,
    months: int,
) -> Iterator[np.ndarray]:
    """Yield the amounts by rating at month 0 and after each subsequent month."""
    yield amounts
    for month in range(1, months + 1):
        amounts = amounts @ matrices[min(mob + month, max_mob)]
        yield amounts


def _exposures(portfolio: DataFrame) -> DataFrame:
    return portfolio.where(is_valid_rating("rating") & (col("balance") > 0))


def balance_forecast(
    portfolio: DataFrame, cells: DataFrame, max_mob: int, months: int
) -> DataFrame:
    """Forecast balances by month, segment and rating, assuming no repayments or new lending."""

    def forecast_segment(
        opening_balances: pd.DataFrame, transitions: pd.DataFrame
    ) -> pd.DataFrame:
        if opening_balances.empty:
            return pd.DataFrame()
        matrices = _transition_matrices_by_age(transitions)
        balances = np.zeros((months + 1, DEFAULT_RATING))
        for mob, cohort in opening_balances.groupby("mob"):
            amounts = np.bincount(
                cohort["rating"] - 1, cohort["amount"], DEFAULT_RATING
            )
            balances += list(_project_amounts(amounts, matrices, mob, max_mob, months))
        axes = {"month_no": range(months + 1), "rating": RATINGS}
        grid = pd.MultiIndex.from_product(axes.values(), names=list(axes))
        return grid.to_frame(index=False).assign(
            segment=opening_balances["segment"].iloc[0], balance=balances.ravel()
        )

    cohorts = (
        _exposures(portfolio)
        .groupBy("segment", "mob", "rating")
        .agg(F.sum("balance").cast("double").alias("amount"))
    )
    return (
        cohorts.groupBy("segment")
        .cogroup(_cells_by_age(cells).groupBy("segment"))
        .applyInPandas(
            forecast_segment, "month_no int, segment int, rating int, balance double"
        )
    )


def default_outlook(
    portfolio: DataFrame, cells: DataFrame, max_mob: int, horizons: Sequence[int]
) -> DataFrame:
    """Return each loan's balance and expected defaulted amount per horizon (`default_<months>`)."""

    def compute_default_probs(transitions: pd.DataFrame) -> pd.DataFrame:
        matrices = _transition_matrices_by_age(transitions)
        months = max(horizons)
        frames = []
        # Other starting ages reach no observed transition within the horizon and keep their rating.
        for mob in {age - offset for age in matrices for offset in range(months + 1)}:
            projections = list(
                _project_amounts(np.eye(DEFAULT_RATING), matrices, mob, max_mob, months)
            )
            prob_cols = {f"chance_{n}": projections[n][:, -1] for n in horizons}
            frames.append(pd.DataFrame({"mob": mob, "rating": RATINGS, **prob_cols}))
        return pd.concat(frames).assign(segment=transitions["segment"].iloc[0])

    schema = "segment int, mob int, rating int" + "".join(
        f", chance_{n} double" for n in horizons
    )
    lookup = (
        _cells_by_age(cells)
        .groupBy("segment")
        .applyInPandas(compute_default_probs, schema)
    )
    in_default = (col("rating") == DEFAULT_RATING).cast("double")
    expected_defaults = [
        F.sum(col("balance") * coalesce(f"chance_{n}", in_default)).alias(
            f"default_{n}"
        )
        for n in horizons
    ]
    return (
        join_null_safe(
            _exposures(portfolio), lookup, ["segment", "mob", "rating"], "left"
        )
        .groupBy("loan_id")
        .agg(money_sum("balance").alias("balance"), *expected_defaults)
    )


def default_curves(runs: DataFrame, months: int) -> DataFrame:
    """Compute a new loan's cumulative default probability by run, segment, rating and month.

    Each stored run's months-on-book cap is taken from its absorbing row.
    """

    def compute_curves(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        run_id, segment, max_mob = key
        matrices = _transition_matrices_by_age(
            cells.dropna(subset="balance").astype(dict.fromkeys(rating_cols, int))
        )
        _, *projections = _project_amounts(
            np.eye(DEFAULT_RATING)[:-1], matrices, 0, max_mob, months
        )
        axes = {"month_no": range(1, months + 1), "rating": RATINGS[:-1]}
        grid = pd.MultiIndex.from_product(axes.values(), names=list(axes)).to_frame(
            index=False
        )
        default_probs = np.minimum(np.array(projections)[..., -1].ravel(), 1)
        return grid.assign(
            run_id=run_id, segment=segment, default_probability=default_probs
        )

    rating_cols = ["rating_from", "rating_to"]
    curve_keys = ["run_id", "segment", "max_mob"]
    mob_caps = (
        runs.where(is_absorbing_row())
        .groupBy("run_id")
        .agg(F.max("mob").alias("max_mob"))
    )
    balance = F.sum(
        when(
            is_valid_rating("rating_from") & is_valid_rating("rating_to"),
            col("balance"),
        )
    )
    schema = "run_id bigint, segment int, rating int, month_no int, default_probability double"
    return (
        runs.join(mob_caps, "run_id")
        .groupBy(*curve_keys, "mob", *rating_cols)
        .agg(balance.cast("double").alias("balance"))
        .groupBy(*curve_keys)
        .applyInPandas(compute_curves, schema)
    )
