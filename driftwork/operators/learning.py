"""MLlib classifier training and model selection with time-series cross-validation.

*Examples* are rows with feature columns and a boolean `label`.
"""

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product
from typing import Any, Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    percentile,
    pmod,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from driftwork.functions.numbers import squared, total
from driftwork.operators.scoring import Classifier, LinearClassifier
from driftwork.sources.folders import materialize

FAMILIES = {
    "logistic": LogisticRegression,
    "forest": RandomForestClassifier,
    "boosting": GBTClassifier,
}

PARALLEL_FITS = 10
BLEND_ROUNDS = 10

# Approximate cap on training examples per fit. Validation and scoring always use all rows.
MAX_EXAMPLES = 2_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Labeled feature vectors, materialized to a scratch table for reuse across fits."""

    assembler: VectorAssembler
    vectors: DataFrame

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Build a training set, downsampling by row hash to about `max_examples` if needed.

        One all-zero example per class acts as a prior, so a fit is defined even when the input has
        a single class or is empty.
        """
        hash_bucket = pmod(xxhash64(*examples.columns), lit(max(examples.count(), 1)))
        sampled = examples.filter(hash_bucket < max_examples).select(
            *feature_cols, col("label").cast("long")
        )
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            *(lit(0.0).alias(name) for name in feature_cols), col("id").alias("label")
        )
        assembler = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features", handleInvalid="keep"
        )
        vectors = assembler.transform(sampled.unionByName(prior)).select(
            "features", "label"
        )
        return cls(assembler, materialize(vectors))


@dataclass(frozen=True)
class Candidate:
    """A model family with its MLlib hyperparameters."""

    family: str
    settings: Mapping[str, Any]

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        """Fit the model and bundle it with its assembler to preserve the feature order."""
        model = FAMILIES[self.family](**self.settings).fit(training_set.vectors)
        return PipelineModel([training_set.assembler, model])


LOGISTIC = Candidate("logistic", {"regParam": 0.001, "maxIter": 40, "tol": 1e-4})


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the positive-class probability as `output_col`; null if any feature is null."""
    is_complete = total(map(col, model.stages[0].getInputCols())).isNotNull()
    probability = when(is_complete, vector_to_array("probability")[1])
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def _with_model_probabilities(
    df: DataFrame, models: Sequence[PipelineModel]
) -> tuple[DataFrame, list[str]]:
    prob_cols = [f"_vote_{i}" for i in range(len(models))]
    for name, model in zip(prob_cols, models, strict=True):
        df = with_probability(df, model, name)
    return df, prob_cols


@dataclass(frozen=True)
class Blend:
    """A weighted-average ensemble of one or more fitted models. The weights sum to 1."""

    members: Sequence[PipelineModel]
    weights: Sequence[float]

    def score_rows(self, features: DataFrame) -> DataFrame:
        """Add the ensemble's `score`; null if any feature is null."""
        predictions, prob_cols = _with_model_probabilities(features, self.members)
        mean = total(
            col(name) * weight
            for name, weight in zip(prob_cols, self.weights, strict=True)
        )
        return predictions.withColumn(
            "score", when(mean > 1, 1.0).otherwise(mean)
        ).drop(*prob_cols)


def as_linear(classifier: Classifier) -> LinearClassifier:
    """Convert a single logistic model to a `LinearClassifier`. Raises ValueError for any other."""
    if isinstance(classifier, LinearClassifier):
        return classifier
    if isinstance(classifier, Blend) and len(classifier.members) == 1:
        assembler, model = classifier.members[0].stages
        if isinstance(model, LogisticRegressionModel):
            weights = zip(
                assembler.getInputCols(), model.coefficients.tolist(), strict=True
            )
            return LinearClassifier(dict(weights), model.intercept)
    raise ValueError("only the score of a single logistic model is a sum of parts")


def _fit_in_parallel(
    tasks: Iterable[tuple[TrainingSet, Candidate]],
) -> list[PipelineModel]:
    """Fit models concurrently, since one fit's many short stages leave most of the cluster idle."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(lambda task: task[1].fit(task[0]), tasks))


def cross_validate(
    examples: DataFrame,
    feature_cols: Sequence[str],
    candidates: Sequence[Candidate],
    num_folds: int,
    max_examples: int = MAX_EXAMPLES,
) -> np.ndarray | None:
    """Return the mean product of out-of-fold errors for each pair of candidates.

    Uses an expanding window: examples are split into `num_folds + 1` parts by `tick`, and each part
    after the first is predicted from all earlier parts. Given the resulting matrix M, a blend with
    weights w has mean squared error w'Mw. Returns None if no fold can be formed.
    """
    tick = col("tick")
    quantiles = [i / (num_folds + 1) for i in range(1, num_folds + 2)]
    cutoffs = examples.agg(percentile(tick, quantiles)).first()[0]
    if cutoffs is None or cutoffs[0] == cutoffs[-1]:
        return None

    train_splits = (examples.filter(tick <= cutoff) for cutoff in cutoffs[:-1])
    training_sets = [
        TrainingSet.of(split, feature_cols, max_examples) for split in train_splits
    ]
    models = iter(_fit_in_parallel(product(training_sets, candidates)))
    fold_predictions = []
    for start, end in pairwise(cutoffs):
        fold_models = [next(models) for _ in candidates]
        predictions, prob_cols = _with_model_probabilities(
            examples.filter((tick > start) & (tick <= end)), fold_models
        )
        fold_predictions.append(predictions)
    errors = [col(name) - col("label").cast("double") for name in prob_cols]
    error_products = (avg(left * right) for left, right in product(errors, repeat=2))
    return np.reshape(
        reduce(DataFrame.union, fold_predictions).agg(*error_products).first(),
        (len(errors), -1),
    )


def blend_weights(error_products: np.ndarray) -> np.ndarray:
    """Choose weights by greedy ensemble selection with replacement (Caruana et al., 2004).

    The blend's validation error is never worse than that of the best single candidate.
    """
    unit_vectors = np.eye(len(error_products))
    counts = np.zeros(len(unit_vectors))
    weight_history = []
    for ensemble_size in range(1, BLEND_ROUNDS + 1):
        counts = min(counts + unit_vectors, key=lambda w: w @ error_products @ w)
        weight_history.append(counts / ensemble_size)
    return min(weight_history, key=lambda w: w @ error_products @ w)


def fit_blend(
    training_set: TrainingSet, candidates: Sequence[Candidate], weights: Sequence[float]
) -> Blend:
    """Fit the candidates with non-zero weights and combine them into a `Blend`."""
    tasks = [
        (training_set, candidate)
        for candidate, weight in zip(candidates, weights, strict=True)
        if weight
    ]
    return Blend(
        _fit_in_parallel(tasks), [float(weight) for weight in weights if weight]
    )


def evaluate_scores(predictions: DataFrame, by: str) -> DataFrame:
    """Compute the `examples` count, mean squared error `mse` and exact ROC `auc` per `by` group.

    Distinct scores are range-partitioned. Concordant pairs are counted within each partition, then
    across partitions using one summary row each.
    """
    label = col("label")
    positives = col("hits")
    negatives = col("others")
    score_stats = predictions.groupBy(by, "score").agg(
        count_if(label).alias("hits"),
        count_if(~label).alias("others"),
        F.sum(squared(col("score") - label.cast("double"))).alias("error"),
    )
    partitioned = materialize(
        score_stats.repartitionByRange(by, "score").withColumn(
            "range", spark_partition_id()
        )
    )

    def merge_stats(
        partial_stats: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        negatives_below = (
            F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy(order_col))
            - negatives
        )
        pair_counts = partial_stats.withColumn(
            "wins", col("wins") + positives * negatives_below.cast("double")
        )
        sums = (F.sum(name).alias(name) for name in ("hits", "others", "error", "wins"))
        return pair_counts.groupBy(*group_cols).agg(*sums)

    with_ties = partitioned.withColumn("wins", positives * (negatives / 2))
    return merge_stats(
        merge_stats(with_ties, [by, "range"], "score"), [by], "range"
    ).select(
        by,
        (positives + negatives).alias("examples"),
        (col("error") / (positives + negatives)).alias("mse"),
        try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )
