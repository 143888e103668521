"""Jobs that train a model on historical data, save it, and score later data with the saved model.

Training sets larger than `max_examples` are downsampled to approximately that many rows.
"""

import json
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwork.functions.clock import utc_day_start, minute_start
from driftwork.functions.numbers import is_finite, total
from driftwork.operators import anomalies, learning
from driftwork.operators.downgrades import DOWNGRADE_FEATURES, build_downgrade_examples
from driftwork.operators.gaps import aggregate_by_minute
from driftwork.operators.learning import (
    LOGISTIC,
    MAX_EXAMPLES,
    Blend,
    Candidate,
    TrainingSet,
)
from driftwork.operators.matrix import SINGLE_PRODUCT_RULES
from driftwork.operators.panel import SNAPSHOT_KEY, filter_ratings_by_source
from driftwork.operators.scoring import SERVICE_KEY, Scaler, feature_history
from driftwork.plans.metrics import HOLDOUT_FROM
from driftwork.sources import models
from driftwork.sources.folders import materialize
from driftwork.sources.stored import is_published, publish, store_path
from driftwork.sources.tables import METRICS, read_readings, read_table

CANDIDATES = (
    LOGISTIC,
    Candidate("logistic", {"regParam": 0.05, "maxIter": 40, "tol": 1e-4}),
    Candidate("forest", {"numTrees": 12, "maxDepth": 4, "seed": 1}),
    Candidate("forest", {"numTrees": 12, "maxDepth": 7, "seed": 1}),
    Candidate("boosting", {"maxIter": 8, "maxDepth": 3, "stepSize": 0.3, "seed": 1}),
)

LEADERBOARD_SCHEMA = """
    model string, family string, settings string, fold_mse double, weight double, fate string"""


def train_downgrade_model(
    spark: SparkSession,
    tables: str,
    *,
    holdout_from: date = date(2022, 12, 31),
    max_examples: int = MAX_EXAMPLES,
    store: str | None = None,
) -> DataFrame:
    """Train a model to predict each loan's probability of a downgrade by the next month-end.

    Intended for cases where migration matrix cells have too few observations. Months that end in
    a mass re-rating are excluded from training.
    """
    ratings = filter_ratings_by_source(read_table(spark, tables, "risk_snapshots"))
    examples = materialize(
        build_downgrade_examples(ratings, read_table(spark, tables, "loan_details"))
    )
    is_holdout = col("snapshot_dt") >= holdout_from
    train_examples = examples.where(
        ~is_holdout & ~col("date_to").isin(*SINGLE_PRODUCT_RULES.skip_dates)
    )

    path = store_path(spark, store, "downgrade_model")
    training_set = TrainingSet.of(train_examples, DOWNGRADE_FEATURES, max_examples)
    models.save_model(spark, path, LOGISTIC.fit(training_set))
    model = models.load_model(spark, path)
    return learning.with_probability(
        examples.where(is_holdout), model, "probability"
    ).select(*SNAPSHOT_KEY, "rating", col("label").alias("downgraded"), "probability")


def _split_labelled_minutes(
    spark: SparkSession, tables: str, scaler: Scaler, holdout_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled per-minute rows with complete features into training and holdout sets."""
    examples = materialize(
        feature_history(read_readings(spark, tables, scaler.metrics), scaler)
        .where(col("incident").isNotNull())
        .select(
            "service_id", "tick", "ts", col("incident").alias("label"), *scaler.features
        )
    ).where(is_finite(total(map(col, scaler.features))))
    is_holdout = col("ts") >= utc_day_start(holdout_from)
    return examples.where(~is_holdout), examples.where(is_holdout)


def train_incident_model(
    spark: SparkSession,
    tables: str,
    *,
    holdout_from: date = HOLDOUT_FROM,
    scaler: str | None = None,
    max_examples: int = MAX_EXAMPLES,
    store: str | None = None,
) -> DataFrame:
    """Retrain the incident model on labelled per-minute rows and score the holdout set.

    The model is saved to `<store>/incident_model`, which the scoring jobs accept as `model`.
    """
    fitted_scaler = models.load_scaler(spark, tables, scaler)
    train_examples, holdout_examples = _split_labelled_minutes(
        spark, tables, fitted_scaler, holdout_from
    )
    path = store_path(spark, store, "incident_model")
    classifier = Blend(
        [
            LOGISTIC.fit(
                TrainingSet.of(train_examples, fitted_scaler.features, max_examples)
            )
        ],
        [1.0],
    )
    models.save_incident_model(spark, path, fitted_scaler, classifier)
    predictions = models.load_incident_model(spark, tables, path).classifier.score_rows(
        holdout_examples
    )
    return predictions.select(
        "service_id",
        "ts",
        col("label").alias("incident"),
        col("score").alias("probability"),
    )


def _build_leaderboard(
    spark: SparkSession, errors: np.ndarray | None, in_use: str
) -> DataFrame:
    rows = [
        {
            "model": f"candidate_{i}",
            "family": candidate.family,
            "settings": json.dumps(candidate.settings),
        }
        for i, candidate in enumerate(CANDIDATES)
    ]
    if errors is not None:
        weights = learning.blend_weights(errors)
        for row, mse, weight in zip(rows, errors.diagonal(), weights, strict=True):
            row.update(fold_mse=mse, weight=weight)
        mse = weights @ errors @ weights
        rows.append(
            {"model": "selected", "family": "blend", "fold_mse": mse, "fate": "stored"}
        )
    status = (
        "kept: too few labelled minutes to validate on"
        if errors is None
        else "replaced"
    )
    rows.append({"model": "in_use", "family": in_use, "fate": status})
    schema = StructType.fromDDL(LEADERBOARD_SCHEMA)
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def select_incident_model(
    spark: SparkSession,
    tables: str,
    *,
    folds: int = 2,
    holdout_from: date = HOLDOUT_FROM,
    max_examples: int = MAX_EXAMPLES,
    store: str | None = None,
) -> DataFrame:
    """Cross-validate candidates on time-ordered folds and save the best blend as the new model.

    Returns one row per candidate with its out-of-fold error and blend weight, plus rows for the
    `selected` blend and the `in_use` model (the saved model, falling back to the model table).
    Only those two are evaluated on the holdout set, which is not used for selection. If there are
    no usable folds, no model is selected or saved, and the `fate` column reports this.
    """
    path = store_path(spark, store, "incident_model")
    has_saved_model = is_published(spark, path)
    eval_models = {
        "in_use": models.load_incident_model(
            spark, tables, path if has_saved_model else None
        )
    }
    scaler = eval_models["in_use"].scaler
    train_examples, holdout_examples = _split_labelled_minutes(
        spark, tables, scaler, holdout_from
    )
    errors = learning.cross_validate(
        train_examples, scaler.features, CANDIDATES, folds, max_examples
    )
    if errors is not None:
        training_set = TrainingSet.of(train_examples, scaler.features, max_examples)
        blend = learning.fit_blend(
            training_set, CANDIDATES, learning.blend_weights(errors)
        )
        models.save_incident_model(spark, path, scaler, blend)
        eval_models["selected"] = models.load_incident_model(spark, tables, path)

    predictions = (
        model.classifier.score_rows(holdout_examples).withColumn("model", lit(name))
        for name, model in eval_models.items()
    )
    eval_metrics = learning.evaluate_scores(
        reduce(DataFrame.unionByName, predictions), by="model"
    )
    eval_metrics = eval_metrics.toDF(
        "model", "holdout_minutes", "holdout_mse", "holdout_auc"
    )
    leaderboard = _build_leaderboard(
        spark, errors, "blend" if has_saved_model else "logistic"
    )
    return leaderboard.join(eval_metrics, "model", "left")


def learn_metric_anomalies(
    spark: SparkSession,
    tables: str,
    *,
    holdout_from: date = HOLDOUT_FROM,
    store: str | None = None,
) -> DataFrame:
    """Fit unsupervised metric baselines and compute an anomaly score for each holdout minute."""
    readings = read_table(spark, tables, "metric_readings")
    is_holdout = col("ts") >= utc_day_start(holdout_from)
    train_minutes = aggregate_by_minute(
        readings.where(~is_holdout), SERVICE_KEY, METRICS
    )
    holdout_minutes = aggregate_by_minute(
        readings.where(is_holdout), SERVICE_KEY, METRICS
    )
    fitted_baselines = anomalies.fit_baselines(train_minutes, SERVICE_KEY, METRICS)
    baselines = publish(fitted_baselines, store, "metric_baselines")
    return anomalies.score_anomalies(
        holdout_minutes, baselines, SERVICE_KEY, METRICS
    ).select("service_id", minute_start(col("tick")).alias("ts"), "anomaly")
