"""Load and save scalers and models. Saving a model atomically replaces the previous version."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from driftwork.operators.learning import Blend
from driftwork.operators.scoring import IncidentModel, LinearClassifier, Scaler
from driftwork.sources.folders import Folder
from driftwork.sources.predictors import load_predictor
from driftwork.sources.stored import Versions, published_path
from driftwork.sources.tables import METRICS, SCHEMAS, conform_to_schema, read_table

# Intercept for the `metric_model` table: the log-odds of an incident when all features are 0.
TABLE_INTERCEPT = -3.0

# Maps each feature name suffix to its weight column in `metric_model`.
WEIGHT_COLUMNS = {"": "w_value", "_mean": "w_mean", "_std": "w_std"}

# Maximum number of metrics for wide-format scoring. `long_scoring` has no limit.
MAX_METRICS = 1000


def _collect_metric_rows(model_df: DataFrame) -> list[Row]:
    """Collect a model table's rows: standard metrics in `METRICS` order, then the rest by name."""
    rows = model_df.take(MAX_METRICS + 1)
    names = [row.metric for row in rows]
    if not 0 < len(rows) == len(set(names) - {None}) <= MAX_METRICS:
        raise ValueError(
            f"expected one row for each of 1 to {MAX_METRICS} metrics, found {names}"
        )
    metric_order = [*METRICS, *sorted(names)]
    return sorted(rows, key=lambda row: metric_order.index(row.metric))


def _build_scaler(rows: Sequence[Row]) -> Scaler:
    return Scaler({row.metric: (row.center, row.spread) for row in rows})


def load_scaler(spark: SparkSession, tables: str, path: str | None = None) -> Scaler:
    """Load the scaler published at `path`, defaulting to the `metric_model` table."""
    if path is None:
        scaler_df = read_table(spark, tables, "metric_model")
    else:
        scaler_df = spark.read.parquet(published_path(spark, path))
    return _build_scaler(_collect_metric_rows(scaler_df))


def _build_linear_model(model_df: DataFrame) -> IncidentModel:
    rows = _collect_metric_rows(conform_to_schema(model_df, SCHEMAS["metric_model"]))
    weights = {
        row.metric + suffix: row[column]
        for row in rows
        for suffix, column in WEIGHT_COLUMNS.items()
    }
    return IncidentModel(
        _build_scaler(rows), LinearClassifier(weights, TABLE_INTERCEPT)
    )


def load_external_model(
    spark: SparkSession, path: str, scaler: Scaler
) -> IncidentModel:
    """Load a pickled predictor as an incident model that uses the scaler's features."""
    if not Folder(spark, path).is_file():
        raise ValueError(f"cannot load a model from {path}: there is no such file")
    return IncidentModel(scaler, load_predictor(spark, path, scaler.features))


def load_incident_model(
    spark: SparkSession, tables: str, path: str | None = None
) -> IncidentModel:
    """Load the model at `path`, defaulting to the `metric_model` table.

    `path` may point to a retrained model, a published table with the `metric_model` schema, or a
    model file trained outside Spark on features scaled by `metric_model`.
    """
    if path is None:
        return _build_linear_model(read_table(spark, tables, "metric_model"))
    if Folder(spark, path).is_file():
        return load_external_model(spark, path, load_scaler(spark, tables))
    model_dir = published_path(spark, path)
    if not Folder(spark, model_dir).has("about"):
        return _build_linear_model(spark.read.parquet(model_dir))
    metadata = spark.read.parquet(f"{model_dir}/about").first()
    members = [
        PipelineModel.load(f"{model_dir}/member-{i}")
        for i in range(len(metadata.weights))
    ]
    scaler = Scaler(
        dict(zip(metadata.metrics, map(tuple, metadata.scales), strict=True))
    )
    return IncidentModel(scaler, Blend(members, metadata.weights))


def save_incident_model(
    spark: SparkSession, path: str, scaler: Scaler, ensemble: Blend
) -> None:
    """Save an ensemble's fitted models, their weights and the scaler used for their features."""
    metadata_df = spark.range(1, numPartitions=1).select(
        lit(scaler.metrics).alias("metrics"),
        lit([list(scale) for scale in scaler.parameters.values()]).alias("scales"),
        lit(list(ensemble.weights)).alias("weights"),
    )

    def write_model(model_dir: str) -> None:
        metadata_df.write.parquet(f"{model_dir}/about")
        for i, member in enumerate(ensemble.members):
            member.save(f"{model_dir}/member-{i}")

    Versions(spark, path).supersede(write_model)


def save_model(spark: SparkSession, path: str, model: PipelineModel) -> None:
    """Save an MLlib model as a new version under `path`."""
    Versions(spark, path).supersede(model.save)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest MLlib model saved under `path`."""
    return PipelineModel.load(published_path(spark, path))
