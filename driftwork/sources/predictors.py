"""Load and save single-file models trained outside Spark.

The file is a pickled function, or object with a `predict` method, that maps a feature matrix to
rows of predictions. Unpickling can execute arbitrary code, so load only trusted files.
"""

import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from driftwork.operators.scoring import PythonClassifier
from driftwork.sources.folders import Folder


def deviation_rule(features: np.ndarray) -> np.ndarray:
    """Return heuristic incident and no-incident probabilities from the four standard metrics.

    The incident probability rises when latency or error rate is above its daily mean, request rate
    is below its mean, or queue depth deviates in either direction.
    """
    values, means, stddevs = np.split(np.asarray(features, float), 3, axis=1)
    latency, requests, errors, queue = ((values - means) / (1 + stddevs)).T
    anomaly_scores = np.maximum([latency, -requests, errors, np.abs(queue)], 0)
    probability = 1 / (1 + np.exp(3 - np.array([2, 1, 1.5, 0.5]) @ anomaly_scores))
    return np.column_stack([probability, 1 - probability])


def save_predictor(
    spark: SparkSession, directory: str, filename: str, predictor: object
) -> str:
    """Pickle a predictor to a new file on any Hadoop-compatible file system and return its path."""
    Folder(spark, directory).create(filename, cloudpickle.dumps(predictor))
    return f"{directory}/{filename}"


def load_predictor(
    spark: SparkSession, path: str, features: Sequence[str]
) -> PythonClassifier:
    """Load a pickled model as a classifier, failing fast with ValueError if it is invalid."""
    model_bytes = Folder(spark, path).content()

    def load_predict_fn() -> Callable[[pd.DataFrame], ArrayLike]:
        try:
            model = pickle.loads(model_bytes)
        except Exception as error:
            raise ValueError(f"cannot load a model from {path}: {error!r}") from error
        predict = getattr(model, "predict", model)
        if not callable(predict):
            raise ValueError(f"cannot load a model from {path}: it holds no predictor")
        return lambda pdf: predict(pdf.to_numpy())

    load_predict_fn()
    return PythonClassifier(load_predict_fn, features)
