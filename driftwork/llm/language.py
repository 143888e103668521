"""Language identification with character n-gram models.

The predicted language is the one whose model has the lowest cross-entropy in bits per character.
A logistic curve over the cross-entropy then estimates whether the text is in that language at all.
The curve is fitted on held-out texts, each scored twice: under its own language's model, and under
the best of the other models, which simulates a text in an unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    col,
    get,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)

from driftwork.functions.nesting import struct_of
from driftwork.llm import arrays
from driftwork.llm.arrays import Words
from driftwork.llm.frames import keep_most_frequent
from driftwork.llm.kneser_ney import SYMBOL_BITS, CharacterModel, word_ngrams
from driftwork.llm.ordinal import sigmoid
from driftwork.sources.folders import materialize

UNDETERMINED_LANGUAGE = "und"

# One in this many training texts is held out from the models used to calibrate rejection.
CALIBRATION_FOLDS = 8

# Bin width, in bits, of the cross-entropy histogram used for calibration.
ENTROPY_BIN_WIDTH = 0.02


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with calibrated rejection thresholds.

    The probability that a text is in language i decreases with its cross-entropy along a logistic
    curve with the given `steepness`, crossing 0.5 at `limits[i]` bits.
    """

    models: dict[str, CharacterModel]
    limits: np.ndarray
    steepness: float = 1.0

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and whether it has letters."""
        words = Words.split(texts)
        ngrams, letter_counts = word_ngrams(words.distinct)
        encoded_ngrams = Words.of_lists(ngrams)
        hashes = encoded_ngrams.distinct.to_numpy()
        char_counts = np.maximum(words.total(np.diff(encoded_ngrams.bounds)), 1)
        entropies = np.zeros((len(texts), len(self.models)))
        for model_id, model in enumerate(self.models.values()):
            word_bits = encoded_ngrams.total(-np.log2(model.probabilities(hashes)))
            entropies[:, model_id] = words.total(word_bits) / char_counts
        return entropies, words.total(letter_counts) > 0

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's `lang`, `cross_entropy` and `score` (0 to 1).

        Ties are broken by language name. Null texts and texts without letters get `und`, a score
        of 0 and a null cross-entropy. The same applies to every text if no models were trained.
        """
        schema = "struct<lang: string, cross_entropy: double, score: double>"
        if not self.models:
            return struct(lit(UNDETERMINED_LANGUAGE), lit(None), lit(0)).cast(schema)
        languages = pa.array([*self.models, UNDETERMINED_LANGUAGE])

        def identify_batch(texts: pa.Array) -> pa.Array:
            entropies, has_letters = self.cross_entropies(texts)
            best_ids = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            return arrays.to_struct_array(
                lang=languages.take(np.where(has_letters, best_ids, len(self.models))),
                cross_entropy=pa.array(min_entropy, mask=~has_letters),
                score=has_letters
                * sigmoid(self.steepness * (self.limits[best_ids] - min_entropy)),
            )

        return arrays.map_text_batches(identify_batch, text, schema)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_slices(arrays.byte_lengths(batch["text"])):
            grouped = pa.table(batch[chunk]).group_by(
                ["lang", "aside"], use_threads=False
            )
            groups = grouped.aggregate([("text", "list")])
            for group_index, texts in enumerate(groups["text_list"]):
                words = Words.split(texts.values)
                encoded_ngrams = Words.of_lists(word_ngrams(words.distinct)[0])
                weights = np.repeat(words.counts(), np.diff(encoded_ngrams.bounds))
                counts = np.bincount(encoded_ngrams.codes, weights).astype(np.int64)
                keys = groups.select(["lang", "aside"]).take(
                    np.full(len(counts), group_index)
                )
                table = keys.append_column(
                    "ngram", [encoded_ngrams.distinct.view(pa.int64())]
                )
                yield from table.append_column("count", [counts]).to_batches()


def _build_models(counts: pa.Table, count_col: str) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        hashes = lang_counts["ngram"].to_numpy().view(np.uint64)
        models[lang] = CharacterModel(hashes, lang_counts[count_col].to_numpy())
    return models


def _build_entropy_histogram(
    holdout_df: DataFrame, identifier: LanguageIdentifier
) -> pa.Table:
    """Count held-out texts by `model`, `own` (true language or best alternative) and `bits`."""

    def compute_entropies(texts: pa.Array) -> pa.Array:
        entropies, has_letters = identifier.cross_entropies(texts)
        return arrays.to_list_array(
            arrays.lengths_to_offsets(has_letters * entropies.shape[1]),
            entropies[has_letters].ravel(),
        )

    true_model_id = (
        array_position(lit(list(identifier.models)), col("lang")).cast("int") - 1
    )
    model_entropies = arrays.map_text_batches(
        compute_entropies, "text", "array<double>"
    )
    scores = transform(model_entropies, lambda bits, i: struct_of(bits=bits, model=i))
    best_other = array_min(F.filter("fits", lambda score: score["model"] != col("own")))
    return (
        holdout_df.select(true_model_id.alias("own"), scores.alias("fits"))
        .select("own", inline(array_compact(array(get("fits", "own"), best_other))))
        .groupBy(
            "model",
            (col("model") == col("own")).alias("own"),
            (F.round(col("bits") / ENTROPY_BIN_WIDTH) * ENTROPY_BIN_WIDTH).alias(
                "bits"
            ),
        )
        .count()
        .toArrow()
    )


def _fit_platt_scaling(
    excess_entropy: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the steepness and midpoint of P(true language), using soft targets (Platt 1999)."""
    n_positive = counts[is_positive].sum()
    n_negative = counts[~is_positive].sum()
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    midpoints = np.linspace(0, max(excess_entropy.max(), ENTROPY_BIN_WIDTH), 200)[
        :, None
    ]

    def find_best_midpoint(steepness: float) -> tuple[float, float, float]:
        logits = steepness * (midpoints - excess_entropy)
        losses = (np.logaddexp(0, logits) - target * logits) @ counts
        return losses.min(), steepness, midpoints[losses.argmin(), 0]

    return min(map(find_best_midpoint, np.geomspace(0.25, 16, 37)))[1:]


def _calibrate_identifier(
    identifier: LanguageIdentifier,
    trial_identifier: LanguageIdentifier,
    holdout_df: DataFrame,
    recall: float,
) -> LanguageIdentifier:
    histogram = _build_entropy_histogram(holdout_df, trial_identifier)
    model_ids, is_positive, entropies, counts = (
        column.to_numpy() for column in histogram.columns
    )
    if not is_positive.any():
        return identifier

    def weighted_quantile(values: np.ndarray, mask: np.ndarray, q: float) -> float:
        mask = mask if mask.any() else is_positive
        return np.quantile(values[mask], q, weights=counts[mask], method="inverted_cdf")

    medians = np.array(
        [
            weighted_quantile(entropies, is_positive & (model_ids == i), 0.5)
            for i in range(len(trial_identifier.models))
        ]
    )
    median_by_lang = dict(zip(trial_identifier.models, medians, strict=True))
    excess_entropy = entropies - medians[model_ids]
    steepness, midpoint = _fit_platt_scaling(excess_entropy, is_positive, counts)
    margin = max(
        midpoint,
        weighted_quantile(excess_entropy, is_positive, recall) + ENTROPY_BIN_WIDTH,
    )
    thresholds = [
        median_by_lang.get(lang, medians.max()) + margin for lang in identifier.models
    ]
    return replace(identifier, limits=np.array(thresholds), steepness=steepness)


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    max_ngrams: int = 200_000,
    recall: float = 0.999,
) -> LanguageIdentifier:
    """Fit character models on all labelled rows, including duplicates, and calibrate rejection.

    Each model keeps its `max_ngrams` most frequent n-grams and backs off for the rest. Thresholds
    are raised where needed to reach the target `recall` on unseen texts in the trained languages.
    Rows with a null text or language are ignored. If there are too few texts for a holdout set, a
    text is rejected only when the models predict it no better than chance.
    """
    texts = docs.select(
        col(lang).alias("lang"), make_valid_utf8(text).alias("text")
    ).dropna()
    texts = texts.withColumn("aside", xxhash64("text") % CALIBRATION_FOLDS == 0)
    counts = materialize(
        texts.mapInArrow(
            _count_ngrams, "lang string, aside boolean, ngram bigint, count bigint"
        )
        .groupBy("lang", "ngram")
        .agg(
            F.sum("count").alias("count"),
            F.sum(when(col("aside"), 0).otherwise(col("count"))).alias("trial_count"),
        )
    )
    top_ngrams = keep_most_frequent(counts, max_ngrams, by=["lang"]).toArrow()

    def build_uncalibrated(count_col: str) -> LanguageIdentifier:
        models = _build_models(top_ngrams, count_col)
        return LanguageIdentifier(models, np.full(len(models), float(SYMBOL_BITS)))

    identifier = build_uncalibrated("count")
    trial_identifier = build_uncalibrated("trial_count")
    if not trial_identifier.models:
        return identifier
    return _calibrate_identifier(
        identifier, trial_identifier, texts.filter("aside"), recall
    )


def drop_unidentified(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text: str = "text",
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows in a trained language, preserving all columns and duplicates."""
    return docs.filter(identifier.identify(text)["score"] >= min_score)
