"""Score text toxicity using ordinal regression on words and word stems.

Spark counts terms in a bounded sample of labelled texts and selects those associated with toxicity.
Term weights are non-negative, so harmless words cannot offset abusive ones. Only the log of a
text's length can lower its score, since long texts contain some suspect words by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, try_divide

from driftwork.llm import arrays
from driftwork.llm.arrays import Words
from driftwork.llm.frames import bounded_sample
from driftwork.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from driftwork.sources.folders import materialize

# Word prefixes of these lengths are also used as terms, so unseen inflections still match.
STEM_LENGTHS = (4, 5, 6)
MAX_TERM_BYTES = 128

# The brevity feature varies little for texts shorter than about this length.
SHORT_TEXT_BYTES = 1000

# Feature selection thresholds: the minimum number of toxic texts containing a term, the minimum
# lift in the odds of toxicity, and the chi-square critical value at p = 0.001.
MIN_DOC_FREQUENCY = 2
MIN_LIFT = 3
CHI_SQUARE_THRESHOLD = 10.83

# A term is abusive on its own if at least this fraction of the texts containing it are toxic.
ABUSIVE_SHARE = 0.9


def _extract_terms_and_stems(words: pa.Array) -> pa.ListArray:
    """Return each word's lowercased letter runs and their stems, marked by a trailing hyphen."""
    letter_runs = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+")
    lengths = arrays.byte_lengths(letter_runs.flatten())
    letter_runs = arrays.filter_list_elements(
        letter_runs, (lengths > 0) & (lengths <= MAX_TERM_BYTES)
    )
    flat_runs = letter_runs.flatten().cast(pa.string())
    num_forms = 1 + len(STEM_LENGTHS)
    stems = [
        pc.utf8_replace_slice(flat_runs, length, MAX_TERM_BYTES, "-")
        for length in STEM_LENGTHS
    ]
    interleave_indices = (
        np.arange(num_forms * len(flat_runs)).reshape(num_forms, -1).T.ravel()
    )
    terms = pa.concat_arrays([flat_runs, *stems]).take(interleave_indices)
    is_long_enough = pc.utf8_length(flat_runs).to_numpy()[:, None] >= [0, *STEM_LENGTHS]
    terms_per_word = arrays.to_list_array(
        num_forms * arrays.lengths_to_offsets(arrays.list_lengths(letter_runs)), terms
    )
    return arrays.filter_list_elements(terms_per_word, is_long_enough.ravel())


def _count_occurrences(
    words: Words, terms: pa.ListArray, term_ids: np.ndarray, width: int
) -> SparseRows:
    """Build a document-term count matrix. `term_ids` has one ID per term; negatives are ignored."""
    ids_per_word = arrays.filter_list_elements(
        arrays.to_list_array(terms.offsets, term_ids), term_ids >= 0
    )
    ids_per_text = words.chain(ids_per_word)
    packed_coords = arrays.parent_indices(
        arrays.list_lengths(ids_per_text)
    ) << 32 | arrays.list_values(ids_per_text)
    packed_coords, counts = np.unique(packed_coords, return_counts=True)
    return SparseRows(
        packed_coords >> 32,
        packed_coords & 0xFFFFFFFF,
        counts,
        (len(ids_per_text), width),
    )


def _extract_features(texts: pa.Array, vocabulary: list[str]) -> SparseRows:
    """Build a feature row per text: log2(1 + count) for each vocabulary term, then brevity."""
    words = Words.split(texts)
    terms = _extract_terms_and_stems(words.distinct)
    term_ids = pc.index_in(
        terms.flatten(), pa.array(vocabulary, pa.string())
    ).fill_null(-1)
    term_counts = _count_occurrences(words, terms, term_ids.to_numpy(), len(vocabulary))
    row_ends = np.searchsorted(term_counts.row, np.arange(len(texts)), side="right")
    brevity = -np.log2(1 + arrays.byte_lengths(texts) / SHORT_TEXT_BYTES)
    return SparseRows(
        np.insert(term_counts.row, row_ends, np.arange(len(texts))),
        np.insert(term_counts.column, row_ends, len(vocabulary)),
        np.insert(np.log2(1 + term_counts.value), row_ends, brevity),
        (len(texts), len(vocabulary) + 1),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Term and brevity weights, with ascending cut points between the grades seen in training."""

    terms: list[str]
    weights: list[float]
    cuts: list[float]
    grades: list[int]

    def assess(self, text_col: Column | str) -> Column:
        """Score the full text as a struct of expected `severity`, median `grade` and `toxicity`.

        `toxicity` is the probability of a grade above 0. Null and empty texts are treated as
        containing no abusive terms.
        """
        weights, cut_points, grades = map(
            np.array, (self.weights, self.cuts, self.grades)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            exceedance_probs = exceedance_probabilities(
                _extract_features(texts, self.terms).times(weights), cut_points
            )
            grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
            return arrays.to_struct_array(
                severity=grade_probs @ grades,
                grade=grades[(exceedance_probs >= 0.5).sum(axis=1)].astype(np.int32),
                toxicity=np.minimum(grade_probs @ (grades > 0), 1),
            )

        return arrays.map_text_batches(
            score_batch, text_col, "severity double, grade int, toxicity double"
        )


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct labelled texts, each with its highest grade.

    Only the sampled texts are shuffled.
    """
    max_grade = F.max("grade").alias("grade")
    grades_df = (
        labels_df.dropna().filter(col("grade") >= 0).groupBy("id").agg(max_grade)
    )
    sampled_df = docs_df.dropna().join(
        broadcast(bounded_sample(grades_df, "id", max_examples)), "id"
    )
    return sampled_df.groupBy(arrays.sanitize_text("text").alias("text")).agg(max_grade)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_slices(arrays.byte_lengths(batch["text"])):
            words = Words.split(batch["text"][row_slice])
            terms = _extract_terms_and_stems(words.distinct)
            encoded = terms.flatten().dictionary_encode()
            term_counts = _count_occurrences(
                words, terms, encoded.indices.to_numpy(), len(encoded.dictionary)
            )
            is_toxic = batch["grade"][row_slice].to_numpy()[term_counts.row] > 0
            doc_freqs = np.bincount(term_counts.column), np.bincount(
                term_counts.column, is_toxic
            ).astype(np.int64)
            yield pa.record_batch(
                [encoded.dictionary, *doc_freqs], ["term", "texts", "toxic"]
            )


def _select_terms(
    examples_df: DataFrame, num_examples: int, num_toxic: int, max_terms: int
) -> dict[str, float]:
    """Select the terms most associated with toxicity, ranked by chi-square.

    The result maps each term to the fraction of texts containing it that are toxic.
    """
    counts_df = (
        examples_df.mapInArrow(_count_terms, "term string, texts bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    doc_freq = col("texts")
    base_rate = num_toxic / num_examples
    residual = col("toxic") - doc_freq * base_rate
    chi_square = try_divide(
        residual**2,
        doc_freq * (1 - doc_freq / num_examples) * base_rate * (1 - base_rate),
    )
    has_min_lift = col("toxic") * (1 - base_rate) >= MIN_LIFT * base_rate * (
        doc_freq - col("toxic")
    )
    is_candidate = (
        (col("toxic") >= MIN_DOC_FREQUENCY)
        & has_min_lift
        & (chi_square > CHI_SQUARE_THRESHOLD)
    )
    top_terms_df = (
        counts_df.filter(is_candidate)
        .orderBy(chi_square.desc(), "term")
        .limit(max_terms)
    )
    return dict(top_terms_df.select("term", col("toxic") / doc_freq).collect())


def _collect_features(
    examples_df: DataFrame, vocabulary: list[str]
) -> tuple[SparseRows, np.ndarray]:
    def vectorize(texts: pa.Array) -> pa.Array:
        matrix = _extract_features(texts, vocabulary)
        offsets = np.searchsorted(matrix.row, np.arange(len(texts) + 1))
        return arrays.to_list_array(
            offsets, arrays.to_struct_array(term=matrix.column, value=matrix.value)
        )

    features = arrays.map_text_batches(
        vectorize, "text", "array<struct<term: bigint, value: double>>"
    )
    table = (
        examples_df.withColumn("x", features)
        .select("grade", "x.term", "x.value")
        .toArrow()
    )
    row_indices = arrays.parent_indices(arrays.list_lengths(table["term"]))
    columns = (arrays.list_values(table[name]) for name in ("term", "value"))
    return (
        SparseRows(row_indices, *columns, (len(table), len(vocabulary) + 1)),
        table["grade"].to_numpy(),
    )


def _assign_toxic_grades(
    is_toxic: np.ndarray, abuse_scores: np.ndarray, num_grades: int
) -> np.ndarray:
    """Bin toxic examples into grades 1 to `num_grades` by abuse score quantile."""
    bin_edges = np.quantile(
        abuse_scores[is_toxic], np.arange(1, num_grades) / num_grades
    )
    return is_toxic * (1 + np.searchsorted(bin_edges, abuse_scores))


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "toxic",
    *,
    toxic_grades: int = 1,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    lasso: float = 0.3,
    ridge: float = 0.1,
    epochs: int = 400,
) -> ToxicityModel:
    """Fit a model on labelled documents, where grade 0 is clean and higher grades are more toxic.

    At most `max_examples` labels are used, and only their counts for up to `max_terms` terms are
    collected to the driver. If the labels are binary, toxic examples are split into `toxic_grades`
    grades by abuse score. Rows with nulls or negative grades are ignored. Duplicate IDs and texts
    are counted once, with their highest grade. Unless there are both clean and toxic examples, the
    model classifies every text as clean.
    """
    texts_df = docs_df.select(col(key_col).alias("id"), col(text_col).alias("text"))
    grades_df = labels_df.select(
        col(key_col).alias("id"), col(grade_col).cast("int").alias("grade")
    )
    examples_df = materialize(
        _sample_training_examples(texts_df, grades_df, max_examples)
    )
    num_examples, num_toxic = examples_df.agg(
        count("*"), count_if(col("grade") > 0)
    ).first()
    if num_toxic in (0, num_examples):
        return ToxicityModel(terms=[], weights=[0.0], cuts=[], grades=[0])

    toxic_rates = _select_terms(examples_df, num_examples, num_toxic, max_terms)
    features, grades = _collect_features(examples_df, list(toxic_rates))
    if grades.max() == 1:
        is_abusive = np.array([*toxic_rates.values(), 0]) >= ABUSIVE_SHARE
        grades = _assign_toxic_grades(
            grades > 0, features.times(is_abusive), toxic_grades
        )
    distinct_grades, ranks = np.unique(grades, return_inverse=True)
    weights, cut_points = fit_ordinal(
        features, ranks, lasso=lasso, ridge=ridge, epochs=epochs
    )
    *term_weights, brevity_weight = weights.tolist()
    active_terms = {
        term: weight
        for term, weight in zip(toxic_rates, term_weights, strict=True)
        if weight > 0
    }
    return ToxicityModel(
        list(active_terms),
        [*active_terms.values(), brevity_weight],
        cut_points.tolist(),
        distinct_grades.tolist(),
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    *,
    max_toxicity: float = 0.5,
) -> DataFrame:
    """Drop rows whose toxicity exceeds `max_toxicity`, preserving all columns and duplicates."""
    return docs_df.filter(model.assess(text_col)["toxicity"] <= max_toxicity)
