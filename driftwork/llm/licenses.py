"""Licence notice detection with a paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over unigrams and bigrams assigns each paragraph a licence family
or `unknown`. Positive examples come from `notices`: verbatim, with word dropout, and appended to
corpus paragraphs. Negative examples are decoys (hard negatives) and background paragraphs from the
corpus. The probability of `unknown` is calibrated on held-out examples. A prediction is confirmed
if the paragraph contains most of one of its family's templates.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    exp,
    explode,
    flatten,
    lit,
    nanvl,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from driftwork.functions.nesting import bind, struct_of
from driftwork.llm import notices
from driftwork.llm.frames import (
    bounded_sample,
    select_texts_by_id,
    literal_table,
    extract_terms,
)
from driftwork.operators.relational import computed_once
from driftwork.sources.folders import materialize

UNKNOWN = "unknown"

# Examples generated per catalog text. One in `CALIBRATION_FOLDS` is held out for calibration.
VARIANTS = 12
CALIBRATION_FOLDS = 5

# Number of partitions for the training set, which is bounded in size.
TRAINING_TASKS = 2


@dataclass(frozen=True)
class LicenseCatalog:
    """The licence families to detect, in the format used by `notices`."""

    names: Mapping[str, Sequence[str]]
    clauses: Mapping[str, Sequence[str]]
    citations: Sequence[str]
    decoys: Sequence[str]

    def templates(self, spark: SparkSession) -> DataFrame:
        """Return one row per `family`, with the bigrams of each name and clause as `templates`."""
        rows = [*_flatten_by_family(self.names), *_flatten_by_family(self.clauses)]
        bigrams = array_distinct(bind(extract_terms("text"), _word_pairs))
        texts = literal_table(spark, rows, "family string, text string")
        return texts.groupBy("family").agg(collect_list(bigrams).alias("templates"))

    def wordings(self, spark: SparkSession) -> DataFrame:
        """Return texts labelled by `family`, oversampling clauses to balance the cited names."""
        labelled_names = _flatten_by_family({**self.names, UNKNOWN: self.decoys})
        rows = [
            (family, fmt.format(name))
            for family, name in labelled_names
            for fmt in self.citations
        ]
        rows += _flatten_by_family(self.clauses) * len(self.citations)
        indexed_rows = [(index, *row) for index, row in enumerate(rows)]
        return literal_table(
            spark, indexed_rows, "number int, family string, text string"
        )


COMMON_LICENSES = LicenseCatalog(
    notices.NAMES, notices.CLAUSES, notices.CITATIONS, notices.DECOYS
)


@dataclass(frozen=True)
class LicenseModel:
    """Linear model of the calibrated log-odds of each of the `families` against `unknown`.

    `weights` has one row per entry in `ngrams`. `commonness` holds the document frequencies of
    words in the sampled background paragraphs.
    """

    catalog: LicenseCatalog
    families: list[str]
    ngrams: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    commonness: Counter

    def cue_words(self, min_probability: float) -> list[str]:
        """Return prefilter keywords. A paragraph needs at least one to reach `min_probability`.

        Words are pruned greedily, most frequent first, as long as the combined positive weights of
        n-grams made only of pruned words cannot reach the threshold.
        """
        word_sets = [set(ngram.split()) for ngram in self.ngrams]
        positive_weights = np.maximum(self.weights, 0)
        pruned, keywords = set(), []
        for word in sorted(
            set().union(*word_sets), key=lambda w: (-self.commonness[w], w)
        ):
            candidate = pruned | {word}
            max_log_odds = self.intercepts + positive_weights[
                [words <= candidate for words in word_sets]
            ].sum(axis=0)
            odds = np.exp(max_log_odds).sum()
            if odds < min_probability * (1 + odds):
                pruned = candidate
            else:
                keywords.append(word)
        return keywords


def _flatten_by_family(by_family: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    return [(family, text) for family, texts in by_family.items() for text in texts]


def _word_pairs(words: Column) -> Column:
    def make_bigram(word: Column, next_word: Column) -> Column:
        return concat(word, lit(" "), next_word)

    return array_compact(zip_with(words, F.slice(words, 2, size(words)), make_bigram))


def _ngrams(words: Column) -> Column:
    return array_union(words, _word_pairs(words))


def _template_containment(ngrams: Column, templates: Column) -> Column:
    """Return the largest fraction of any one template's bigrams that appear in `ngrams`."""

    def containment(template: Column) -> Column:
        return try_divide(size(array_intersect(ngrams, template)), size(template))

    return coalesce(array_max(transform(templates, containment)), lit(0.0))


def _sample_background_paragraphs(
    texts: DataFrame, catalog: LicenseCatalog, separator: str, limit: int
) -> DataFrame:
    """Sample one paragraph's `words` from each of up to `limit` texts, dropping likely notices."""
    paragraphs = split("text", separator)
    paragraph = bind(paragraphs, lambda arr: arr[pmod(F.hash("text"), size(arr))])
    sample = bounded_sample(texts, "text", limit).select(
        extract_terms(paragraph).alias("words")
    )
    templates = catalog.templates(texts.sparkSession).agg(
        flatten(collect_list("templates"))
    )
    sample = computed_once(
        sample, ngrams=_ngrams(col("words")), templates=templates.scalar()
    )
    background_df = sample.filter(
        _template_containment(col("ngrams"), col("templates")) < 0.5
    )
    return background_df.select(
        (row_number().over(Window.orderBy("words")) - 1).alias("host"), "words"
    )


def _build_training_examples(
    catalog: LicenseCatalog, background_df: DataFrame
) -> DataFrame:
    """Build (`family`, `ngrams`, `fold`) rows from catalog text variants and background paragraphs.

    Every second variant is appended to a background paragraph. Every third has about an eighth of
    its words dropped, unless it is too short to stay recognisable.
    """
    variant = col("variant")
    seed = xxhash64("number", "variant")
    words = extract_terms("text")
    sampled_words = F.filter(words, lambda _, index: xxhash64(seed, index) % 8 != 0)
    notice = when((variant % 3 == 0) & (size(words) > 8), sampled_words).otherwise(
        words
    )
    augmented_words = coalesce(concat("words", notice), notice)
    background_id = when(
        variant % 2 == 1, pmod(seed, lit(max(background_df.count(), 1)))
    )
    variants = (
        catalog.wordings(background_df.sparkSession)
        .withColumn("variant", explode(sequence(lit(1), lit(VARIANTS))))
        .withColumn("host", background_id)
        .join(broadcast(background_df), "host", "left")
        .select("family", augmented_words.alias("words"), F.hash(seed).alias("draw"))
    )
    examples = variants.union(background_df.select(lit(UNKNOWN), "words", "host"))
    fold = pmod("draw", lit(CALIBRATION_FOLDS))
    return examples.select(
        "family", _ngrams(col("words")).alias("ngrams"), fold.alias("fold")
    )


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the scale and shift of the log-odds against class 0 that minimise log loss."""

    def log_loss(scale: float, shift: float) -> float:
        logits = np.pad(scale * log_odds + shift, ((0, 0), (1, 0)))
        return np.sum(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        )

    grid = product(np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 17))
    return min(grid, key=lambda params: log_loss(*params))


def fit_licenses(
    docs: DataFrame,
    text: str = "text",
    *,
    catalog: LicenseCatalog = COMMON_LICENSES,
    separator: str = r"\n",
    max_paragraphs: int = 4_000,
    penalty: float = 1e-4,
    epochs: int = 60,
) -> LicenseModel:
    """Train a licence classifier on the catalog and up to `max_paragraphs` corpus paragraphs.

    Duplicate texts count once. If the corpus is empty, the catalog's decoys are the only examples
    of the unknown class.
    """
    texts = docs.select(col(text).alias("text"))
    background_df = materialize(
        _sample_background_paragraphs(texts, catalog, separator, max_paragraphs)
    )
    vocab_df = catalog.wordings(docs.sparkSession).select(
        explode(bind(extract_terms("text"), _ngrams))
    )
    ngrams = sorted(ngram for (ngram,) in vocab_df.distinct().collect())
    families = sorted({*catalog.names, *catalog.clauses})

    vectorizer = CountVectorizerModel.from_vocabulary(
        ngrams, "ngrams", "features", binary=True
    )
    label = array_position(lit(families), col("family")).alias("label")
    examples = vectorizer.transform(
        _build_training_examples(catalog, background_df)
    ).select(label, "features", "fold")
    examples = materialize(examples.repartition(TRAINING_TASKS))
    estimator = LogisticRegression(
        family="multinomial", regParam=penalty, standardization=False, maxIter=epochs
    )
    lr_model = estimator.fit(examples.filter(col("fold") > 0))

    holdout_df = lr_model.transform(examples.filter(col("fold") == 0))
    predictions = holdout_df.select("label", vector_to_array("rawPrediction")).collect()
    labels, logits = map(np.array, zip(*predictions, strict=True))
    scale, shift = _calibrate(logits[:, 1:] - logits[:, :1], labels)
    weights = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()

    words_df = background_df.select(explode(array_distinct("words")).alias("ngram"))
    words_df = words_df.join(broadcast(vocab_df.toDF("ngram")), "ngram", "semi")
    return LicenseModel(
        catalog,
        families,
        ngrams,
        weights=scale * (weights[1:] - weights[0]).T,
        intercepts=scale * (intercepts[1:] - intercepts[0]) + shift,
        commonness=Counter(dict(words_df.groupBy("ngram").count().collect())),
    )


def _classify(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each paragraph's matched `ngrams`, most likely `family` and probabilities."""
    spark = paragraphs.sparkSession
    n_families = len(model.families)
    weight_rows = zip(model.ngrams, model.weights.tolist(), strict=True)
    weights = broadcast(
        literal_table(spark, weight_rows, "ngram string, weights array<double>")
    )
    logits = (
        F.sum(col("weights")[i]) + model.intercepts[i].item() for i in range(n_families)
    )
    scored_df = (
        paragraphs.withColumn("ngram", explode(_ngrams(col("words"))))
        .join(weights, "ngram")
        .groupBy("doc_id", "paragraph_no")
        .agg(array(*logits).alias("log_odds"), collect_list("ngram").alias("ngrams"))
    )
    max_logit = array_max("log_odds")
    exp_sum = aggregate(
        "log_odds", exp(-max_logit), lambda acc, x: acc + exp(x - max_logit)
    )
    family = element_at(
        lit(model.families), array_position("log_odds", max_logit).cast("int")
    )
    unknown_prob = nanvl(exp(-max_logit) / exp_sum, lit(1.0))
    prob_cols = {"probability": 1 / exp_sum, "unknown_probability": unknown_prob}
    return scored_df.withColumns({"family": family, **prob_cols}).drop("log_odds")


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    key: str = "doc_id",
    text: str = "text",
    *,
    separator: str = r"\n",
    min_probability: float = 0.5,
    min_resemblance: float = 0.7,
) -> DataFrame:
    """Return paragraphs whose probability of being a licence notice is at least `min_probability`.

    Each row has the id, a zero-based `paragraph_no`, `family`, `probability`,
    `unknown_probability`, `resemblance` and `confirmed`. A paragraph that cites several licences
    gets the most likely one, with ties broken by name. Null and empty texts have no notices.
    Documents are deduplicated with `deduplicate_by_key`, and all other columns are ignored.
    """
    keywords = model.cue_words(min_probability)
    paragraphs = select_texts_by_id(docs, key, text).select(
        "doc_id",
        posexplode(split("text", separator)).alias("paragraph_no", "paragraph"),
    )
    candidates = paragraphs.filter(
        exists(extract_terms("paragraph"), lambda w: w.isin(keywords))
    )
    scored_df = _classify(
        candidates.withColumn("words", extract_terms("paragraph")), model
    )
    notices_df = scored_df.filter(1 - col("unknown_probability") >= min_probability)
    joined_df = notices_df.join(
        broadcast(model.catalog.templates(docs.sparkSession)), "family"
    )
    return joined_df.select(
        col("doc_id").alias(key),
        *("paragraph_no", "family", "probability", "unknown_probability"),
        _template_containment(col("ngrams"), col("templates")).alias("resemblance"),
    ).withColumn("confirmed", col("resemblance") >= min_resemblance)


def summarise_notices(
    docs: DataFrame, notices_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Aggregate notices to one row per document id.

    Each row has the most likely confirmed `license` (or `unknown`), all confirmed `families`, and
    all `notices`.
    """
    confirmed_family = when(col("confirmed"), col("family"))
    scored_family = struct_of(chance=col("probability"), family=col("family"))
    summary_df = notices_df.groupBy(key).agg(
        F.max(when(col("confirmed"), scored_family))["family"].alias("license"),
        sort_array(collect_set(confirmed_family)).alias("families"),
        sort_array(collect_list(struct(*notices_df.drop(key).columns))).alias(
            "notices"
        ),
    )
    return (
        docs.select(key)
        .dropna()
        .distinct()
        .join(summary_df, key, "left")
        .withColumn("license", coalesce("license", lit(UNKNOWN)))
        .withColumns(
            {name: coalesce(name, array()) for name in ("families", "notices")}
        )
    )
