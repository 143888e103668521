"""Text likelihood under a subword unigram model, marginalised over all segmentations.

A text is modelled as a sequence of space-prefixed words followed by an end-of-sequence (EOS) token.
Pieces are drawn independently (Kudo 2018) and never cross a space, so the text's probability is the
product of its words' `lattice` sums. Weights are initialised from the scores of an existing
SentencePiece vocabulary and can be adapted to a corpus. A word unigram model is the baseline.

Words are split on ASCII whitespace, and only A to Z are lowercased. Null texts count as empty.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    lit,
    log10,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from driftwork.llm import arrays
from driftwork.llm.arrays import Words
from driftwork.llm.frames import select_texts_by_id, keep_most_frequent
from driftwork.llm.lattice import Lattice, PieceTrie
from driftwork.llm.pieces import SPACE_MARKER
from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

# Total bytes of the words whose lattices are held in memory at once.
LATTICE_BATCH_BYTES = 100_000

# Counts for up to this many words, of up to this many bytes each, are shipped in the task closure.
# This removes the hot keys from the join that looks up the counts of all other words.
MAX_COMMON_WORDS = 250_000
MAX_COMMON_WORD_LENGTH = 32


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


@dataclass(frozen=True)
class WordCounts:
    """A (`word`, `count`) frequency table with corpus-level totals."""

    table: DataFrame
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """Total number of words and EOS tokens."""
        return self.words + self.texts

    @property
    def distinct_tokens(self) -> int:
        """Number of distinct words, plus the EOS token if the corpus has any texts."""
        return self.distinct_words + (self.texts > 0)


def count_words(docs: DataFrame, text: str = "text") -> WordCounts:
    """Count words across all rows, including duplicate rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_slices(
                arrays.byte_lengths(batch[0]), 4 * arrays.SLICE_BYTES
            ):
                words = _split_lowercase_words(batch[0][chunk])
                yield pa.record_batch(
                    [words.distinct, words.counts()], ["word", "count"]
                )

    texts = docs.select(arrays.sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "word string, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    return WordCounts(counts, docs.count(), n_words or 0, n_distinct)


def word_scores(
    docs: DataFrame,
    counts: WordCounts,
    key: str = "doc_id",
    text: str = "text",
    *,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return `n_tokens`, `n_known` and `base_score` (word unigram log10 probability) for each id.

    Uses add-one smoothing, with one extra count shared by all unseen words. EOS counts as a token.
    Documents are deduplicated with `deduplicate_by_key`, and all other columns are ignored.
    """
    short_words = counts.table.filter(octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    top_words = keep_most_frequent(short_words, common_words).toArrow().combine_chunks()
    log_counts = np.append(np.log10(top_words["count"].to_numpy() + 1), 0)

    def score_common_words(texts: pa.Array) -> pa.Array:
        words = _split_lowercase_words(texts)
        indices = (
            pc.index_in(words.distinct, top_words["word"]).fill_null(-1).to_numpy()
        )
        rare_lists = arrays.to_list_array(
            arrays.lengths_to_offsets(indices < 0), words.distinct.filter(indices < 0)
        )
        return arrays.to_struct_array(
            words=np.diff(words.bounds),
            gain=words.total(log_counts[indices]),
            rare=words.chain(rare_lists),
        )

    schema = "words bigint, gain double, rare array<string>"
    partial_scores = arrays.map_text_batches(score_common_words, "text", schema)
    # A sentinel word carries the per-document stats. Its leading space prevents any join match.
    sentinel = concat(lit(" "), col("doc_id").cast("string"))
    doc_stats = struct("words", "gain", (col("words") - size("rare")).alias("known"))
    rare_words = (
        select_texts_by_id(docs, key, text)
        .select("doc_id", partial_scores.alias("settled"))
        .select("doc_id", "settled.*")
        .withColumn("own", doc_stats)
        .select("*", posexplode(array_prepend("rare", sentinel)).alias("place", "word"))
        .select("doc_id", "word", when(col("place") == 0, col("own")).alias("own"))
    )
    n_tokens = F.sum("own.words") + 1
    log_count_sum = F.sum(coalesce("own.gain", log10(col("count") + 1))) + math.log10(
        counts.texts + 1
    )
    log_total = math.log10(counts.tokens + counts.distinct_tokens + 1)
    return (
        join_hot_keys(rare_words, counts.table, ["word"], "left")
        .groupBy(col("doc_id").alias(key))
        .agg(
            n_tokens.alias("n_tokens"),
            (F.sum("own.known") + count("count") + int(counts.texts > 0)).alias(
                "n_known"
            ),
            (log_count_sum - n_tokens * log_total).alias("base_score"),
        )
    )


@dataclass(frozen=True)
class SubwordModel:
    """Subword unigram model. `probabilities` has one entry per piece in `spellings`, then EOS."""

    spellings: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_vocabulary(
        cls, path: str, *, end_probability: float = 1e-3
    ) -> "SubwordModel":
        """Build a model from the pieces and scores in a SentencePiece file.

        Unigram vocabulary scores are log probabilities. BPE scores are integers that only rank the
        pieces, so they are converted to probabilities with Zipf's law. Every byte is also included
        as a fallback piece with the lowest weight, so that any text can be segmented.
        """
        processor = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        piece_weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), weights.min()
        )
        pieces = (
            processor.id_to_piece(i).replace(SPACE_MARKER, " ").encode() for i in ids
        )
        piece_weights.update(zip(pieces, weights, strict=True))
        probs = np.array(list(piece_weights.values())) / sum(piece_weights.values())
        return cls(
            list(piece_weights),
            np.append(probs * (1 - end_probability), end_probability),
        )

    def adapted(
        self, counts: WordCounts, *, passes: int = 2, prior: float = 1e4
    ) -> "SubwordModel":
        """Return a model adapted to a corpus by expectation maximisation over its word counts.

        The current weights contribute `prior` pseudo-counts in total. The vocabulary is unchanged.
        """
        model = self
        for _ in range(passes):
            expected_counts = np.append(
                model._expected_counts(counts.table), counts.texts
            )
            weights = expected_counts + prior * self.probabilities
            model = SubwordModel(self.spellings, weights / weights.sum())
        return model

    def _expected_counts(self, words: DataFrame) -> np.ndarray:
        scorer = _SubwordScorer(self)
        vocab_size = len(self.spellings)

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(vocab_size)
            for batch in batches:
                for chunk, lattice in scorer.lattices(batch["word"]):
                    word_counts = batch["count"][chunk].to_numpy()
                    counts += lattice.expected_counts(scorer.log_weights, word_counts)
            yield pa.record_batch(
                {"piece": np.arange(vocab_size), "uses": counts}
            ).filter(counts > 0)

        totals = (
            words.mapInArrow(run_e_step, "piece bigint, uses double")
            .groupBy("piece")
            .sum("uses")
        )
        piece_ids, piece_counts = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        return np.bincount(piece_ids, piece_counts, vocab_size)

    def log10_probability(self, text: Column | str) -> Column:
        """Return the whole text's marginal log10 probability, or that of EOS if it has no words."""
        scorer = _SubwordScorer(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            words = _split_lowercase_words(texts)
            lattices = (lattice for _, lattice in scorer.lattices(words.distinct))
            word_log_probs = np.concatenate(
                [lattice.log_marginals(scorer.log_weights) for lattice in lattices]
            )
            return pa.array(
                (words.total(word_log_probs) + scorer.log_end) / math.log(10)
            )

        return arrays.map_text_batches(score_batch, text, "double")


class _SubwordScorer:
    """Executor-side scorer for a `SubwordModel`. The trie is built lazily inside the task."""

    def __init__(self, model: SubwordModel):
        self.spellings = model.spellings
        self.log_weights = np.log(model.probabilities[:-1])
        self.log_end = np.log(model.probabilities[-1])

    @cached_property
    def trie(self) -> PieceTrie:
        return PieceTrie(self.spellings)

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
        for chunk in arrays.iter_slices(
            arrays.byte_lengths(prefixed_words), LATTICE_BATCH_BYTES
        ):
            yield chunk, Lattice(prefixed_words[chunk], self.trie)
