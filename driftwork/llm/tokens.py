"""Encode full texts as little-endian uint32 token IDs using a `tokenizers` file."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from driftwork.llm import arrays
from driftwork.llm.arrays import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits on word count and bytes per word for each worker's token ID cache (about 30 MB in total).
MAX_CACHED_WORDS = 800_000
MAX_CACHED_WORD_LENGTH = 32

# The cache grows one batch at a time and is compacted when it reaches this many batches.
MAX_CACHED_BATCHES = 256

# Uncached words are encoded in lines of this many, separated by a token that is in no vocabulary.
WORDS_PER_LINE = 512
SEPARATOR = "\t"

# Latin letters with an optional trailing period or comma. Variants of these words differ mostly in
# case and trailing punctuation.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"

# Word-level encoding is used only if it matches full-text encoding on this sample.
PROBE_TEXT = " One two,  THREE.\n\nfour's 5 6\t(seven) Été, ! ?\x0b\x0c\r\N{COMBINING ACUTE ACCENT}e "


class _TextEncoder:
    """Executor-side encoder that tokenises each text as a whole."""

    def __init__(self, definition: bytes):
        self.definition = definition

    def _load(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self._load()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        ids = (_ids(self.tokenizer, text).tobytes() for text in texts.to_pylist())
        return pa.array(ids, pa.binary())


class _WordEncoder(_TextEncoder):
    """Executor-side encoder that tokenises word by word and caches the results.

    `get_cache` returns a mutable list of record batches with `word` and `ids` columns.
    """

    def __init__(
        self, definition: bytes, get_cache: Callable[[], list[pa.RecordBatch]]
    ):
        super().__init__(definition)
        self.memory = get_cache

    def _load(self) -> Tokenizer:
        tokenizer = super()._load()
        tokenizer.add_special_tokens([SEPARATOR])
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        words = Words.split(texts)
        parts = Words.split(_normalize_words(words.distinct))
        return _concat_word_ids(
            words, _concat_word_ids(parts, self._recall(parts.distinct))
        )

    def _recall(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token IDs of distinct words, encoding only cache misses."""
        cache = self.memory()
        cache_table = pa.Table.from_batches(
            cache, pa.schema({"word": words.type, "ids": pa.binary()})
        )
        hits = cache_table.filter(pc.is_in(cache_table["word"], words))
        new_entries = self._encode_new(
            words.filter(pc.invert(pc.is_in(words, hits["word"])))
        )
        if free_slots := MAX_CACHED_WORDS - len(cache_table):
            is_cacheable = (
                arrays.byte_lengths(new_entries["word"]) <= MAX_CACHED_WORD_LENGTH
            )
            if len(cache) >= MAX_CACHED_BATCHES:
                cache[:] = cache_table.combine_chunks().to_batches()
            cache.append(new_entries.filter(is_cacheable)[:free_slots])
        lookup = pa.Table.from_batches([*hits.to_batches(), new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_new(self, words: pa.Array) -> pa.RecordBatch:
        is_alpha = pc.ascii_is_alpha(words)
        groups = [words.filter(is_alpha), words.filter(pc.invert(is_alpha))]
        ids = [pa.array([], pa.binary())]
        for group, encode in zip(
            groups, (self._encode_letters, self._encode_line), strict=True
        ):
            for start in range(0, len(group), WORDS_PER_LINE):
                ids.append(
                    encode(
                        group[start : start + WORDS_PER_LINE].to_numpy(
                            zero_copy_only=False
                        )
                    )
                )
        return pa.record_batch(
            {"word": pa.concat_arrays(groups), "ids": pa.concat_arrays(ids)}
        )

    def _encode_letters(self, words: np.ndarray) -> pa.BinaryArray:
        """Encode a-z words directly with the tokenizer's model.

        These words need no normalisation or pre-tokenisation, which account for most of the cost.
        """
        tokens = list(map(self.tokenizer.model.tokenize, words))
        ids = np.array(
            [token.id for token in chain.from_iterable(tokens)], TOKEN_ID_DTYPE
        )
        return arrays.to_binary_array(
            ids, arrays.lengths_to_offsets(list(map(len, tokens)))
        )

    def _encode_line(self, words: np.ndarray) -> pa.BinaryArray:
        ids = _ids(self.tokenizer, SEPARATOR.join(["", *words, ""]))
        is_separator = ids == self.tokenizer.token_to_id(SEPARATOR)
        return arrays.to_binary_array(
            ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off trailing punctuation in words matching `PLAIN_WORD_PATTERN`."""
    normalized = pc.ascii_lower(words)
    for mark in ".,":
        normalized = pc.replace_substring(normalized, mark, f" {mark}")
    return pc.if_else(
        pc.match_substring_regex(words, PLAIN_WORD_PATTERN), normalized, words
    )


def _concat_word_ids(words: Words, ids_per_word: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join(
        arrays.to_list_array(words.bounds, ids_per_word.take(words.codes)), b""
    )


def token_ids(
    spark: SparkSession, text_col: Column | str, tokenizer_path: str
) -> Column:
    """Encode the full text as a binary column of token IDs, without adding special tokens.

    Null text yields no tokens. If the tokenizer ignores whitespace and case, each distinct word is
    encoded once. Each worker caches encoded words in its copy of an initially empty broadcast
    variable, which persists across tasks.
    """
    definition = Path(tokenizer_path).read_bytes()
    probe = pa.array([PROBE_TEXT])
    encoder = _TextEncoder(definition)
    if _WordEncoder(definition, list).encode(probe) == _TextEncoder(definition).encode(
        probe
    ):
        broadcast_cache = spark.sparkContext.broadcast([])
        encoder = _WordEncoder(definition, lambda: broadcast_cache.value)
    return arrays.map_text_batches(encoder.encode, text_col, "binary")
