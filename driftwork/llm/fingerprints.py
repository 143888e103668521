"""I-Match fingerprints with randomised lexicons, using only built-in Spark functions.

Each text is reduced to its distinct terms with mid-range IDF, since common words are uninformative
and rare ones are mostly typos. The sorted terms are hashed once for each of several random subsets
of that lexicon, so an edit changes only the hashes of subsets that contain an edited term.
See Chowdhury et al. 2002 and Kolcz, Chowdhury and Alspector 2004.
"""

import json
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    from_json,
    lit,
    log,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.internal import InternalFunction

from driftwork.functions.nesting import bind
from driftwork.llm.frames import extract_terms
from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

# A lexicon of up to this many terms is broadcast with the plan; a larger one is joined.
BROADCAST_TERMS = 1_000_000

# A subset of depth d samples 1 / 2^d of the lexicon; depth 0 gives the classic I-Match signature.
# Dense subsets distinguish short texts, and sparse ones tolerate many edits in long texts.
SUBSET_DEPTHS = (0, *(depth for depth in range(1, 11) for _ in range(4)))


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms used for fingerprinting, stored as a DataFrame with a `term` column."""

    terms: DataFrame
    size: int


def _term_hashes(text: str) -> Column:
    return array_distinct(transform(extract_terms(text), lambda term: xxhash64(term)))


def fit_lexicon(
    docs: DataFrame, text: str = "text", *, min_idf: float = 3.0, max_idf: float = 9.0
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ln(rows / rows with the term), is in the given range.

    Null, empty and duplicate rows all count. `max_idf` keeps the lexicon from growing with the
    corpus. An input with fewer than e^`min_idf` rows produces an empty lexicon.
    """
    doc_freqs = (
        docs.select(explode(_term_hashes(text)).alias("term")).groupBy("term").count()
    )
    idf = log(docs.count() / col("count"))
    terms = materialize(doc_freqs.filter(idf.between(min_idf, max_idf)).select("term"))
    return Lexicon(terms, terms.count())


def _subset_hashes(terms: Column, subset_depths: Sequence[int], seed: int) -> Column:
    """Hash each subset, selecting terms whose hash matches a random pattern in `depth` bits."""
    rng = random.Random(seed)
    masks = [
        sum(1 << bit for bit in rng.sample(range(63), depth)) for depth in subset_depths
    ]
    patterns = [rng.getrandbits(63) & mask for mask in masks]

    def hash_subset(mask: Column, pattern: Column) -> Column:
        subset = F.filter(terms, lambda term: term.bitwiseAND(mask) == pattern)
        return bind(
            subset, lambda selected: when(F.size(selected) > 0, xxhash64(selected))
        )

    return zip_with(lit(masks), lit(patterns), hash_subset)


def _search_lexicon(terms: str, lexicon: Lexicon) -> Column:
    """Filter a row's terms to those in a small lexicon, preserving their order.

    The sorted lexicon is embedded in the plan as a literal, which avoids exploding the terms.
    Spark's binary search is internal; the lookups in `functions` scan the whole array per term.
    """
    sorted_terms = sorted(lexicon.terms.toArrow()["term"].to_pylist())
    lexicon_array = from_json(lit(json.dumps(sorted_terms)), "array<bigint>")
    return F.filter(
        terms,
        lambda term: InternalFunction.array_binary_search(lexicon_array, term) >= 0,
    )


def _join_lexicon(
    tokenized: DataFrame, lexicon: Lexicon, keys: Sequence[str]
) -> DataFrame:
    """Join a lexicon of any size, giving each distinct text its sorted matches as `_known`."""
    # A sentinel row per text preserves texts without terms and stores pass-through columns once.
    with_sentinel = array_prepend("_terms", xxhash64(*keys, "_whole"))
    exploded = tokenized.select(
        *keys, "_whole", "_carried", posexplode(with_sentinel).alias("_place", "_term")
    )
    exploded = exploded.withColumn(
        "_carried", when(col("_place") == 0, col("_carried"))
    )
    lexicon_terms = lexicon.terms.select(
        col("term").alias("_term"), col("term").alias("_known")
    )
    return (
        join_hot_keys(exploded, lexicon_terms, ["_term"], "left")
        .filter(col("_known").isNotNull() | (col("_place") == 0))
        .groupBy(*keys, "_whole")
        .agg(
            first("_carried", ignorenulls=True).alias("_carried"),
            sort_array(array_distinct(collect_list("_known"))).alias("_known"),
        )
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    *,
    carry: Sequence[str] = (),
    subset_depths: Sequence[int] = SUBSET_DEPTHS,
    min_terms: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `keys`, the `carry` columns and `signatures`, with one hash per lexicon subset.

    A subset containing none of a text's terms yields null. A text with fewer than `min_terms`
    lexicon terms falls back to the hash of all its terms, so it matches only texts with the same
    terms. Null text is treated as empty. Rows are deduplicated by keys and terms, and all other
    columns are ignored. Input already partitioned by one of the keys is not shuffled again.
    """
    terms = sort_array(_term_hashes(text))
    passthrough = struct(lit(True).alias("_present"), *carry)
    tokenized = docs.select(*keys, passthrough.alias("_carried"), terms.alias("_terms"))
    tokenized = tokenized.withColumn("_whole", xxhash64("_terms"))

    def compute_signatures(known_terms: Column) -> Column:
        hashes = when(
            F.size(known_terms) >= min_terms,
            _subset_hashes(known_terms, subset_depths, seed),
        )
        return hashes.otherwise(array_repeat("_whole", len(subset_depths)))

    if lexicon.size <= BROADCAST_TERMS:
        hashed = tokenized.withColumn(
            "_signatures", bind(_search_lexicon("_terms", lexicon), compute_signatures)
        )
        # Unlike `dropDuplicates`, this sorts by the keys in order, which later steps can reuse.
        first_values = (first(name).alias(name) for name in ("_carried", "_signatures"))
        hashed = hashed.groupBy(*keys, "_whole").agg(*first_values)
    else:
        joined = _join_lexicon(tokenized, lexicon, keys)
        hashed = joined.withColumn(
            "_signatures", bind(col("_known"), compute_signatures)
        )
    passthrough_cols = (col("_carried")[name].alias(name) for name in carry)
    return hashed.select(
        *keys, *passthrough_cols, col("_signatures").alias("signatures")
    )


def signature_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of equal hashes in two `signatures`, ignoring positions null in both."""

    def hashes_match(left: Column, right: Column) -> Column:
        return when(left.isNotNull() | right.isNotNull(), left.eqNullSafe(right))

    def match_ratio(matches: Column) -> Column:
        return try_divide(F.size(array_remove(matches, False)), F.size(matches))

    return coalesce(
        bind(array_compact(zip_with(one, other, hashes_match)), match_ratio), lit(1.0)
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as colon-separated hex hashes, with an empty field for each null."""
    return array_join(transform(signatures, lambda x: lower(F.hex(x))), ":", "")
