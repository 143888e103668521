"""Test helpers and small corpora. All texts are synthetic."""

import random
import re
import string
import struct

from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Texts that every operator must handle: null, empty, blank, unusual Unicode and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 ... !!!",
    "  Leading and   trailing blanks  ",
    "Ünïcödé ÉCOLE İstanbul ΣΟΦΟΣ straße",
    "日本語のテキストには空白がありません" * 20,
    "emoji 👩‍👩‍👧 🦜 and\N{NO-BREAK SPACE}other\N{EM SPACE}blanks \N{COMBINING ACUTE ACCENT}x",
    "nul\x00byte \x1f ▁ ▁▁meta <s> </s> <unk> <0x41> <|endoftext|> it's\ufffd",
    " " * 100 + "indented" + "\n" * 70,
    "ab" * 3000,
    " ".join(f"word{i % 977}" for i in range(40_000)),
]


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return WORD_PATTERN.findall((text or "").translate(lowercase_map))


def generate_words(seed, count, alphabet=string.ascii_lowercase):
    """Return a sorted list of `count` distinct random words."""
    rng, words = random.Random(seed), set()
    while len(words) < count:
        words.add("".join(rng.choices(alphabet, k=rng.randint(3, 9))))
    return sorted(words)


def build_sentencepiece_model(scores, model_type):
    """Serialize a SentencePiece model containing `<unk>` and the pieces in `scores`.

    `model_type` is 1 for unigram or 2 for BPE.
    """

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    pieces = (
        encode_field(1, token.encode()) + b"\x15" + struct.pack("<f", scores[token])
        for token in scores
    )
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    return (
        b"".join(encode_field(1, piece) for piece in (unknown_piece, *pieces)) + specs
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in names})


def index_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on each text and return the values in input order."""
    rows_by_id = index_by_id(create_documents_df(spark, texts).select("doc_id", column))
    return [rows_by_id[doc_id][1] for doc_id in range(len(texts))]


def find_connected_components(nodes, edges):
    """Map each node to its component by propagating the minimum ID until convergence."""
    components = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if components[src] != components[dst]:
                components[src] = components[dst] = min(
                    components[src], components[dst]
                )
                changed = True
    return components


def assert_no_python_udfs(df):
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
