"""Small test corpora and pure-Python reference implementations of shared logic. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns or look like nested field paths.
CONFLICTING_COLUMNS = "doc row id key digest words lines part node file _key _VALUE _record _hits _numbers _notice a.b".split()


def generate_text(seed, n_words, n_distinct=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct):x}" for _ in range(n_words))


def replace_random_words(text, n_changes, seed):
    """Return ``text`` with ``n_changes`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)

EDGE_CASE_ROWS = [
    (None, generate_text("no id", 70)),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "--- *** ---"),
    (9005, generate_text("repeated row", 70)),
    (9005, generate_text("repeated row", 70)),
    (9006, generate_text("shared id", 70)),
    (9006, generate_text("shared id", 69)),
    (9007, LONG_TEXT),
    (9008, "a" * 150_000),
    (9009, "Éa ÉA İß\x00\x01 日本語のテキスト  \U0001f3b5 é\x1c it's <|endoftext|>"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def with_conflicting_columns(df, replaced=""):
    """Add passthrough columns, plus the space-separated ``replaced`` columns that the operator must overwrite."""
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS + replaced.split())
    )


def make_documents_df(spark, rows, replaced=""):
    """Build a multi-partition documents DataFrame with extra columns that have conflicting names."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3), replaced
    )


def collect_and_check_passthrough(df):
    """Collect and return the rows, asserting that column names are unique and passthrough columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns) and set(CONFLICTING_COLUMNS) <= set(
        df.columns
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_document_texts(data_dir):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def corpus_order(row):
    """Return a sort key that orders rows by ID (nulls first), then by Spark's ``xxhash64`` of the text."""
    doc_id, text = row
    text_hash = (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    )
    return doc_id is not None, doc_id or 0, text_hash


def words_of(text):
    return [
        word.encode().lower()
        for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]
