"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

# Column names that operators use internally and that may also appear in an input.
CONFLICTING_COLUMN_NAMES = [
    "runs",
    "removed",
    "score",
    "bucket",
    "line",
    "place",
    "spans",
    "rate",
    "odd.name",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def prose(rng, n_words, vocabulary=5000):
    """Generate random words of varying length and frequency, some with non-ASCII characters."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("etaoinsré京"[int(d)] for d in str(n)) * (1 + n % 3) for n in word_ids
    )


def make_near_duplicate(rng, text, n_edits):
    """Return a near-duplicate of ``text`` with some words replaced or dropped."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = [f"new{rng.randrange(10**6)}"] * (rng.random() < 0.7)
    return " ".join(words)


def documents(spark, rows):
    """Create a multi-partition DataFrame of (doc_id, text) rows, plus columns with conflicting names."""
    rows = list(rows)
    random.Random(0).shuffle(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(extra_columns | columns)).repartition(3)


def with_edge_case_rows(texts):
    """Return rows for ``texts`` plus edge cases, and the expected text for each document ID."""
    edge_cases = [
        None,
        "",
        " \t\r\n ",
        "one",
        "x" * 3000,
        "no break here \x00 😀",
        None,
        "",
    ]
    rows = [(3 * i - 7, text) for i, text in enumerate([*texts, *edge_cases])]
    rows.append((2**62 + 1, texts[0]))
    expected = {doc_id: text or "" for doc_id, text in rows}
    duplicate_id_rows = [rows[0], (rows[1][0], None), (rows[1][0], rows[1][1][:-1])]
    return [*rows, *duplicate_id_rows, (None, texts[1])], expected
