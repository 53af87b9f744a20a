import random

import pytest

from straphanger.llm.queries import suffix_array_dedup
from straphanger.llm.repeated_bytes import remove_repeated_bytes
from straphanger.llm.suffix_array import compute_suffix_ranks
from straphanger.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.support import documents, make_near_duplicate, prose, with_edge_case_rows
from tests.support import collect_by_key


def test_suffix_ranks_match_naive_sort(spark):
    strings = dict(
        enumerate([b"mississippi", b"a" * 20, b"ab" * 9, b"mississippi", b"i", b"ssi"])
    )
    rows = [
        (key, pos, byte)
        for key, text in strings.items()
        for pos, byte in enumerate(text)
    ]
    symbols_df = spark.createDataFrame(
        rows, "doc_id bigint, position bigint, symbol bigint"
    )
    with Workspace(spark) as workspace:
        ranks = collect_by_key(compute_suffix_ranks(symbols_df, 20, workspace), "rank")
    sorted_suffixes = sorted((strings[key][pos:], key, pos) for key, pos, _ in rows)
    assert [(ranks[k]["doc_id"], ranks[k]["position"]) for k in range(len(rows))] == [
        (key, pos) for _, key, pos in sorted_suffixes
    ]


def corpus(length):
    rng = random.Random(2)
    source = prose(rng, 3000)
    ascii_text = source.encode("ascii", "ignore").decode()
    texts = [
        source,
        make_near_duplicate(rng, source, 30),
        make_near_duplicate(rng, source, 60),
        ascii_text,
    ]
    for i, size in enumerate([length - 1, length, length + 1] * 6):
        start = i * (length + 50)
        texts.append(
            f"{'#' * (i % 2)}{ascii_text[start : start + size]}{'@' * (i % 4)}"
        )
    passage = prose(rng, 200)
    for _ in range(80):
        start = rng.randrange(length // 4)
        shared = passage[
            start : start + length + rng.randrange(-length // 4, length // 4)
        ]
        texts.append(
            prose(rng, rng.randrange(30)) + shared + prose(rng, rng.randrange(30))
        )
    repeated = prose(rng, 100)
    split_text = prose(rng, 100).encode("ascii", "ignore").decode()[:length]
    texts += [
        f"{repeated} | {repeated}",
        split_text,
        split_text[: length // 2],
        split_text[length // 2 :],
    ]
    texts += ["y" * length, "z" * (length + 1), "tick tock " * 90, "é" * length + "ê"]
    return [
        *texts,
        "".join(rng.choice("ab") for _ in range(3000)),
        prose(rng, 150_000) + repeated,
    ]


@pytest.mark.parametrize("length", [400, 24])
def test_matches_brute_force(spark, length):
    rows, texts = with_edge_case_rows(corpus(length))
    actual = collect_by_key(
        remove_repeated_bytes(documents(spark, rows), length), "doc_id"
    )
    expected = brute_force.repeated_bytes(texts, length)
    assert {key: (row["spans"], row["kept"]) for key, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert (
            row["n_bytes"]
            == len(texts[doc_id].encode())
            == row["n_removed"] + len(row["kept"])
        )


def test_duplicate_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic 80-word passages: a 399-byte duplicate, a 400-byte duplicate and a unique one.
    short, long, unique = (
        "".join(f"{letter}{n:03} " for n in range(80)) for letter in "abc"
    )
    texts = [
        f"({short[:-1]})",
        f"[{short[:-1]}]",
        f"({long})",
        f"[{long}]",
        f"({unique})",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = suffix_array_dedup(spark, str(tmp_path)).orderBy("doc_id")
    sizes = result_df.select("n_bytes", "n_removed", "n_spans").collect()
    assert sizes == [
        (401, 0, 0),
        (401, 0, 0),
        (402, 400, 1),
        (402, 400, 1),
        (402, 0, 0),
    ]


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
