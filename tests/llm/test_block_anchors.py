import random

import pytest

from straphanger.llm.block_anchors import remove_duplicate_passages
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_near_duplicate,
    prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_by_key


def corpus():
    rng = random.Random(1)
    source, passage = prose(rng, 300), prose(rng, 40)
    texts = [
        source,
        make_near_duplicate(rng, source, 12),
        source.replace(" ", "\t\n"),
        source.upper(),
    ]
    for size in range(10, 18):
        for shift in range(8):
            words = source.split()[20 * shift + size : 20 * shift + 2 * size]
            texts.append(" ".join([prose(rng, shift), *words, prose(rng, size % 3)]))
    texts += [
        f"{prose(rng, rng.randrange(9))} {passage} {prose(rng, 5)}" for _ in range(60)
    ]
    texts += [
        "la " * 500,
        "la " * 13,
        "la " * 12,
        prose(rng, 400, 3),
        prose(rng, 400, 3),
    ]
    return [*texts, f"{prose(rng, 200_000)} {source}"]


@pytest.mark.parametrize("window", [13, 4])
def test_matches_brute_force(spark, window):
    rows, texts = with_edge_case_rows(corpus())
    actual = collect_by_key(
        remove_duplicate_passages(documents(spark, rows), window), "doc_id"
    )
    expected = brute_force.remove_repeated_passages(texts, window)
    assert {
        key: (row["spans"], split_words(row["text"])) for key, row in actual.items()
    } == expected
    for doc_id, row in actual.items():
        assert row["n_words"] == len(split_words(texts[doc_id]))
        assert row["n_removed"] == row["n_words"] - len(expected[doc_id][1])
        assert row["n_removed"] or row["text"] == texts[doc_id]


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).count() == 0
