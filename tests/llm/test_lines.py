import random

import pytest

from straphanger.llm.lines import (
    LineDedupSettings,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm import brute_force
from tests.llm.support import documents, make_near_duplicate, prose, with_edge_case_rows
from tests.support import collect_by_key


def corpus():
    rng = random.Random(5)
    sources = [prose(rng, size) for size in (6, 12, 30, 60, 400)]
    lines = [
        make_near_duplicate(rng, line, rng.randrange(2 + len(line) // 50))
        for line in sources * 60
    ]
    lines += [prose(rng, rng.randrange(1, 14), 25) for _ in range(500)]
    lines += [
        "a b c d e",
        "A B C D",
        "a b c",
        "e\td c b a a\r",
        "",
        " ",
        "",
        "É",
        "é",
    ] * 2
    long_line = prose(rng, 40_000, 10**6)
    lines += [long_line, make_near_duplicate(rng, long_line, 200)]
    rng.shuffle(lines)
    return ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]


@pytest.mark.parametrize(
    "settings",
    [
        LineDedupSettings(),
        LineDedupSettings(70, slot_bits=10, first_candidates=1, slice_entries=2000),
    ],
    ids=["default", "crowded"],
)
def test_matches_brute_force(spark, settings):
    rows, texts = with_edge_case_rows(corpus())
    actual = collect_by_key(
        find_duplicate_lines(documents(spark, rows), settings), "doc_id"
    )
    expected = brute_force.find_near_duplicate_lines(texts, settings.min_percent)
    assert {key: row["removed"] for key, row in actual.items()} == expected
    for doc_id, row in actual.items():
        lines = texts[doc_id].split("\n") if texts[doc_id] else []
        remaining_lines = [
            line for line_no, line in enumerate(lines) if line_no not in row["removed"]
        ]
        assert (row["n_lines"], row["text"]) == (len(lines), "\n".join(remaining_lines))


def test_finds_all_matches_when_words_are_split_across_tasks(spark):
    rng = random.Random(6)
    texts = {doc_id: prose(rng, rng.randrange(4, 16), 30) for doc_id in range(400)}
    result_df = find_duplicate_lines(
        documents(spark, texts.items()), LineDedupSettings(slice_entries=4)
    )
    removed = dict(result_df.select("doc_id", "removed").collect())
    assert removed == brute_force.find_near_duplicate_lines(texts, 80)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    deduped_df = drop_duplicate_lines(empty_df)
    assert deduped_df.columns == empty_df.columns and deduped_df.count() == 0
