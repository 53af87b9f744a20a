import random

import pytest

from straphanger.llm.components import connected_components
from straphanger.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from straphanger.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.support import documents, make_near_duplicate, prose, with_edge_case_rows
from tests.support import collect_by_key, count_shuffled_rows


def test_connected_components_handles_path_star_and_degenerate_edges(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    edges_df = spark.createDataFrame([*edges, *edges, (None, 5)], "a bigint, b bigint")
    with Workspace(spark) as workspace:
        roots = dict(connected_components(edges_df, workspace).collect())
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def corpus():
    rng = random.Random(4)
    source = prose(rng, 200)
    long_text = prose(rng, 30_000)
    texts = [
        source,
        source.title(),
        long_text,
        make_near_duplicate(rng, long_text, 100),
    ]
    texts += [make_near_duplicate(rng, source, rng.randrange(1, 6)) for _ in range(70)]
    texts.append(prose(rng, 200))
    for _ in range(25):
        texts.append(make_near_duplicate(rng, texts[-1], 2))
    # Pairs sharing 17 and 16 of 20 shingles: exactly at the Jaccard threshold and just below it.
    for letter, prefix_length in (("p", 21), ("q", 20)):
        words = [f"{letter}{i}" for i in range(24)]
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    texts += ["Two Words", "two\nwords", "words two", "É b", "é b"]
    texts += ["la " * 9, "la " * 90, "la " * 4]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_shingles", [1_000_000, 9_000], ids=["whole", "in_blocks"]
)
def test_matches_brute_force(spark, block_shingles):
    rows, texts = with_edge_case_rows(corpus())
    settings = MinHashSettings(min_percent=85, block_shingles=block_shingles)
    actual = collect_by_key(
        find_near_duplicate_groups(documents(spark, rows), settings), "doc_id"
    )
    expected = brute_force.find_near_duplicates(texts, 85)
    assert {
        key: (row["n_shingles"], row["component_id"]) for key, row in actual.items()
    } == expected
    assert all(
        row["kept"] == (key == row["component_id"]) for key, row in actual.items()
    )


@pytest.mark.parametrize("with_template", [False, True])
def test_template_variants_avoid_all_pairs_comparison(spark, with_template):
    """Each variant has 91% Jaccard similarity to the template, but only 83% to any other variant."""
    template = " ".join(f"w{i}" for i in range(104))
    texts = [template + "".join(f" own{n}x{k}" for k in range(10)) for n in range(600)]
    docs_df = documents(spark, enumerate(texts + [template] * with_template))
    settings = MinHashSettings(min_percent=85, block_shingles=5_000)
    results = []
    n_shuffled = count_shuffled_rows(
        spark, lambda: results.append(find_near_duplicate_groups(docs_df, settings))
    )
    assert results[0].filter("kept").count() == (1 if with_template else 600)
    assert n_shuffled < 10 * settings.bands * len(texts)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    deduped_df = drop_near_duplicates(empty_df)
    assert deduped_df.columns == empty_df.columns and deduped_df.count() == 0
