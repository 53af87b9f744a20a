import random
import re
from itertools import combinations, pairwise
from zlib import crc32

import pytest

from straphanger.llm.spot_signatures import (
    COMMON_WORDS,
    format_fingerprint,
    fingerprint_documents,
    likeness,
    match_documents,
    signatures,
)
from tests.llm.support import documents, make_near_duplicate, prose, with_edge_case_rows
from tests.support import collect_by_key

ANCHOR_TOKENS = {"\n", *" ".join(COMMON_WORDS.values()).split()}


def reference_signatures(text, chain_length=2, distance=1):
    tokens = re.findall(r"[^\W_]+|\n", f"\n{text.lower()}\n")
    signature_set = set()
    winnowed_positions = {
        min(
            range(window_start, window_start + chain_length + 1),
            key=lambda pos: crc32(tokens[pos].encode()),
        )
        for start, end in pairwise(
            i for i, token in enumerate(tokens) if token in ANCHOR_TOKENS
        )
        if tokens[start] == tokens[end] == "\n" or end - start - 1 > 12
        for window_start in range(start + 1, end - chain_length)
    }
    for pos, token in enumerate(tokens):
        next_words = [
            word for word in tokens[pos + 1 : pos + 60] if word not in ANCHOR_TOKENS
        ]
        chain_words = next_words[distance - 1 :: distance][:chain_length]
        if pos in winnowed_positions or (token in ANCHOR_TOKENS and chain_words):
            signature_set.add((token, *chain_words))
    return signature_set


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def make_article(rng, n_words):
    fillers = ["the", "The", "of", "und", "de la", "\n", ", ", "", "", "", "", ""]
    return " ".join(
        f"{word} {rng.choice(fillers)}".strip(" ")
        for word in prose(rng, n_words).split()
    )


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_similarity_matches_jaccard_of_reference_signatures(spark, chain, distance):
    rng = random.Random(10)
    source = make_article(rng, 200)
    texts = [
        source,
        source.upper(),
        make_near_duplicate(rng, source, 9),
        make_article(rng, 200),
        "the of",
        "",
        "word",
    ]
    pairs_df = spark.createDataFrame(combinations(texts, 2), "a string, b string")
    signatures_df = pairs_df.select(
        "*", *(signatures(name, chain, distance).alias(name * 2) for name in "ab")
    )
    result_df = signatures_df.select(
        "a",
        "b",
        likeness("aa", "bb"),
        format_fingerprint("aa") == format_fingerprint("bb"),
    )
    for a, b, score, fingerprints_match in result_df.collect():
        left, right = (reference_signatures(text, chain, distance) for text in (a, b))
        assert (score, fingerprints_match) == (
            pytest.approx(jaccard(left, right)),
            left == right,
        )


@pytest.mark.parametrize("opening", ["", "the "], ids=["no_common_word", "a_stray_one"])
def test_signatures_cover_every_word_in_language_without_stopword_list(spark, opening):
    rng = random.Random(19)
    # Synthetic Cyrillic words.
    words = ["".join(rng.choices("абвгдежзиклмно", k=6)) for _ in range(80)]
    variants = [
        words,
        *([*words[:i], "иное", *words[i + 1 :]] for i in range(len(words))),
    ]
    docs_df = documents(
        spark, enumerate(opening + " ".join(variant) for variant in variants)
    )
    source_set, *edited_sets = (
        set(row.signatures) for row in sorted(fingerprint_documents(docs_df).collect())
    )
    assert all(0.75 < jaccard(source_set, edited_set) < 1 for edited_set in edited_sets)


def test_pruned_matching_finds_every_pair(spark):
    rng = random.Random(11)
    sources = [make_article(rng, size) for size in (6, 15, 40, 120, 300)]
    texts = [
        make_near_duplicate(rng, text, rng.randrange(1 + len(text) // 150))
        for text in sources * 14
    ]
    texts += [text[: len(text) * rng.randrange(75, 100) // 100] for text in sources * 6]
    rows, texts = with_edge_case_rows([*texts, make_article(rng, 30_000)])
    signatures_by_id = {
        doc_id: reference_signatures(text) for doc_id, text in sorted(texts.items())
    }
    class_ids = {
        doc_id: (
            next(
                other_id
                for other_id in signatures_by_id
                if signatures_by_id[other_id] == sigs
            )
            if sigs
            else doc_id
        )
        for doc_id, sigs in signatures_by_id.items()
    }
    canonical_ids = [
        doc_id
        for doc_id, sigs in signatures_by_id.items()
        if sigs and class_ids[doc_id] == doc_id
    ]
    scores = {
        (a, b): jaccard(signatures_by_id[a], signatures_by_id[b])
        for a, b in combinations(canonical_ids, 2)
    }

    members_df, pairs_df = match_documents(documents(spark, rows), slice_sets=4)
    assert dict(members_df.collect()) == class_ids
    actual = {
        key: row["likeness"]
        for key, row in collect_by_key(pairs_df, "class_id", "other_id").items()
    }
    assert actual == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= 0.8}
    )
    assert len(actual) > 50


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        fingerprint_documents(empty_df).count()
        == match_documents(empty_df).pairs.count()
        == 0
    )
