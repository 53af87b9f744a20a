import random

import pytest

from straphanger.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.support import documents, prose, with_edge_case_rows
from tests.support import collect_by_key

LABELS = "doc_id bigint, quality int"


def junk(rng, n_words):
    """Generate synthetic spam: either uppercase words or a single repeated word."""
    words = prose(rng, n_words).split()
    return rng.choice(
        [" ".join(f"{w.upper()}!!!" for w in words), f"{words[0]} " * n_words]
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    texts = [(prose if i % 4 else junk)(rng, 300) for i in range(401)]
    rows, texts_by_id = with_edge_case_rows([*texts, prose(rng, 300_000)])
    true_labels = {doc_id: int(i % 4 > 0) for i, (doc_id, _) in enumerate(rows[:402])}
    return rows, texts_by_id, true_labels


def test_classifies_holdout_texts_and_scores_edge_cases(spark, corpus):
    rows, texts, true_labels = corpus
    train = list(true_labels.items())[:300]
    holdout = dict(list(true_labels.items())[300:])
    edge_case_labels = [
        (None, 1),
        (train[0][0], 1),
        (train[1][0], None),
        (train[2][0], 7),
        (10**9, 0),
    ]
    labels_df = spark.createDataFrame([*train, *train[:50], *edge_case_labels], LABELS)
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, labels_df, sample_rows=200)

    scored = collect_by_key(score_quality(docs_df, model), "doc_id")
    assert set(scored) == set(texts)
    assert (
        sum(scored[key]["predicted"] == label for key, label in holdout.items()) >= 99
    )
    for doc_id, row in scored.items():
        assert 0 <= row["score"] <= bool(texts[doc_id])
        assert row["predicted"] == (row["score"] >= 0.3)

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert set(collect_by_key(filtered_df, "doc_id")) == {
        key for key, row in scored.items() if row["predicted"]
    }
    assert (
        fit_quality_model(docs_df.repartition(5), labels_df, sample_rows=200) == model
    )


def test_long_text_score_is_consistent_with_its_chunks(spark):
    rng = random.Random(18)
    # Both synthetic vocabularies compress equally well, so only the dictionaries distinguish them.
    vocabs = [
        ["".join(rng.choices("etaoinshrd", k=7)) for _ in range(400)] for _ in range(2)
    ]
    texts = [
        " ".join(rng.choices(vocabs[n % 2], k=rng.randrange(60, 250)))
        for n in range(200)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS)
    model = fit_quality_model(documents(spark, enumerate(texts)), labels_df)

    bad_text, good_text = (" ".join(rng.choices(vocab, k=125_000)) for vocab in vocabs)
    docs_df = documents(
        spark, enumerate([bad_text, good_text, f"{good_text[:8000]} {bad_text}"])
    )
    scores = [row.score for row in sorted(score_quality(docs_df, model).collect())]
    assert scores == pytest.approx([0, 1, 0], abs=0.15)


@pytest.mark.parametrize("labelled, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labelled, score):
    docs_df = documents(spark, [(1, "some text"), (2, "other text")])
    model = fit_quality_model(docs_df, spark.createDataFrame(labelled, LABELS))
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert scores == pytest.approx([score] * 2)


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "SPAM!!!")])
    model = fit_quality_model(docs_df, spark.createDataFrame([(1, 1), (2, 0)], LABELS))
    assert all(0 < row.score < 1 for row in score_quality(docs_df, model).collect())


def test_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, spark.createDataFrame([(1, 1)], LABELS))
    assert score_quality(empty_df, model).count() == 0
