import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from straphanger.llm.mixing import MixSettings, fit_domain_model, fit_mixture, resample
from tests.llm.support import documents, with_edge_case_rows
from tests.support import collect_by_key, records

LABELS_SCHEMA = "doc_id bigint, domain string"
TOPICS = ["news"] * 6 + ["code"] * 3 + ["law"]


def make_topic_text(rng, topic, n_words):
    return " ".join(
        f"{rng.choice([topic, 'any'])}{rng.randrange(30)}" for _ in range(n_words)
    )


def with_sources(df):
    """Add a source column in which about half of the rows share one value and some are null."""
    source = lit(["web", "web", "web", "books", "forum", None])[
        pmod(xxhash64("doc_id"), 6)
    ]
    return df.withColumn("source", source)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(13)
    texts = [
        make_topic_text(rng, topic, rng.randrange(20, 90)) for topic in TOPICS * 90
    ]
    rows, _ = with_edge_case_rows(
        [*texts, "news1 law1 code1", make_topic_text(rng, "news", 3000)]
    )
    true_domains = {doc_id: topic for (doc_id, _), topic in zip(rows, TOPICS * 90)}
    label_rows = [
        *list(true_domains.items())[:300] * 2,
        (None, "law"),
        (5, None),
        (10**9, "unknown"),
    ]
    docs_df = with_sources(documents(spark, rows))
    return (
        docs_df,
        true_domains,
        fit_domain_model(
            docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA), 250
        ),
    )


def test_expected_tokens_meet_domain_and_source_targets(corpus):
    docs_df, true_domains, model = corpus
    domain_weights = {"news": 0.4, "code": 0.4, "law": 0.2}
    source_weights = {"web": 2, "books": 2, None: 1}
    mixture = fit_mixture(
        docs_df,
        model,
        MixSettings(domain_weights, source_weights | {"absent": 5}, size=0.5),
    )
    rates = mixture.rates.toPandas().set_index("doc_id")
    posteriors = pd.DataFrame(list(rates.posteriors), rates.index)
    assert (
        posteriors.idxmax(axis=1)[list(true_domains)] == pd.Series(true_domains)
    ).mean() > 0.99
    assert posteriors.sum(axis=1).to_numpy() == pytest.approx(1)
    assert posteriors.max(axis=1)[rates.n_tokens == 3].min() < 0.9

    token_shares = rates.rate * rates.n_tokens / (0.5 * rates.n_tokens.sum())
    assert dict(token_shares @ posteriors) == pytest.approx(domain_weights, abs=2e-3)
    source_shares = dict(token_shares.groupby(rates.source.fillna("none")).sum())
    assert source_shares == pytest.approx(
        {"web": 0.4, "books": 0.4, "none": 0.2, "forum": 0}, abs=2e-3
    )
    assert rates.rate.between(0, 4).all() and not rates.rate[rates.n_tokens == 0].any()
    assert ((rates.copies - rates.rate).abs() < 1).all()
    assert rates.copies.sum() == pytest.approx(rates.rate.sum(), rel=0.1)

    resampled_df = resample(docs_df, mixture)
    assert resampled_df.columns == [*docs_df.columns, "copy_no"]
    copy_counts = Counter(
        doc_id for doc_id, _ in collect_by_key(resampled_df, "doc_id", "copy_no")
    )
    assert copy_counts == dict(rates.copies[rates.copies > 0])


def test_infeasible_target_is_capped_and_reported(corpus):
    docs_df, _, model = corpus
    settings = MixSettings({"law": 1}, max_rate=2, max_steps=4)
    law_totals = collect_by_key(
        fit_mixture(docs_df, model, settings).totals, "facet", "name"
    )["domain", "law"]
    assert law_totals["expected"] == pytest.approx(2 * law_totals["supply"], rel=0.02)
    assert law_totals["target"] > 5 * law_totals["supply"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed corpus and its model: a hot source (1/3 of tokens), 19 equal ones and a rare one (0.1%)."""
    rng = random.Random(14)
    sources = ["hot"] * 334 + [f"even{n}" for n in range(19)] * 35 + ["rare"]
    rows = [
        (n, make_topic_text(rng, TOPICS[n % 10], 30), source)
        for n, source in enumerate(sources)
    ]
    docs_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["doc_id", "text", "source"])
    )
    labels_df = spark.createDataFrame(
        [(n, TOPICS[n % 10]) for n in range(200)], LABELS_SCHEMA
    )
    return docs_df, fit_domain_model(docs_df, labels_df)


def test_rare_source_meets_target_under_skew(skewed, caplog):
    totals = collect_by_key(fit_mixture(*skewed).totals, "facet", "name")
    rare_totals = totals["source", "rare"]
    assert rare_totals["expected"] / rare_totals["supply"] == pytest.approx(
        7.6, rel=0.01
    )
    for total in totals.values():
        assert total["is_met"] and total["expected"] == pytest.approx(
            total["target"], rel=5e-3
        )
    assert "not met" not in caplog.text


def test_tiny_target_is_met_when_other_targets_start_converged(spark):
    rows = [(1, "word " * 20_000, "hot"), (2, "word", "rare")]
    docs_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["doc_id", "text", "source"])
    )
    model = fit_domain_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    mixture = fit_mixture(
        docs_df, model, MixSettings(source_weights={"hot": 19_995, "rare": 6})
    )
    assert collect_by_key(mixture.rates, "doc_id")[2]["rate"] == pytest.approx(
        6, rel=5e-3
    )


def test_reports_targets_unmet_due_to_max_rate(skewed, caplog):
    mixture = fit_mixture(*skewed, MixSettings(max_rate=4))
    rare_totals = collect_by_key(mixture.totals, "facet", "name")["source", "rare"]
    assert (
        rare_totals["expected"] == pytest.approx(4 * rare_totals["supply"])
        and not rare_totals["is_met"]
    )
    assert "not met; source rare gets 120 tokens for 228" in caplog.text


def test_rejects_weights_matching_no_domain(corpus):
    with pytest.raises(ValueError, match="needs a positive one"):
        fit_mixture(corpus[0], corpus[2], MixSettings({"poetry": 1}))


def test_empty_documents_and_labels(spark):
    empty_df = with_sources(documents(spark, []))
    mixture = fit_mixture(
        empty_df, fit_domain_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert records(mixture.rates) == records(resample(empty_df, mixture)) == []
