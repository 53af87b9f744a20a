"""Check the built-in corpus queries on the sample tables against pure Python references."""

import base64
import zlib
from hashlib import sha1, sha256

import pytest

from straphanger.llm import queries
from straphanger.session import action_pool
from tests.llm import brute_force
from tests.llm.support import split_words
from tests.llm.test_personal_data import reference_rule_spans
from tests.support import pairwise_auc, read_pandas

QUERIES = [
    queries.suffix_array_dedup,
    queries.near_duplicates,
    queries.line_dedup,
    queries.mixing_rates,
    queries.substring_dedup,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.archived_pages,
    queries.quality_scores,
]


@pytest.fixture(scope="module")
def result(spark, small_tables):
    """Yield a function returning a query's rows by ID. The ``QUERIES`` are small, so they run concurrently."""

    def run_query(query):
        return query(spark, small_tables).collect()

    with action_pool(spark, 3) as submit:
        futures = {query: submit(run_query, query) for query in QUERIES}
        yield lambda query: {row[0]: row[1:] for row in futures[query].result()}


@pytest.fixture(scope="module")
def texts(small_tables):
    return read_pandas(small_tables, "documents").set_index("doc_id").text.to_dict()


def test_suffix_array_dedup(result, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert result(queries.suffix_array_dedup) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, (spans, deduped) in brute_force.repeated_bytes(texts, 400).items()
    }


def test_near_duplicates(result, texts):
    assert result(queries.near_duplicates) == {
        doc_id: (cluster_size, root_id, root_id == doc_id)
        for doc_id, (cluster_size, root_id) in brute_force.find_near_duplicates(
            texts, 85
        ).items()
    }


def test_line_dedup(result, texts):
    removed = {doc_id: row[2] for doc_id, row in result(queries.line_dedup).items()}
    assert removed == brute_force.find_near_duplicate_lines(texts, 80)


def test_mixing_rebalances_predicted_languages(result, small_tables):
    documents = read_pandas(small_tables, "documents")
    rate_rows = map(result(queries.mixing_rates).get, documents.doc_id)
    _, documents["tokens"], predicted, _, documents["rate"], _ = zip(*rate_rows)
    assert (documents.lang == list(predicted)).mean() > 0.95
    target_weights = documents.groupby("lang").tokens.sum() ** 0.5
    mixed_tokens = (documents.tokens * documents.rate).groupby(documents.lang).sum()
    assert (
        mixed_tokens / documents.tokens.sum() - target_weights / target_weights.sum()
    ).abs().max() < 0.02


def test_substring_dedup(result, texts):
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert result(queries.substring_dedup) == {
        key: (
            sizes[key],
            sizes[key] - len(deduped),
            sha256(" ".join(deduped).encode()).hexdigest(),
        )
        for key, (_, deduped) in brute_force.remove_repeated_passages(texts, 13).items()
    }


def test_benchmark_leaks(result, texts, small_tables):
    items = read_pandas(small_tables, "benchmark").text.str.lower()
    expected = {
        key: any(item in text.lower() for item in items) for key, text in texts.items()
    }
    assert {
        key: row[0] for key, row in result(queries.benchmark_leaks).items()
    } == expected
    assert any(expected.values())


def test_personal_data_spans(result, texts):
    actual = result(queries.personal_data_spans)
    for doc_id, text in texts.items():
        serialized = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in reference_rule_spans(text)
        )
        counts = (serialized.count(kind) for kind in ("email", "ip", "card", "phone"))
        assert actual[doc_id][:5] == (*counts, sha256(serialized.encode()).hexdigest())
        assert actual[doc_id][5].startswith(serialized)


def test_archived_pages(result, small_tables):
    pages = (
        read_pandas(small_tables, "pages").set_index("page_id").html.str.encode("utf-8")
    )
    assert {
        page_id: row[:2] for page_id, row in result(queries.archived_pages).items()
    } == {
        page_id: (len(payload), base64.b32encode(sha1(payload).digest()).decode())
        for page_id, payload in pages.items()
    }


def test_quality_scores(result, texts, small_tables):
    actual, labels = result(queries.quality_scores), read_pandas(small_tables, "labels")
    is_holdout = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts}
    assert {doc_id: row[0] for doc_id, row in actual.items()} == is_holdout
    labels = labels[labels.doc_id.map(is_holdout)]
    assert (
        pairwise_auc(labels.quality, [actual[doc_id][1] for doc_id in labels.doc_id])
        > 0.9
    )
