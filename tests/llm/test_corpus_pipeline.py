"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import pytest

import corpus_pipeline
from straphanger.llm.corpus import CORPUS_SCHEMAS, read_corpus_table
from straphanger.llm.workspace import store
from tests.builders import write_rows
from tests.llm.support import CONFLICTING_COLUMN_NAMES, prose
from tests.llm.test_quality import junk
from tests.support import collect_by_key

JUNK = 900
COPY = 901
FOOTER = 902
REFLOWED = 903
LEAK = 904


def write_corpus(folder, documents=(), labels=(), benchmark=()):
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        write_rows(folder / f"{name}.parquet", list(rows), CORPUS_SCHEMAS[name])
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(14)
    texts = {n: (prose if n % 4 else junk)(rng, 300) for n in range(160)}
    labels = [{"doc_id": n, "quality": int(n % 4 > 0)} for n in texts]
    benchmark_item = prose(rng, 30)
    footer = prose(rng, 12)
    texts[1] += f"\n{footer}"
    words = texts[3].split()
    texts |= {
        JUNK: junk(rng, 300),
        COPY: texts[2],
        FOOTER: f"{prose(rng, 300)}\n{footer}",
        REFLOWED: "\n".join(" ".join(words[i : i + 60]) for i in range(0, 290, 60)),
        LEAK: f"{prose(rng, 150)} {benchmark_item} {prose(rng, 150)}",
        905: None,
        906: "",
    }
    documents = [
        {
            "doc_id": n,
            "text": text,
            "lang": ["en", None][n % 2],
            "source": ["a", "a", None][n % 3],
        }
        for n, text in texts.items()
    ]
    documents += [documents[5], documents[6] | {"doc_id": None}]
    return (
        write_corpus(
            tmp_path, documents, labels, [{"item_id": 1, "text": benchmark_item}]
        ),
        texts,
    )


def test_each_stage_removes_only_expected_documents(spark, planted):
    data_dir, texts = planted
    docs_df = read_corpus_table(spark, data_dir, "documents")
    docs_df = docs_df.select(
        "*", *(docs_df.lang.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    columns = docs_df.columns
    remaining_ids = set(texts)
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir))
        rows_by_id = collect_by_key(docs_df, "doc_id")
        assert docs_df.columns == columns
        removed_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert removed_by_stage == [
        {*range(0, 160, 4), JUNK, 905, 906},
        {COPY},
        {REFLOWED},
        {LEAK},
    ]
    for doc_id, row in rows_by_id.items():
        expected = texts[doc_id].split("\n")[0] if doc_id == FOOTER else texts[doc_id]
        assert (row["text"], row["n_chars"]) == (expected, len(expected))

    mixed_pdf = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).toPandas()
    assert (
        set(mixed_pdf.doc_id) < remaining_ids
        and 0.36 < mixed_pdf.source.isna().mean() < 0.47
    )


def test_job_resumes_after_failure(spark, tmp_path, monkeypatch, capsys):
    data_dir = write_corpus(tmp_path, [{"doc_id": n} for n in range(5)])
    argv = ["--data", data_dir, "--output", str(tmp_path / "output")]

    def run_filters(**conditions):
        stages = [
            (name, lambda _, df, __, c=c: df.where(c)) for name, c in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(argv)

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_filters(first="doc_id > 0", second=failing_condition)
    run_filters(first=failing_condition, second="doc_id < 4")
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 3 rows\n"

    argv[1] = f"file://{data_dir}"
    with pytest.raises(ValueError, match="other settings"):
        run_filters(first="true")


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert mixed_df.count() == 0
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
    ]
