"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import random
import re

from pyspark.sql.functions import col

from straphanger.llm.personal_data import DISCOVERED_KIND, find_personal_data, redact
from tests.llm.support import documents, with_edge_case_rows
from tests.support import collect_by_key


def passes_luhn(digits):
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def reference_rule_spans(text):
    """Yield PII spans using a naive regex implementation of the detection rules."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield {"kind": kind, "start": match.start(), "end": match.end()}


def collect_discovered_values(findings, texts):
    return {
        texts[doc_id][span["start"] : span["end"]]
        for doc_id, row in collect_by_key(findings.spans, "doc_id").items()
        for span in row["spans"]
        if span["kind"] == DISCOVERED_KIND
    }


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = "a B @ . . - _ + ( ) 0 1 25 256 007 é 😀 ٣ x@y.z 1.2.3.4 +1 555 4111111111111111".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=60)) for _ in range(400)
    ]
    rows, texts = with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", "999.1.2.3.4.5 0001.2.3.4"]
    )
    actual = collect_by_key(find_personal_data(documents(spark, rows)).spans, "doc_id")
    assert set(actual) == set(texts)
    for doc_id, text in texts.items():
        rule_spans = [
            span for span in actual[doc_id]["spans"] if span["kind"] != DISCOVERED_KIND
        ]
        assert rule_spans == list(reference_rule_spans(text))
    assert (
        len(
            {
                span["kind"]
                for text in texts.values()
                for span in reference_rule_spans(text)
            }
        )
        == 4
    )


def test_long_character_runs_avoid_quadratic_backtracking(spark):
    texts = [
        "a" * 10**6 + " @",
        "7" * 10**6 + ".",
        "1." * 10**5,
        "+1" + "(" * 10**6,
        "1 " * 10**5,
    ]
    actual = collect_by_key(
        find_personal_data(documents(spark, enumerate(texts))).spans, "doc_id"
    )
    assert [len(actual[doc_id]["spans"]) for doc_id in range(5)] == [0, 0, 25_000, 0, 0]


def test_bootstraps_new_identifier_types_from_seed_contexts(spark):
    texts = [f"w{n}x Reach me: user{n}@example.org end{n}x" for n in range(6)]
    # No rule matches a handle, and "my alias" never precedes a rule match.
    texts += [f"reach me owl_{n}7 or{n}x not; my alias owl_{n}7" for n in range(4)]
    texts += ["my alias Fox_99", "we met fox_99 there"]
    # Negative cases: a context mostly followed by ordinary words, and one with too few seeds.
    texts += [f"the 10.0.0.{n}" for n in range(6)] + [
        "the v1.2.3",
        "the cat and the dog " * 30,
    ]
    texts += [f"order {n}00123" for n in range(9)] + ["order a@example.org"] * 20
    findings = find_personal_data(documents(spark, enumerate(texts)))
    handles = {"owl_07", "owl_17", "owl_27", "owl_37", "Fox_99", "fox_99"}
    assert collect_discovered_values(findings, texts) == handles
    assert {"reach me _", "my alias _"} <= set(
        collect_by_key(findings.patterns, "pattern")
    )


def test_trusted_patterns_match_any_token_shape_in_all_documents(spark):
    texts = [f"my alias user{n}@example.org" for n in range(6)]
    texts += [f"10.0.0.{n} opens it" for n in range(6)]
    texts += [
        "é😀 My alias: nightowl.",
        "né 4821 opens it",
        "my alias",
        "nothing here",
        "",
    ]
    findings = find_personal_data(documents(spark, enumerate(texts)))
    assert collect_discovered_values(findings, texts) == {"nightowl", "4821"}


def test_bootstrapping_converges_on_long_context_chain(spark):
    handle_groups = [[f"owl_{hop}{n}" for n in range(6)] for hop in range(7)]
    texts = [
        f"{prefix}{variant} {handle}"
        for hop, prefix in enumerate("abcdef")
        for handle in handle_groups[hop] + handle_groups[hop + 1]
        for variant in "vwxyz"
    ]
    seeds_df = spark.createDataFrame(
        [(handle,) for handle in handle_groups[0]], "instance string"
    )
    findings = find_personal_data(documents(spark, enumerate(texts)), seeds_df)
    assert collect_discovered_values(findings, texts) == {
        handle for group in handle_groups for handle in group
    }


def test_learns_patterns_from_custom_seeds_and_redacts_spans(spark):
    texts = [f"staff no AB-{n}000 😀 or +1 555 010.0.0.1" for n in range(5)]
    docs_df = documents(spark, [*enumerate(texts), (9, None)]).select("doc_id", "text")
    seeds_df = spark.createDataFrame(
        [(f"AB-{n}000",) for n in range(3)], "instance string"
    )
    annotated_df = docs_df.join(find_personal_data(docs_df, seeds_df).spans, "doc_id")
    redacted_rows = (
        annotated_df.select(redact(col("text"), col("spans"))).distinct().collect()
    )
    assert {text for (text,) in redacted_rows} == {
        None,
        "staff no [IDENTIFIER] 😀 or [PHONE]",
    }


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).spans.count() == 0
