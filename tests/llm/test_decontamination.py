"""Decontamination tests. All questions are synthetic and not taken from any real benchmark."""

import random

import pytest

from straphanger.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.support import documents, prose, with_edge_case_rows
from tests.support import collect_by_key, count_shuffled_rows

BENCHMARK_SCHEMA = "item_id bigint, text string, key string"
QUESTION_TEMPLATE = (
    "{0} carries {3} {5} of flour to the mill and {1} brings another {4} {5} along the road. "
    "How much more than {1} does {2} carry there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Mia", "Tom", 12, 7, "kg")
NUMERIC_QUESTION = "What is 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 + 11 + 12 + 13?"
SHORT_QUESTION = "Which river runs through old Vienna?"
INSTRUCTION_PREFIX = "which of the following is the best answer to"
INSTRUCTION_SUFFIX = "choose just one of the options given here below"
INSTRUCTION = f"{INSTRUCTION_PREFIX} {INSTRUCTION_SUFFIX}"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (2, NUMERIC_QUESTION),
    (None, SHORT_QUESTION),
    (4, "yes or no"),
    (5, None),
]

# Each text is paired with its expected (item_id, changed_slots), or None if it is uncontaminated.
CASES = [
    (ORIGINAL_QUESTION, (1, 0)),
    (ORIGINAL_QUESTION.upper().replace(" ", "\n"), (1, 0)),
    (
        QUESTION_TEMPLATE.format("Élodie", "Raj", "Élodie", "3.5", "twenty", "pounds"),
        (1, 8),
    ),
    (QUESTION_TEMPLATE.format("Ann", "Ann", "Bob", 3, 3, "kg"), None),
    (" ".join(ORIGINAL_QUESTION.split()[4:17]), (1, 0)),
    (" ".join(ORIGINAL_QUESTION.split()[4:16]), None),
    (ORIGINAL_QUESTION.replace("brings", "fetches"), (1, 0)),
    (NUMERIC_QUESTION, (2, 0)),
    ("What is " + " + ".join(map(str, range(20, 40))), None),
    (SHORT_QUESTION.replace("Vienna", "Prague"), (None, 1)),
    ("Which river runs through it? Say yes or no.", None),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [(*item, "extra") for item in BENCHMARK_ITEMS], BENCHMARK_SCHEMA
    )


def test_flags_only_copies_and_consistent_variants(spark, benchmark):
    rng = random.Random(12)
    case_texts = [f"{prose(rng, 30)} {text} {prose(rng, 30)}" for text, _ in CASES]
    long_text = f"{prose(rng, 200_000)} {'1.' * 50_000} {NUMERIC_QUESTION}"
    rows, texts = with_edge_case_rows([*case_texts, SHORT_QUESTION, long_text])
    leaks = [*(leak for _, leak in CASES), (None, 0), (2, 0)]
    expected = {doc_id: leak for (doc_id, _), leak in zip(rows, leaks) if leak}
    expected[max(texts)] = leaks[0]

    docs_df = documents(spark, rows)
    flagged = collect_by_key(flag_contaminated(docs_df, benchmark), "doc_id")
    assert set(flagged) == set(texts)
    actual = {
        k: (r["item_id"], r["changed_slots"])
        for k, r in flagged.items()
        if r["contaminated"]
    }
    assert actual == expected
    assert all(row["n_items"] == row["contaminated"] for row in flagged.values())

    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert set(collect_by_key(clean_df, "doc_id")) == set(texts) - set(expected)


def collect_leaks(spark, texts, items):
    """Return the matched and changed token counts, keyed by (text index, item index)."""
    benchmark_df = spark.createDataFrame(
        [(*item, None) for item in enumerate(items)], BENCHMARK_SCHEMA
    )
    leaks = collect_by_key(
        find_leaks(documents(spark, enumerate(texts)), benchmark_df),
        "doc_id",
        "item_id",
    )
    return {
        key: (row["matched_tokens"], row["changed_slots"]) for key, row in leaks.items()
    }


def test_fully_matches_variants_with_many_slots(spark):
    race_template = (
        "{0} runs {1} km in {2} minutes. {3} runs {4} km in {5} minutes. "
        "How many minutes faster is {0} per km?"
    )
    market_template = "{0} kauft {1} Äpfel und {2} Birnen für {3} Euro. Wie viele Früchte hat {0} im Korb?"
    items = [
        race_template.format("Tom", 5, 30, "Mia", 8, 45),
        market_template.format("Anna", 3, 4, 7),
    ]
    variants = [
        race_template.format("Raj", 6, 42, "Eva", 9, 72),
        market_template.format("Jonas", 5, 8, 12),
    ]
    inconsistent_variant = race_template.format("Raj", 6, 6, "Raj", 6, 6)
    assert collect_leaks(spark, [*variants, inconsistent_variant], items) == {
        (0, 0): (22, 7),
        (1, 1): (17, 5),
    }


def test_number_sequences_count_toward_leaks_without_join_explosion(spark):
    rng = random.Random(17)

    def make_numbers():
        return " ".join(map(str, rng.sample(range(10**6), 14)))

    items = [f"find the median of {make_numbers()}" for _ in range(200)]
    texts = [
        f"find the median of {make_numbers()}",
        items[5].removeprefix("find the median of"),
    ]
    texts += [f"sales by month {make_numbers()}" for _ in range(300)]
    actual = {}
    n_shuffled = count_shuffled_rows(
        spark, lambda: actual.update(collect_leaks(spark, texts, items))
    )
    assert actual == {(0, n): (18, 14) for n in range(200)} | {(1, 5): (14, 0)}
    n_shifts = 13
    assert n_shuffled < len(items) * len(texts) * n_shifts / 10


def test_detects_leaks_in_scripts_without_spaces(spark):
    apples_template = "小明有{}个苹果，他给了妹妹{}个，现在还剩下多少个苹果？"
    items = [
        "世界上最长的河流是哪一条，它流经哪些国家？",
        "日本でいちばん高い山はどこにありますか？",
        "แม่น้ำที่ยาวที่สุดในโลกชื่ออะไร",
        apples_template.format(8, 3),
        "对不对？",
    ]
    texts = [
        f"今天的quiz题目{items[0]}请回答",
        f"では{items[1]}",
        f"คำถามคือ{items[2]}ครับ",
    ]
    texts += [
        apples_template.format(12, 5),
        "世界上最长的桥在这里，对不对？",
        "aé" * 200_000,
    ]
    changed_slots = {
        key: n for key, (_, n) in collect_leaks(spark, texts, items).items()
    }
    assert changed_slots == {(0, 0): 0, (1, 1): 0, (2, 2): 0, (3, 3): 2}


def randomize_names_and_numbers(rng, words):
    names = ["Ann", "Bob", "Cem", "Dee"]
    return [
        (
            rng.choice(names)
            if word.istitle()
            else str(rng.randrange(4)) if word.isdigit() else word
        )
        for word in words
    ]


def make_question(rng, n_words):
    vocabulary = "sells buys apples pears from with and how many left".split()
    return randomize_names_and_numbers(
        rng, rng.choices([*vocabulary, "Name", "Name", "0"], k=n_words)
    )


def test_overlapping_items_match_brute_force(spark, either_size):
    rng = random.Random(15)
    questions = [make_question(rng, rng.randrange(4, 22)) for _ in range(12)]
    questions += [
        randomize_names_and_numbers(rng, question) for question in questions[:4]
    ]
    templates = [
        "{}",
        f"{INSTRUCTION_PREFIX} {{}}",
        f"{INSTRUCTION_PREFIX} {{}} {INSTRUCTION_SUFFIX}",
        f"{INSTRUCTION} {{}}",
    ]
    items = dict(
        enumerate(
            sorted({rng.choice(templates).format(" ".join(q)) for q in questions * 2})
        )
    )

    def make_excerpt():
        words = rng.choice(list(items.values())).split()
        words = words[rng.choice([0, 0, 3, 7]) :][: rng.randrange(8, 30)]
        return rng.choice(
            [words, randomize_names_and_numbers(rng, words)]
        ) + make_question(rng, rng.randrange(3))

    passages = [
        " ".join(make_excerpt() + make_excerpt() * rng.randrange(3)) for _ in range(40)
    ]
    texts = dict(
        enumerate([*passages, *(f"as they say {text}" for text in passages[:10])])
    )
    settings = LeakSettings(filter_blocks=8)
    benchmark_df = spark.createDataFrame(
        [(*item, None) for item in items.items()], BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(documents(spark, texts.items()), benchmark_df, settings)
    actual = collect_by_key(leaks_df, "doc_id", "item_id")
    actual = {
        key: (row["matched_tokens"], row["changed_slots"])
        for key, row in actual.items()
    }
    assert actual == brute_force.leaks(texts, items, settings)
    assert sum(n_changed > 0 for _, n_changed in actual.values()) > 5


def test_texts_shorter_than_window_match_only_their_own_items(spark):
    texts = [
        SHORT_QUESTION,
        "how deep is the ocean here",
        "one more very short question",
        ORIGINAL_QUESTION,
    ]
    benchmark_df = spark.createDataFrame(
        [(*item, None) for item in enumerate(texts)], BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert set(collect_by_key(leaks_df, "doc_id", "item_id")) == {
        (n, n) for n in range(len(texts))
    }


@pytest.mark.parametrize(
    "phrase, n_items",
    [(INSTRUCTION_PREFIX, 0), (INSTRUCTION, 300)],
    ids=["too_short", "long_enough"],
)
def test_phrase_in_all_documents_and_items_avoids_join_explosion(
    spark, phrase, n_items
):
    rng = random.Random(16)
    items = [(n, " ".join([phrase, *make_question(rng, 12)]), None) for n in range(300)]
    suffixes = [
        f"{'so ' * n}{phrase}" * (phrase == INSTRUCTION_PREFIX) for n in range(600)
    ]
    docs_df = documents(
        spark, enumerate(f"{prose(rng, 9)} {phrase} so {suffix}" for suffix in suffixes)
    )
    actual = []

    def collect_flagged():
        actual.extend(
            flag_contaminated(
                docs_df, spark.createDataFrame(items, BENCHMARK_SCHEMA)
            ).collect()
        )

    assert count_shuffled_rows(spark, collect_flagged) < len(items) * len(suffixes) / 3
    assert [row.n_items for row in actual] == [n_items] * len(suffixes)


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert (
        find_leaks(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 0
    )
