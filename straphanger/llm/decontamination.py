"""Detect benchmark questions in a corpus, including variants with changed numbers, names or units.

A text is normalized to a *template* by replacing those values with typed placeholders, or *slots*.
Sliding token windows (n-grams) of the document and benchmark item templates are joined by hash. A
match counts only if it fills the slots consistently: where the item repeats a name, so must the
document, and distinct values must stay distinct. Windows of the plain lower-cased tokens are joined
as well, so a verbatim copy is found regardless of its case or number of slots. A token is a word, a
number or a unit symbol; in scripts written without spaces, it is a single letter.

A phrase may occur in many items and in a large part of the corpus. Two lossless optimizations
prevent a join explosion: documents with identical hits are evaluated once, and an item's common
phrases, too short to be a leak, are looked up only for documents that also match it elsewhere.

The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from straphanger.llm.corpus import (
    join_annotations,
    join_skewed,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from straphanger.llm.workspace import Workspace, store
from straphanger.operators.joins import join_lookup

# Spelled-out numbers, and the measurement and currency units recognised after a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million
""".split()
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mph kph mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre gallon cup second sec minute min hour hr day week month
    year cent dollar euro yen percent degree
""".split()

_UNIT_SYMBOL_PATTERN = "[%$€£¥°]"
# Scripts written without spaces: Thai, Lao, Burmese, Khmer and the Tai scripts, Balinese and
# Javanese; then kana, Bopomofo, Han and Yi. Each letter, with its combining marks, is one token.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u1950-\u1AAF\u1B00-\u1B7F\uA980-\uAADF"
    r"\u3005-\u312F\u31A0-\uA4CF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)
# The first alternative is a fast path that lets ASCII letters skip the range checks.
_SPACED_WORD_PATTERN = (
    rf"(?:[a-zA-Z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++"
)
_TOKEN_PATTERN = rf"{_SPACED_WORD_PATTERN}|\p{{L}}\p{{M}}*+|\p{{N}}++(?:[.,]\p{{N}}++)*+|{_UNIT_SYMBOL_PATTERN}"
_PLACEHOLDER_RULES = (
    (rf" (?:\p{{N}}\S*+|(?i:{'|'.join(NUMBER_WORDS)})(?= ))", " <number>"),
    (
        rf"(<number>) (?i:(?:{'|'.join(UNITS)})s?)(?= )| {_UNIT_SYMBOL_PATTERN}",
        "$1 <unit>",
    ),
    (r" \p{Lu}\p{Ll}\S*+", " <name>"),
)
_FILTER_BITS_PER_KEY = 3


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection.

    A document leaks an item if matching windows of ``window`` tokens cover at least ``min_tokens``
    of the item. Shorter items must be fully covered, and items under ``shortest_item`` tokens are
    skipped as too generic. A match with changed values needs at least ``min_words`` non-slot tokens
    across all its windows.
    Consistency is the fraction of distinct substitutions that a one-to-one mapping could explain.

    The item windows are broadcast as a Bloom filter of at most ``filter_blocks`` 64-bit blocks.
    Its size does not affect results; allow one block for every five benchmark tokens.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    min_words: int = 4
    min_consistency: float = 0.8
    filter_blocks: int = 1 << 21


class _LeakResult(NamedTuple):
    """Leak detection results, grouped into cases of documents with identical hits.

    ``cases`` maps each ``doc_id`` with hits to its ``case_id``, the smallest id in its group.
    ``leaks`` has one row per ``case_id`` and leaked item.
    """

    cases: DataFrame
    leaks: DataFrame

    def per_document(self, case_annotations: DataFrame) -> DataFrame:
        return join_skewed(self.cases, case_annotations, "case_id").drop("case_id")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``item_tokens``, ``matched_tokens`` and
    ``changed_slots``, the number of matched tokens that the document has only with a different
    value. Items are deduplicated by text, keeping the smallest id. Null or empty texts, or an empty
    table on either side, produce no matches. Ids follow the rules in :mod:`straphanger.llm.corpus`.
    """
    result = _detect_leaks(
        select_texts(deduplicate_by_id(documents)), benchmark, settings
    )
    return result.per_document(result.leaks)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` and longest leak, if any."""
    texts = select_texts(deduplicate_by_id(documents))
    longest_leak = F.max(
        struct("matched_tokens", "item_id", "item_tokens", "changed_slots")
    )
    result = _detect_leaks(texts, benchmark, settings)
    leak_summary = result.leaks.groupBy("case_id").agg(
        count("*").alias("n"), longest_leak.alias("leak")
    )
    return join_annotations(
        texts.select("doc_id"), result.per_document(leak_summary)
    ).select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "leak.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the documents that leak no benchmark item, preserving all columns."""
    documents = deduplicate_by_id(documents)
    result = _detect_leaks(select_texts(documents), benchmark, settings)
    contaminated_cases = result.leaks.select("case_id").distinct()
    return exclude_ids(documents, result.per_document(contaminated_cases))


def _detect_leaks(
    texts: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> _LeakResult:
    with Workspace(texts.sparkSession) as workspace:
        item_windows = workspace.store(_build_item_windows(benchmark, settings))
        widths = sorted(item_windows.agg(collect_set("width")).first()[0]) or [
            settings.window
        ]
        item_keys = workspace.store(
            item_windows.groupBy("key").agg(count("*").alias("n_windows"))
        )
        hits = workspace.store(
            _find_window_hits(
                _build_document_windows(texts, widths), item_keys, settings
            )
        )
        cases = store(_group_documents_by_hits(hits))

        representatives = cases.filter("doc_id = case_id")
        hits = hits.join(representatives, "doc_id").drop("doc_id")
        item_windows = workspace.store(
            _flag_common_phrases(item_windows, item_keys, hits, settings)
        )
        return _LeakResult(
            cases,
            store(_matches_to_leaks(_match_windows(hits, item_windows), settings)),
        )


def _tokenize_and_normalize(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Replace ``text`` with its lower-cased ``tokens`` and a ``template`` of the same length."""
    joined_tokens = array_join(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), " ")
    template = concat(lit(" "), "joined", lit(" "))
    for pattern, placeholder in _PLACEHOLDER_RULES:
        template = regexp_replace(template, pattern, placeholder)
    return df.select(*keep_cols, joined_tokens.alias("joined")).select(
        *keep_cols,
        split(lower("joined"), " ").alias("tokens"),
        split(lower(trim(template)), " ").alias("template"),
    )


def _explode_window_starts() -> Column:
    return explode(sequence(lit(1), size("tokens") - col("width") + 1))


def _build_item_windows(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = _tokenize_and_normalize(
        items.withColumn("item", xxhash64("text")), "item", "item_id"
    )
    n_words = size(F.filter("template", lambda token: ~token.startswith("<")))
    windows = (
        items.withColumns({"item_tokens": size("tokens"), "item_words": n_words})
        .filter(col("item_tokens") >= settings.shortest_item)
        .withColumn("width", least("item_tokens", lit(settings.window)))
        .withColumn("item_start", _explode_window_starts())
        .withColumn("tokens", F.slice("tokens", "item_start", "width"))
        .withColumn("template", F.slice("template", "item_start", "width"))
    )
    template_key = when(col("item_words") >= settings.min_words, xxhash64("template"))
    join_keys = array_distinct(array_compact(array(xxhash64("tokens"), template_key)))
    return windows.withColumn("key", explode(join_keys)).drop("item_words")


def _build_document_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    def slice_window(name: str) -> Column:
        return F.slice(name, "start", "width")

    return (
        _tokenize_and_normalize(texts, "doc_id")
        .withColumn("width", explode(lit(widths)))
        .filter(size("tokens") >= col("width"))
        .withColumn("start", _explode_window_starts())
        .withColumns(
            {
                f"{name}_key": xxhash64(slice_window(name))
                for name in ("tokens", "template")
            }
        )
        .withColumn(
            "key", explode(array("tokens_key", nullif("template_key", "tokens_key")))
        )
        .select("doc_id", "start", "key", slice_window("tokens").alias("found"))
    )


def _find_window_hits(
    doc_windows: DataFrame, item_keys: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return the windows that match an item, with ``start`` relative to the document's first hit.

    The Bloom filter is applied before the join, so few windows are shuffled even if ``item_keys``
    is too large to broadcast.
    """
    bit_exprs = (
        f"shiftleft(1L, int((key >> {6 * n}) & 63))"
        for n in range(_FILTER_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))
    block = pmod(shiftright("key", 6 * _FILTER_BITS_PER_KEY), settings.filter_blocks)
    bloom_filter = item_keys.groupBy(block.alias("block")).agg(
        bit_or(mask).alias("bits")
    )
    candidates = (
        doc_windows.withColumn("block", block)
        .join(broadcast(bloom_filter), "block")
        .filter(mask.bitwiseAND(col("bits")) == mask)
    )
    relative_start = col("start") - F.min("start").over(Window.partitionBy("doc_id"))
    hits = join_lookup(candidates, item_keys, ["key"], "inner")
    return hits.select("doc_id", relative_start.alias("start"), "key", "found")


def _group_documents_by_hits(hits: DataFrame) -> DataFrame:
    """Group documents by a 128-bit XOR digest of their hits, which must not contain duplicates."""
    digest_halves = (
        bit_xor(xxhash64(lit(seed), "start", "key", "found")) for seed in range(2)
    )
    digests = hits.groupBy("doc_id").agg(array(*digest_halves).alias("digest"))
    representatives = digests.groupBy("digest").agg(F.min("doc_id").alias("case_id"))
    return join_skewed(digests, representatives, "digest").drop("digest")


def _required_token_count(item_tokens_col: str, settings: LeakSettings) -> Column:
    return least(item_tokens_col, lit(settings.min_tokens))


def _flag_common_phrases(
    item_windows: DataFrame,
    item_keys: DataFrame,
    hits: DataFrame,
    settings: LeakSettings,
) -> DataFrame:
    """Flag common phrases among the item windows with hits, dropping items that cannot be leaked.

    An item's windows are ranked by the number of join pairs their keys would produce, descending.
    ``is_stock`` flags the top windows that together still could not form a leak, so every leak must
    include an unflagged window. A leak needs enough covered tokens, either verbatim or with enough
    non-slot words among them, so a row of numbers in an item does not pair that item with every
    table in the corpus.
    """

    def nth_largest(values: Column | str, n: Column | int) -> Column:
        return zeroifnull(get(sort_array(collect_list(values), asc=False), n - 1))

    key_counts = (
        hits.groupBy("key")
        .agg(count("*").cast("double").alias("n_hits"))
        .join(item_keys, "key")
    )
    item_windows = join_skewed(
        item_windows,
        key_counts.selectExpr("key", "n_hits * n_windows AS n_pairs"),
        "key",
    )
    required_tokens = _required_token_count("item_tokens", settings)
    variant_threshold = nth_largest("pairs", required_tokens)
    if settings.min_words > 0:
        word_pairs = when(~col("token").startswith("<"), col("pairs"))
        variant_threshold = least(
            variant_threshold, nth_largest(word_pairs, settings.min_words)
        )
    verbatim_pairs = when(col("key") == xxhash64("tokens"), col("n_pairs"))
    thresholds = (
        item_windows.select("*", posexplode("template").alias("offset", "token"))
        .groupBy(
            "item", "item_tokens", expr("item_start + offset").alias("place"), "token"
        )
        .agg(
            F.max("n_pairs").alias("pairs"),
            F.max(verbatim_pairs).alias("verbatim_pairs"),
        )
        .groupBy("item", "item_tokens")
        .agg(
            greatest(
                variant_threshold, nth_largest("verbatim_pairs", required_tokens)
            ).alias("bar")
        )
        .filter("bar > 0")
        .select("item", "bar")
    )
    flagged_windows = item_windows.join(thresholds, "item").withColumn(
        "is_stock", col("n_pairs") > col("bar")
    )
    return flagged_windows.drop("n_pairs", "bar")


def _match_windows(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return all matching windows for the (case, item) pairs sharing more than common phrases."""
    distinctive_matches = join_skewed(hits, item_windows.filter("NOT is_stock"), "key")
    candidate_pairs = distinctive_matches.select("case_id", "item").distinct()
    common_matches = join_skewed(
        candidate_pairs, item_windows.filter("is_stock"), "item"
    ).join(hits, ["case_id", "key"])
    return distinctive_matches.unionByName(common_matches)


def _matches_to_leaks(matches: DataFrame, settings: LeakSettings) -> DataFrame:
    """Aggregate matching windows into leaks.

    Windows with the same shift between document and item form one alignment. Each alignment is
    checked independently, since a document may contain several variants of a question. If an
    alignment is inconsistent or has too few non-slot words, only its verbatim windows count.
    """
    offset = col("offset")
    aligned_tokens = matches.select(
        "*", posexplode("tokens").alias("offset", "was")
    ).select(
        "case_id",
        struct("item", "item_id", "item_tokens").alias("item"),
        (col("start") - col("item_start")).alias("shift"),
        (col("item_start") + offset).alias("place"),
        (F.slice("found", 1, col("width")) == col("tokens")).alias("is_verbatim"),
        col("template")[offset].startswith("<").alias("is_slot"),
        "was",
        col("found")[offset].alias("now"),
    )

    def collect_positions(condition: Column) -> Column:
        return collect_set(when(condition, col("place")))

    alignments = aligned_tokens.groupBy("case_id", "item", "shift").agg(
        collect_positions(lit(True)).alias("covered"),
        collect_positions(~col("is_slot")).alias("words"),
        collect_positions(col("is_verbatim")).alias("verbatim"),
        collect_positions(col("was") == col("now")).alias("unchanged"),
        collect_set(when(col("is_slot"), struct("was", "now"))).alias("swaps"),
    )
    n_one_to_one = least(
        *(size(array_distinct(f"swaps.{field}")) for field in ("was", "now"))
    )
    is_consistent = n_one_to_one >= settings.min_consistency * size("swaps")
    is_variant = is_consistent & (size("words") >= settings.min_words)
    matched_positions = when(is_variant, col("covered")).otherwise(col("verbatim"))
    return (
        alignments.withColumn("place", explode(matched_positions))
        .groupBy("case_id", "item", "place")
        .agg(F.max(array_contains("unchanged", col("place"))).alias("is_unchanged"))
        .groupBy("case_id", "item")
        .agg(
            count("*").alias("matched_tokens"),
            count_if(~col("is_unchanged")).alias("changed_slots"),
        )
        .filter(
            col("matched_tokens") >= _required_token_count("item.item_tokens", settings)
        )
        .select(
            "case_id",
            "item.item_id",
            "item.item_tokens",
            "matched_tokens",
            "changed_slots",
        )
    )
