"""Line-level deduplication using an exact set-similarity join.

Each line is represented as a set of words, with A-Z lower-cased. A line is removed if any earlier
line, ordered by ``doc_id`` and line number, meets the similarity threshold, even if that earlier
line is also removed.

Words are sorted by ascending frequency. Two similar lines must share one of their first few words
(prefix filter), have similar sizes (length filter) and have enough words left after the first
shared one (positional filter). A parity bitmap of the remaining words prunes most other pairs,
and the rest are verified by computing the Jaccard similarity of the full sets.

One match is enough to remove a line, so the first pass generates only a few candidates per prefix
word. Lines left undecided are then compared, in tiles, with all lines indexed under those words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    pmod,
    reverse,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from straphanger.llm import arrays, corpus
from straphanger.llm.arrays import (
    ValueRuns,
    TokenizedTexts,
    split_batches,
    concat_ranges,
)
from straphanger.llm.occurrences import (
    PACKED_SCHEMA,
    Occurrences,
    bucket_count,
    flatten_spans,
    mark_occurrences,
    pack_by_bucket,
)
from straphanger.llm.workspace import Workspace, store

_LINE_KEY = ["doc_id", "line"]
_ENTRY_DTYPE = np.dtype(
    [
        ("word", "<i4"),
        ("low_bits", "<i8"),
        ("high_bits", "<i8"),
        ("position", "<i4"),
        ("size", "<i4"),
        ("line", "<i4"),
        ("doc_id", "<i8"),
        ("is_split", "?"),
    ]
)
_ENTRY_SCHEMA = (
    "word int, low_bits bigint, high_bits bigint, position int, size int, line int, "
    "doc_id bigint, is_split boolean"
)
_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("count", "<u4")])
_LEVELS_PER_DOUBLING = 4
_COUNT_RANGES = 256
_ENTRIES_PER_BUCKET = 150_000
_PAIRS_PER_BATCH = 1 << 18
_SIZE_CLASS_RATIO = 1.03


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for line deduplication.

    ``min_percent`` is the minimum Jaccard similarity, in percent, for two lines to match. The
    other settings tune performance and do not affect results:

    - ``slot_bits``: word frequencies are stored in a broadcast hash table of 2^bits bytes;
    - ``first_candidates``: the maximum number of candidates per prefix word in the first pass;
    - ``slice_entries``: the maximum number of lines per word that a single task compares.
    """

    min_percent: int = 80
    slot_bits: int = 23
    first_candidates: int = 3
    slice_entries: int = 1 << 16


def find_duplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Find the duplicate lines in each document.

    Returns one row per document with ``doc_id``, ``n_lines``, the zero-based ``removed`` line
    numbers and the remaining ``text``.

    Text is split on line feeds. Lines without words never match and are kept. Null text is treated
    as empty and has no lines. Memory usage scales with the longest text. IDs follow the rules in
    :mod:`straphanger.llm.corpus`. Empty input produces empty output.
    """
    texts = corpus.select_texts(corpus.deduplicate_by_id(documents))
    n_lines = when(col("text") == "", 0).otherwise(F.size(split("text", "\n")))
    return corpus.join_annotations(
        texts, _find_duplicate_line_numbers(texts, settings)
    ).select(
        "doc_id",
        n_lines.cast("bigint").alias("n_lines"),
        coalesce("removed", array()).alias("removed"),
        _remove_lines(col("text"), col("removed")).alias("text"),
    )


def drop_duplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from ``text``, keeping all columns.

    A document is dropped if removing those lines leaves it with no words.
    """
    documents = corpus.deduplicate_by_id(documents)
    removed_col = corpus.unique_column_name(documents, "removed")
    duplicates = _find_duplicate_line_numbers(corpus.select_texts(documents), settings)
    return (
        corpus.join_annotations(
            documents, duplicates.withColumnRenamed("removed", removed_col)
        )
        .withColumn("text", _remove_lines(col("text"), col(removed_col)))
        .filter(col(removed_col).isNull() | col("text").rlike(corpus.WORD_PATTERN))
        .select(*map(corpus.quoted, documents.columns))
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return when(removed.isNull(), text).otherwise(
        corpus.bind_once(split(text, "\n"), join_remaining_lines)
    )


def _find_duplicate_line_numbers(
    texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the ``removed`` line numbers for each document that has duplicate lines."""
    spark = texts.sparkSession
    frequency_levels = _compute_frequency_levels(texts, settings.slot_bits)
    n_words = int(
        np.bincount(frequency_levels, minlength=256) @ _level_to_count(np.arange(256))
    )
    levels = spark.sparkContext.broadcast(frequency_levels)
    with Workspace(spark) as workspace:
        duplicate_runs = mark_occurrences(
            texts, _extract_line_occurrences, _mark_exact_duplicates, n_words // 8
        )
        duplicate_runs = workspace.store(duplicate_runs)
        line_numbers = explode(expr("sequence(start, end - 1)")).alias("line")
        exact_duplicates = duplicate_runs.select("doc_id", inline("runs")).select(
            "doc_id", line_numbers
        )

        candidates = _generate_candidates(
            corpus.join_annotations(texts, duplicate_runs), levels, n_words, settings
        )
        candidates = workspace.store(candidates)
        pairs = candidates.filter("other_id IS NOT NULL").drop("word")
        matched = workspace.store(_verify_candidates(pairs, texts, settings, workspace))
        undecided = candidates.filter("other_id IS NULL").join(
            matched, _LINE_KEY, "left_anti"
        )
        undecided = workspace.store(undecided.select(*_LINE_KEY, "word"))
        if not undecided.isEmpty():
            matched = matched.union(
                _resolve_undecided_lines(undecided, texts, levels, settings, workspace)
            )

        removed = sort_array(collect_set("line")).alias("removed")
        duplicates = store(
            exact_duplicates.union(matched).groupBy("doc_id").agg(removed)
        )
    levels.destroy()
    return duplicates


def _compute_frequency_levels(texts: DataFrame, slot_bits: int) -> np.ndarray:
    """Return the frequency level (log-scaled corpus count) of each slot in the word hash table."""
    n_slots = 1 << slot_bits
    n_ranges = min(_COUNT_RANGES, n_slots)
    range_width = n_slots // n_ranges

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.uint32)
        for batch in split_batches(batches):
            hashes = TokenizedTexts(batch["text"], lower=True).hashes()
            np.add.at(counts, _hash_to_slots(hashes, n_slots), np.uint32(1))
        slots = np.flatnonzero(counts)
        records = np.rec.fromarrays([slots, counts[slots]], dtype=_COUNT_DTYPE)
        yield pack_by_bucket(
            np.asarray(records), slots.astype(np.uint64) << (64 - slot_bits), n_ranges
        )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(range_width)
        for batch in batches:
            records, _ = arrays.flatten(batch["records"], _COUNT_DTYPE)
            counts += np.bincount(
                records["slot"] % range_width, records["count"], range_width
            )
        levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(1 + counts)).astype(np.uint8)
        yield pa.record_batch(
            {"start": [key[0].as_py() * range_width], "levels": [levels.tobytes()]}
        )

    partial_counts = texts.mapInArrow(count_words, PACKED_SCHEMA).groupBy("bucket")
    table = np.zeros(n_slots, np.uint8)
    for start, levels in partial_counts.applyInArrow(
        merge_counts, "start bigint, levels binary"
    ).collect():
        table[start : start + range_width] = np.frombuffer(levels, np.uint8)
    return table


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes & (n_slots - 1)).astype(np.intp)


def _level_to_count(levels: np.ndarray) -> np.ndarray:
    return np.floor(2 ** (levels / _LEVELS_PER_DOUBLING) - 1)


def _extract_line_occurrences(piece: pa.RecordBatch) -> Occurrences:
    """Hash each line that contains a word, so exact duplicates can be found before the join."""
    line_lists = pc.split_pattern(piece["text"].cast(pa.binary()), "\n")
    counts = line_lists.value_lengths().to_numpy()
    lines = line_lists.flatten().to_pylist()
    has_word = np.array([bool(line) and not line.isspace() for line in lines])
    doc_ids = np.repeat(piece["doc_id"].to_numpy(), counts)
    columns = *arrays.hash128(lines), doc_ids, concat_ranges(0, counts)
    return Occurrences(*(column[has_word] for column in columns))


def _mark_exact_duplicates(
    records: np.ndarray, groups: ValueRuns
) -> tuple[np.ndarray, np.ndarray]:
    in_first_doc = records["doc_id"] == groups.spread(np.minimum, records["doc_id"])
    line_numbers = np.where(in_first_doc, records["position"], np.iinfo(np.int32).max)
    is_first = line_numbers == groups.spread(np.minimum, line_numbers)
    return ~is_first, is_first


class _LineWordSets:
    """Word sets for the lines in a batch. Line k has ``words[offsets[k]:offsets[k + 1]]``.

    If ``levels`` is given, the top byte of each word hash holds its frequency level, so that rare
    words sort first. The optional ``line_filter`` receives the index of each text's first line,
    followed by the total line count, and returns a boolean mask of the lines to include.
    """

    def __init__(
        self,
        piece: pa.RecordBatch,
        levels: np.ndarray | None,
        line_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        tokens = TokenizedTexts(piece["text"], lower=True)
        line_ends = np.flatnonzero(tokens.data == ord("\n"))
        first_lines = np.searchsorted(line_ends, tokens.text_starts)
        self.doc_ids = np.repeat(piece["doc_id"].to_numpy(), np.diff(first_lines))
        self.numbers = concat_ranges(0, np.diff(first_lines)).astype(np.int32)

        counts = np.diff(np.searchsorted(tokens.starts, line_ends), prepend=0)
        line_idx = np.repeat(np.arange(len(counts)), counts)
        hashes = tokens.hashes()
        if line_filter:
            mask = np.repeat(line_filter(first_lines), counts)
            line_idx, hashes = line_idx[mask], hashes[mask]
        if levels is not None:
            hashes = (
                levels[_hash_to_slots(hashes, len(levels))].astype(np.uint64) << 56
                | hashes << 8 >> 8
            )
        word_order = np.argsort(hashes)
        line_sort_keys = np.sort(line_idx[word_order] << 32 | np.arange(len(line_idx)))
        hashes = hashes[word_order[line_sort_keys.astype(np.uint32)]]
        is_distinct = ValueRuns(hashes).is_first | ValueRuns(line_idx).is_first
        self.words = hashes[is_distinct]
        self.sizes = np.bincount(line_idx[is_distinct], minlength=len(counts))
        self.offsets = arrays.sizes_to_offsets(self.sizes)

    def prefix_entries(
        self, min_percent: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``_ENTRY_DTYPE`` record, full hash and line index of each prefix word."""
        min_overlap = -(-self.sizes * min_percent // 100)
        lengths = np.minimum(self.sizes - min_overlap + 1, self.sizes)
        line_idx = np.repeat(np.arange(len(lengths)), lengths)
        word_idx = concat_ranges(self.offsets[:-1], lengths)
        entries = np.zeros(len(word_idx), _ENTRY_DTYPE)
        entries["word"], entries["position"] = (
            self.words[word_idx],
            word_idx - self.offsets[line_idx],
        )
        entries["doc_id"], entries["line"] = (
            self.doc_ids[line_idx],
            self.numbers[line_idx],
        )
        entries["size"] = self.sizes[line_idx]
        is_high = self.words >> 38 & 1
        shifts = self.words >> 32 & 63
        for name, bits in (("low_bits", is_high ^ 1), ("high_bits", is_high)):
            parity = np.bitwise_xor.accumulate(bits << shifts)
            entries[name] = parity[self.offsets[line_idx + 1] - 1] ^ parity[word_idx]
        return entries, self.words[word_idx], line_idx

    def as_lists(self, line_idx: np.ndarray) -> pa.Array:
        words = self.words[concat_ranges(self.offsets[line_idx], self.sizes[line_idx])]
        return arrays.as_lists(
            words.view(np.int64), arrays.sizes_to_offsets(self.sizes[line_idx])
        )


def _mask_outside_runs(runs: pa.Array, first_lines: np.ndarray) -> np.ndarray:
    rows, starts, ends = flatten_spans(runs)
    mask = np.ones(first_lines[-1], bool)
    mask[concat_ranges(first_lines[rows] + starts, ends - starts)] = False
    return mask


def _mask_selected_lines(numbers: pa.Array, first_lines: np.ndarray) -> np.ndarray:
    mask = np.zeros(first_lines[-1], bool)
    mask[
        first_lines[pc.list_parent_indices(numbers)] + numbers.flatten().to_numpy()
    ] = True
    return mask


def _generate_candidates(
    texts: DataFrame, levels: Broadcast, n_words: int, settings: LineDedupSettings
) -> DataFrame:
    """Generate the first-pass candidates for each line.

    Each row pairs a line with either an earlier candidate (``other_id``, ``other_line``) or a
    ``word`` that may have more candidates. Lines in ``runs`` are exact duplicates and are skipped.

    Entries for a frequent word are salted across several buckets, so they remain undecided.
    """
    n_entries = n_words * (105 - settings.min_percent) // 100
    n_buckets = bucket_count(texts.sparkSession, n_entries, _ENTRIES_PER_BUCKET)
    slices_by_level = (
        _level_to_count(np.arange(256)) // settings.slice_entries + 1
    ).astype(np.uint64)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            word_sets = _LineWordSets(
                batch, levels.value, partial(_mask_outside_runs, batch["runs"])
            )
            entries, word_hashes, _ = word_sets.prefix_entries(settings.min_percent)
            n_slices = slices_by_level[word_hashes >> 56]
            entries["is_split"] = n_slices > 1
            salts = arrays.mix_hash64(
                (entries["doc_id"] << 20 ^ entries["line"]).astype(np.uint64)
            )
            yield pack_by_bucket(
                entries, arrays.mix_hash64(word_hashes + salts % n_slices), n_buckets
            )

    def find_candidates(bucket: pa.Table) -> pa.Table:
        entries = _sort_by_word_and_size(
            arrays.flatten(bucket["records"], _ENTRY_DTYPE)[0]
        )[0]
        probes = np.arange(len(entries))
        left, right, has_more = _probe_entries(
            entries, probes, settings, settings.first_candidates
        )
        undecided = np.flatnonzero(has_more | entries["is_split"])
        left = entries.take(np.append(left, undecided))
        right = entries.take(np.append(right, undecided))
        is_pair = np.arange(len(left)) < len(left) - len(undecided)
        return pa.table(
            {
                "doc_id": left["doc_id"].copy(),
                "line": left["line"].copy(),
                "word": pa.array(left["word"].copy(), mask=is_pair),
                "other_id": pa.array(right["doc_id"].copy(), mask=~is_pair),
                "other_line": pa.array(right["line"].copy(), mask=~is_pair),
            }
        )

    schema = "doc_id bigint, line int, word int, other_id bigint, other_line int"
    return (
        texts.mapInArrow(partition_entries, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_candidates, schema)
        .distinct()
    )


def _build_sort_keys(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return words.astype(np.int64) << 32 | sizes


def _sort_by_word_and_size(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(_build_sort_keys(entries["word"], entries["size"]))
    return entries.take(order), order


def _probe_entries(
    entries: np.ndarray,
    probes: np.ndarray,
    settings: LineDedupSettings,
    limit: int,
    verify: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe with up to ``limit`` earlier entries for the same word that pass the filters.

    ``entries`` must be sorted by word and size, and ``probes`` holds indices into it. Returns the
    left and right indices of the pairs, and a mask of the entries with over ``limit`` candidates.
    """
    percent = settings.min_percent
    word, position, size, line, doc_id = (
        entries[name].astype(np.int64)
        for name in ("word", "position", "size", "line", "doc_id")
    )
    low_bits, high_bits = (
        entries[name].astype(np.uint64) for name in ("low_bits", "high_bits")
    )
    keys = _build_sort_keys(word, size)
    max_size = (size - position) * (100 + percent) // percent - size
    cursor = np.searchsorted(keys, _build_sort_keys(word, -(-size * percent // 100)))
    stop = np.searchsorted(keys, _build_sort_keys(word, max_size), side="right")
    max_distance = (size + max_size) * (100 - percent) // (100 + percent) - position

    def filter_pairs(
        probe_batch: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        a = np.repeat(probe_batch, counts)
        b = concat_ranges(cursor[probe_batch], counts)
        distance = np.bitwise_count(low_bits[a] ^ low_bits[b]) + np.bitwise_count(
            high_bits[a] ^ high_bits[b]
        )
        within_distance = np.flatnonzero((distance <= max_distance[a]) & (a != b))
        a = a[within_distance]
        b = b[within_distance]
        distance = distance[within_distance]
        min_overlap = -(-(size[a] + size[b]) * percent // (100 + percent))
        passes = (
            ((doc_id[b] < doc_id[a]) | (doc_id[b] == doc_id[a]) & (line[b] < line[a]))
            & (size[b] - position[b] >= min_overlap)
            & (
                position[a] + position[b] + distance
                <= size[a] + size[b] - 2 * min_overlap
            )
        )
        if verify:
            passes[passes] = verify(a[passes], b[passes])
        return a[passes], b[passes]

    n_found = np.zeros(len(entries), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    window_size = 16
    while len(probes):
        batch_size = _PAIRS_PER_BATCH // window_size
        for probe_batch in np.split(probes, range(batch_size, len(probes), batch_size)):
            a, b = filter_pairs(
                probe_batch,
                np.clip(stop[probe_batch] - cursor[probe_batch], 0, window_size),
            )
            runs = ValueRuns(a)
            pairs.append(
                np.stack([a, b])[:, n_found[a] + concat_ranges(0, runs.sizes) < limit]
            )
            n_found[a[runs.starts]] += runs.sizes
        cursor[probes] += window_size
        probes = probes[(cursor[probes] < stop[probes]) & (n_found[probes] <= limit)]
        window_size = min(2 * window_size, _PAIRS_PER_BATCH)
    return *np.hstack(pairs), n_found > limit


def _verify_candidates(
    pairs: DataFrame,
    texts: DataFrame,
    settings: LineDedupSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the lines whose full word set meets the similarity threshold with any candidate."""

    def extract_word_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            word_sets = _LineWordSets(
                batch, None, partial(_mask_selected_lines, batch["lines"])
            )
            line_idx = np.flatnonzero(word_sets.sizes)
            columns = [
                word_sets.doc_ids[line_idx],
                word_sets.numbers[line_idx],
                word_sets.as_lists(line_idx),
            ]
            yield pa.record_batch(columns, [*_LINE_KEY, "words"])

    required_lines = pairs.select(*_LINE_KEY).union(
        pairs.select("other_id", "other_line")
    )
    required_lines = required_lines.groupBy("doc_id").agg(
        collect_set("line").alias("lines")
    )
    schema = "doc_id bigint, line int, words array<bigint>"
    word_sets = workspace.store(
        corpus.join_annotations(texts, required_lines, "inner").mapInArrow(
            extract_word_sets, schema
        )
    )

    other_sets = word_sets.toDF("other_id", "other_line", "other_words")
    joined = corpus.join_skewed(
        pairs.join(word_sets, _LINE_KEY), other_sets, "other_id", "other_line"
    )
    overlap = F.size(array_intersect("words", "other_words")).cast("bigint")
    total_size = F.size("words").cast("bigint") + F.size("other_words")
    is_similar = (
        overlap * (100 + settings.min_percent) >= total_size * settings.min_percent
    )
    return joined.filter(is_similar).select(*_LINE_KEY).distinct()


def _resolve_undecided_lines(
    undecided: DataFrame,
    texts: DataFrame,
    levels: Broadcast,
    settings: LineDedupSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the undecided lines that match any earlier line indexed under their ``word``.

    Each word's entries are partitioned by size class, and a probe is replicated only to the classes
    that its filters allow. Within a class, probes and entries are split into slices, and each probe
    slice is compared with each entry slice. Rows carry their full word sets, so a search can stop
    at its first match.
    """

    def to_size_class(size: Column) -> Column:
        return floor(log(_SIZE_CLASS_RATIO, size))

    percent = settings.min_percent
    size = col("size").cast("bigint")
    is_probe = col("asks")
    min_size = ceil(size * percent / 100)
    max_size = floor((size - col("position")) * (100 + percent) / percent) - size
    entries = _build_prefix_entries(
        undecided.select("word"), texts, levels, settings, workspace
    )
    probes = (
        entries.join(undecided, [*_LINE_KEY, "word"], "left_semi")
        .withColumn(
            "size_class",
            explode(sequence(to_size_class(min_size), to_size_class(max_size))),
        )
        .withColumn("asks", lit(True))
    )
    entries = entries.withColumns(
        {"size_class": to_size_class(size), "asks": lit(False)}
    )
    combined = entries.unionByName(probes)

    weight = size + 8
    slice_weight = 8 * settings.slice_entries
    slice_counts = workspace.store(
        combined.groupBy("word", "size_class")
        .agg(
            F.sum(weight).alias("weight"),
            ceil(F.sum(when(~is_probe, weight)) / slice_weight).alias("entry_slices"),
            ceil(F.sum(when(is_probe, weight)) / slice_weight).alias("probe_slices"),
            (F.min(when(~is_probe, size)) <= F.max(when(is_probe, max_size))).alias(
                "is_in_reach"
            ),
        )
        .filter("is_in_reach")
    )
    shuffle_weight = 2 * corpus.total(
        slice_counts, col("weight") * least("entry_slices", "probe_slices")
    )
    n_buckets = bucket_count(texts.sparkSession, shuffle_weight, 2 * slice_weight)

    n_own_slices = when(is_probe, col("probe_slices")).otherwise(col("entry_slices"))
    n_opposite_slices = col("entry_slices") + col("probe_slices") - n_own_slices
    slice_pair = array(pmod(xxhash64(*_LINE_KEY), n_own_slices), "opposite")
    tile_id = xxhash64(
        "word", "size_class", when(is_probe, slice_pair).otherwise(reverse(slice_pair))
    )
    bucketed = (
        corpus.join_skewed(combined, slice_counts, "word", "size_class")
        .withColumn("opposite", explode(sequence(lit(0), n_opposite_slices - 1)))
        .select(
            *_ENTRY_DTYPE.names,
            "words",
            "asks",
            pmod(tile_id, n_buckets).alias("bucket"),
        )
    )
    return bucketed.groupBy("bucket").applyInArrow(
        lambda tiles: _find_matches_in_tiles(tiles, settings), "doc_id bigint, line int"
    )


def _build_prefix_entries(
    words: DataFrame,
    texts: DataFrame,
    levels: Broadcast,
    settings: LineDedupSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the prefix entries that share a hash slot with any of ``words``, with their word sets."""
    n_slots = 1 << settings.slot_bits
    slots = (
        words.select(pmod("word", n_slots).alias("slot")).distinct().toArrow()["slot"]
    )
    slot_mask = np.zeros(n_slots, bool)
    slot_mask[slots.to_numpy()] = True
    broadcast_mask = texts.sparkSession.sparkContext.broadcast(slot_mask)

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            word_sets = _LineWordSets(batch, levels.value)
            entries, hashes, line_idx = word_sets.prefix_entries(settings.min_percent)
            selected = np.flatnonzero(
                broadcast_mask.value[_hash_to_slots(hashes, n_slots)]
            )
            chunks = ValueRuns(np.cumsum(entries["size"][selected]) // _PAIRS_PER_BATCH)
            for chunk in np.split(selected, chunks.starts[1:]):
                columns = {name: entries[name][chunk] for name in _ENTRY_DTYPE.names}
                yield pa.record_batch(
                    columns | {"words": word_sets.as_lists(line_idx[chunk])}
                )

    schema = f"{_ENTRY_SCHEMA}, words array<bigint>"
    entries = workspace.store(texts.mapInArrow(extract_entries, schema))
    broadcast_mask.destroy()
    return entries


def _find_matches_in_tiles(tiles: pa.Table, settings: LineDedupSettings) -> pa.Table:
    columns = [tiles[name].to_numpy() for name in _ENTRY_DTYPE.names]
    entries, order = _sort_by_word_and_size(
        np.asarray(np.rec.fromarrays(columns, dtype=_ENTRY_DTYPE))
    )
    word_sets = tiles["words"].to_numpy()[order]
    percent = settings.min_percent

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_similar = np.zeros(len(left), bool)
        last_matched = None
        for k, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
            if a != last_matched:
                overlap = len(
                    np.intersect1d(word_sets[a], word_sets[b], assume_unique=True)
                )
                if (
                    overlap * (100 + percent)
                    >= (len(word_sets[a]) + len(word_sets[b])) * percent
                ):
                    is_similar[k], last_matched = True, a
        return is_similar

    probes = np.flatnonzero(tiles["asks"].to_numpy()[order])
    *_, has_match = _probe_entries(entries, probes, settings, 0, verify_pairs)
    return pa.table({name: entries[name][has_match] for name in _LINE_KEY})
