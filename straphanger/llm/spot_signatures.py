"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose but rare in boilerplate such as menus, lists and adverts. Each stop
word is therefore used as an anchor and combined with the following chain of content words to form
a signature. Line starts are anchors too, so any text with a content word gets a fingerprint.

Stop word lists cover only a few languages. For lines or long segments without stop words, anchors
are selected by winnowing: the word with the lowest hash in each sliding window becomes an anchor.

The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    count,
    crc32,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from straphanger.llm.corpus import (
    bind_once,
    join_skewed,
    deduplicate_by_id,
    select_texts,
)
from straphanger.llm.workspace import Workspace, store

# Stop words by language: articles, auxiliaries and the most common prepositions and conjunctions.
COMMON_WORDS = {
    "en": "a an and are as at be by for from had has have in is it of on that the this to was with",
    "de": "auf das dem den der des die ein eine für hat im ist mit nicht sich und von war zu",
    "fr": "au dans de des du en est et la le les pas pour que qui sont sur un une",
    "es": "con de del el en es la las lo los no para por que se su un una y",
}

_ANCHOR_TOKENS = sorted({"\n", *" ".join(COMMON_WORDS.values()).split()})
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\n"
# Prose in a supported language rarely has more consecutive content words than this.
_TYPICAL_SEGMENT_LENGTH = 12


def signatures(text: Column | str, chain_length: int = 2, distance: int = 1) -> Column:
    """Return a text's sorted, distinct signature hashes; empty if it has no content words.

    A signature is an anchor followed by every ``distance``-th content word, up to ``chain_length``
    words. Case and punctuation are ignored. Null is treated as an empty string.
    """

    def hash_tokens(tokens: Column) -> Column:
        nullable_positions = transform(
            tokens, lambda token, pos: when(token.isin(_ANCHOR_TOKENS), pos)
        )

        def hash_segments(content_words: Column, anchor_positions: Column) -> Column:
            def hash_segment(start: Column, anchor_index: Column) -> Column:
                def hash_signature(pos: Column) -> Column:
                    content_index = pos - anchor_index - 1
                    chain = [
                        get(content_words, content_index + distance * n)
                        for n in range(1, chain_length + 1)
                    ]
                    has_content = (pos > start) | chain[0].isNotNull()
                    return when(has_content, xxhash64(tokens[pos], *chain))

                end = get(anchor_positions, anchor_index + 1)
                return transform(
                    _segment_anchor_positions(tokens, start, end, chain_length + 1),
                    hash_signature,
                )

            return array_compact(flatten(transform(anchor_positions, hash_segment)))

        def hash_content(content_words: Column) -> Column:
            return bind_once(
                array_compact(nullable_positions),
                lambda positions: hash_segments(content_words, positions),
            )

        return bind_once(
            F.filter(tokens, lambda token: ~token.isin(_ANCHOR_TOKENS)), hash_content
        )

    padded_text = concat(lit("\n"), lower(coalesce(text, lit(""))), lit("\n"))
    hashes = bind_once(
        regexp_extract_all(padded_text, lit(_TOKEN_PATTERN), 0), hash_tokens
    )
    return sort_array(array_distinct(hashes))


def _segment_anchor_positions(
    tokens: Column, start: Column, end: Column, window_size: int
) -> Column:
    """Return the anchor positions from the anchor token at ``start`` up to the next, at ``end``.

    Full lines and long segments are winnowed to get an anchor in every window of ``window_size``
    words, so their chains leave no gaps.
    """

    def min_hash_position(window_start: Column) -> Column:
        positions = [window_start + n for n in range(window_size)]
        candidates = (
            struct(crc32(tokens[pos]).alias("hash"), pos.alias("place"))
            for pos in positions
        )
        return array_min(array(*candidates))["place"]

    n_words = end - start - 1
    is_full_line = (tokens[start] == "\n") & (tokens[end] == "\n")
    needs_winnowing = (n_words >= window_size) & (
        is_full_line | (n_words > _TYPICAL_SEGMENT_LENGTH)
    )
    winnowed = array_distinct(
        transform(sequence(start + 1, end - window_size), min_hash_position)
    )
    return when(needs_winnowing, concat(array(start), winnowed)).otherwise(array(start))


def format_fingerprint(hashes: Column | str) -> Column:
    """Format a signature set as a comma-separated string of hexadecimal hashes."""
    return array_join(transform(hashes, lambda h: F.hex(h)), ",")


def length_partition(hashes: Column | str, min_similarity: float) -> Column:
    """Return a set's size bucket. Sets that meet the threshold are at most one bucket apart."""
    return floor(log1p(size(hashes)) / math.log(1.01 / min_similarity)).cast("int")


def likeness(
    left: Column | str, right: Column | str, min_similarity: float = 0.01
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Short-circuits to 0 if the set sizes alone rule out reaching ``min_similarity``.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    intersection_size = size(array_intersect(left, right))
    return (
        when(max_size == 0, 1.0)
        .when(min_size / max_size < min_similarity, 0.0)
        .otherwise(
            bind_once(intersection_size, lambda n: n / (min_size + max_size - n))
        )
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``signatures`` for each document.

    IDs follow the rules in :mod:`straphanger.llm.corpus`. Empty input produces an empty result.
    """
    return select_texts(deduplicate_by_id(documents)).select(
        "doc_id", signatures("text").alias("signatures")
    )


class SignatureMatches(NamedTuple):
    """``members`` maps each ``doc_id`` to a ``class_id``, the smallest ID with the same signatures.
    ``pairs`` lists matching classes as ``class_id``, a larger ``other_id`` and ``likeness``.
    """

    members: DataFrame
    pairs: DataFrame


def match_documents(
    documents: DataFrame, min_similarity: float = 0.8, slice_sets: int = 512
) -> SignatureMatches:
    """Find all pairs of distinct fingerprints with Jaccard similarity at least ``min_similarity``.

    Candidates are pruned by length and prefix filtering: only sets in the same or adjacent length
    partitions are joined, and only on their rarest signatures (the most that two matching sets
    could differ by, plus one). A document without signatures matches nothing and forms its own
    class. Signatures shared by more than ``slice_sets`` sets are salted across multiple tasks to
    mitigate skew; this does not affect the results.
    """
    with Workspace(documents.sparkSession) as workspace:
        digest = when(
            size("signatures") > 0, sha2(format_fingerprint("signatures"), 256)
        )
        digest = coalesce(digest, col("doc_id").cast("string"))
        fingerprints = workspace.store(
            fingerprint_documents(documents).withColumn("digest", digest)
        )
        classes = fingerprints.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        members = store(
            join_skewed(fingerprints, classes, "digest").select("doc_id", "class_id")
        )
        fingerprints = fingerprints.select(
            col("doc_id").alias("class_id"), "signatures"
        )
        fingerprints = fingerprints.join(classes, "class_id", "left_semi")

        prefix_index = workspace.store(
            _select_rarest_signatures(fingerprints, min_similarity)
        )
        similarity = likeness("signatures", "other_signatures", min_similarity)
        pairs = (
            _generate_candidate_pairs(prefix_index, min_similarity, slice_sets)
            .join(fingerprints, "class_id")
            .join(fingerprints.toDF("other_id", "other_signatures"), "other_id")
            .select("class_id", "other_id", similarity.alias("likeness"))
        )
        return SignatureMatches(
            members, store(pairs.filter(col("likeness") >= min_similarity))
        )


def _select_rarest_signatures(
    fingerprints: DataFrame, min_similarity: float
) -> DataFrame:
    """Build the prefix index: each set's rarest signatures, excluding those unique to that set.

    ``rest`` is the number of signatures from this one to the end of the set, in rarest-first order.
    """
    postings = fingerprints.select(
        "class_id",
        size("signatures").alias("size"),
        length_partition("signatures", min_similarity).alias("partition"),
        (floor(size("signatures") * (1 - min_similarity) + 1e-6) + 1).alias("needed"),
        explode("signatures").alias("spot"),
    )
    frequencies = postings.groupBy("spot").agg(count("*").alias("n_sets"))
    frequency_window = Window.partitionBy("class_id").orderBy("n_sets", "spot")
    return (
        join_skewed(postings, frequencies, "spot")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place <= needed AND n_sets > 1")
        .selectExpr("spot", "partition", "size", "class_id", "size - place + 1 AS rest")
    )


def _generate_candidate_pairs(
    prefix_index: DataFrame, min_similarity: float, slice_sets: int
) -> DataFrame:
    """Return pairs with enough signatures left, from a shared one onward, to reach the threshold.

    Each set probes for smaller sets in its own length partition and the one below. Long posting
    lists are salted on both sides, so each pair of salt values forms a separate join key.
    """
    min_overlap_ratio = min_similarity / (1 + min_similarity) - 1e-9
    postings = prefix_index.filter(col("rest") >= 2 * min_overlap_ratio * col("size"))
    probes = prefix_index.withColumn(
        "partition", explode(expr("array(partition - 1, partition)"))
    )
    salt_counts = probes.groupBy("spot", "partition").agg(
        ceil(count("*") / slice_sets).alias("n")
    )

    def add_salt_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return join_skewed(df, salt_counts, "spot", "partition").select(
            "spot",
            "partition",
            pmod(xxhash64("class_id"), "n").alias(f"{side}_slice"),
            explode(expr("sequence(0, n - 1)")).alias(f"{other_side}_slice"),
            struct("size", "class_id", "rest").alias(side),
        )

    min_overlap = min_overlap_ratio * expr("small.size + large.size")
    id_cols = "small.class_id", "large.class_id"
    return (
        add_salt_keys(postings, "small", "large")
        .join(
            add_salt_keys(probes, "large", "small"),
            ["spot", "partition", "small_slice", "large_slice"],
        )
        .filter(
            (col("small") < col("large"))
            & (least("small.rest", "large.rest") >= min_overlap)
        )
        .select(least(*id_cols).alias("class_id"), greatest(*id_cols).alias("other_id"))
        .distinct()
    )
