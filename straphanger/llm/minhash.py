"""Near-duplicate document detection using MinHash and locality-sensitive hashing (LSH).

Each document is represented as a set of word shingles. Its signature holds the minima of many
universal hash functions over that set, and documents that agree on a whole band of the signature
share a bucket. Such a pair is linked if enough of the remaining signature values match and the
Jaccard similarity of the full sets meets the threshold.

Candidate pairs are never materialized as rows. Documents are compared in *tiles* of bounded size,
and each tile returns only the components to merge. The first pass assigns documents to tiles by
neighbourhood (documents with the same pivot), which resolves nearly all buckets at linear cost.
Buckets that still contain several components are then compared exhaustively, tile by tile,
skipping pairs within their largest component.

Many texts that share only a template would make the second pass quadratic. To avoid this, the
shingles unique to each candidate are counted first, and documents with too many of them to reach
the threshold are filtered out before tile assignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from straphanger.llm.arrays import (
    ValueRuns,
    TokenizedTexts,
    flatten,
    mix_hash64,
    sizes_to_offsets,
    split_batches,
    concat_ranges,
    hash_windows,
)
from straphanger.llm.components import connected_components
from straphanger.llm.corpus import (
    join_annotations,
    join_skewed,
    deduplicate_by_id,
    select_texts,
    total,
    exclude_ids,
)
from straphanger.llm.occurrences import Occurrences, mark_occurrences, occurs_twice
from straphanger.llm.workspace import Workspace, store

_SHINGLES_PER_BATCH = 1024
_DOCUMENT_WEIGHT = 1000
_ANY_BAND = -1


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is 3 in a million at
    exactly 80% similarity and 7 in a billion at 85%. ``block_shingles`` is about half the size of
    a tile; it bounds memory usage and does not affect results.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 1_000_000

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """Minimum number of matching signature values that a pair must have.

        This is six standard deviations below the number expected at the similarity threshold.
        """
        threshold = self.min_percent / 100
        return self.n_hashes * threshold - 6 * math.sqrt(
            self.n_hashes * threshold * (1 - threshold)
        )


def find_near_duplicate_groups(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their Jaccard similarity, with A-Z lower-cased, is at least
    ``min_percent``. Each component is identified by its smallest ID, and that document is kept.
    A text shorter than a shingle counts as one shingle. A null or wordless text has no shingles
    and is never linked. Memory usage scales with the longest text. IDs follow the rules in
    :mod:`straphanger.llm.corpus`. Empty input produces empty output.
    """
    return _cluster_documents(select_texts(deduplicate_by_id(documents)), settings)


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicate_groups`, with all their columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        store(_cluster_documents(select_texts(documents), settings).filter("NOT kept")),
    )


def _cluster_documents(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    with Workspace(texts.sparkSession) as workspace:
        sketches = workspace.store(
            texts.mapInArrow(
                partial(_sketch_batches, settings=settings),
                "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
            )
        )
        # Deduplicate identical shingle sets, using the smallest doc_id as the representative.
        representatives = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), any_value("buckets").alias("buckets"))
        )
        members = workspace.store(_find_shared_buckets(representatives))
        pivots = members.groupBy("doc_id").agg(F.min("pivot").alias("pivot"))
        shingle_sets = workspace.store(
            join_annotations(texts, pivots, "inner").mapInArrow(
                partial(_shingle_batches, settings=settings),
                "doc_id bigint, pivot bigint, size bigint, shingles binary, signature binary",
            )
        )
        roots = _cluster_bucket_members(members, shingle_sets, settings, workspace)

        nodes = representatives.select("digest", "node").join(roots, "node", "left")
        labelled = join_skewed(sketches.drop("buckets"), nodes, "digest", how="left")
        component_id = coalesce("root", "node", "doc_id")
        is_kept = (component_id == col("doc_id")).alias("kept")
        return store(
            labelled.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest ID as ``pivot``."""
    members = representatives.select(
        col("node").alias("doc_id"), posexplode("buckets").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    return join_skewed(
        members, buckets.filter("n > 1").drop("n").hint("shuffle_hash"), "bucket"
    )


def _cluster_bucket_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components of the verified edges in all buckets, as (node, root) rows."""

    def find_edges(assignments: DataFrame) -> DataFrame:
        tiled_sets = join_annotations(
            shingle_sets.select("doc_id", "shingles", "signature"), assignments, "inner"
        )
        return tiled_sets.groupBy("tile", "band").applyInArrow(
            lambda tile: _merge_tile_components(tile, settings),
            "node bigint, root bigint",
        )

    assignments = workspace.store(
        _assign_neighbourhood_tiles(
            _select_candidates(shingle_sets, settings, workspace), settings
        )
    )
    roots = connected_components(find_edges(assignments), workspace)
    first_pass_labels = (
        assignments.filter("draw = 0")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "n_own",
            "tile",
            coalesce("root", "doc_id").alias("component"),
        )
    )
    assignments = workspace.store(
        _assign_bucket_tiles(members.join(first_pass_labels, "doc_id"), settings)
    )
    if assignments.isEmpty():
        return roots
    return connected_components(roots.union(find_edges(assignments)), workspace)


def _select_candidates(
    shingle_sets: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Return the documents that could reach the threshold, with ``n_own`` unique shingles each."""

    def extract_shingles(batch: pa.RecordBatch) -> Occurrences:
        hashes, offsets = flatten(batch["text"], np.uint64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        return Occurrences(
            hashes,
            hashes.astype(np.uint32),
            doc_ids,
            concat_ranges(0, np.diff(offsets)),
        )

    shingle_rows = shingle_sets.select("doc_id", col("shingles").alias("text"))
    shared_runs = mark_occurrences(
        shingle_rows,
        extract_shingles,
        occurs_twice,
        total(shingle_sets, "size"),
        key_bytes=4,
    )
    n_shared = aggregate(
        "runs", lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return workspace.store(
        join_annotations(
            shingle_sets.select("doc_id", "pivot", "size"), shared_runs, "inner"
        )
        .select("doc_id", "pivot", "size", (col("size") - n_shared).alias("n_own"))
        .filter(_can_reach_threshold(lit(0), settings))
    )


def _can_reach_threshold(other_n_unique: Column, settings: MinHashSettings) -> Column:
    """Check whether the threshold is reachable, given that unique shingles only grow the union."""
    size = col("size")
    return 100 * (size - col("n_own")) >= settings.min_percent * (size + other_n_unique)


def _total_weight() -> Column:
    return F.sum(col("size") + _DOCUMENT_WEIGHT)


def _block_count(weight: Column, settings: MinHashSettings) -> Column:
    return ceil(weight / settings.block_shingles)


def _assign_neighbourhood_tiles(
    candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign documents to tiles by pivot.

    A large neighbourhood is hash-partitioned into tiles twice, independently. The document with
    the fewest unique shingles (``guest``) is replicated to every tile of the second partitioning,
    so its near duplicates end up in one component even though no single tile contains them all.
    """
    neighbourhoods = candidates.groupBy("pivot").agg(
        _block_count(_total_weight(), settings).alias("blocks"),
        F.min(struct("n_own", "doc_id"))["doc_id"].alias("guest"),
    )
    draws = sequence(lit(0), (col("blocks") > 1).cast("int"))
    replicated_blocks = when(
        expr("draw = 1 AND doc_id = guest"), expr("sequence(0, blocks - 1)")
    )
    blocks = replicated_blocks.otherwise(
        array(pmod(xxhash64("doc_id", "draw"), "blocks"))
    )
    return (
        join_skewed(candidates, neighbourhoods, "pivot")
        .withColumn("draw", explode(draws))
        .withColumn("block", explode(blocks))
        .select(
            "doc_id",
            "size",
            "n_own",
            "draw",
            xxhash64("pivot", "draw", "block").alias("tile"),
            lit(_ANY_BAND).alias("band"),
            col("doc_id").alias("component"),
        )
    )


def _assign_bucket_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Assign members of unresolved buckets to tiles so that every cross-component pair shares one.

    A bucket is resolved if all its members are in one component or were already compared in one
    tile. Otherwise, its largest component and the remaining members are split into separate blocks.
    The remainder's blocks are numbered first, and each shares a tile with every other block.
    """
    min_unique = members.groupBy("bucket").agg(F.min("n_own").alias("fewest"))
    members = join_skewed(members, min_unique, "bucket").filter(
        _can_reach_threshold(col("fewest"), settings)
    )
    component_stats = members.groupBy("bucket", "component").agg(
        _total_weight().alias("weight"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    unresolved_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            _block_count(F.max("weight"), settings).alias("largest_blocks"),
            _block_count(F.sum("weight") - F.max("weight"), settings).alias(
                "rest_blocks"
            ),
            (F.min("low") < F.max("high")).alias("sat_apart"),
        )
        .filter("rest_blocks > 0 AND sat_apart")
    )
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    n_rest = col("rest_blocks")
    n_largest = col("largest_blocks")
    block = when(in_largest, n_rest + pmod(doc_hash, n_largest)).otherwise(
        pmod(doc_hash, n_rest)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_rest).otherwise(n_rest + n_largest) - 1
    )
    tile_id = xxhash64("bucket", least(block, "partner"), greatest(block, "partner"))
    return (
        join_skewed(members, unresolved_buckets, "bucket")
        .withColumn("partner", explode(partner_blocks))
        .filter(col("partner") != block)
        .select("doc_id", tile_id.alias("tile"), "band", "component")
    )


def _merge_tile_components(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Merge a tile's components along verified edges and return the merges as (node, root) rows.

    A tile for a specific band compares only the pairs for which it is the first matching band.
    """
    band = tile["band"][0].as_py()
    components = tile["component"].to_numpy()
    signatures = flatten(tile["signature"], np.uint32)[0].reshape(len(tile), -1)
    buckets = _compute_band_buckets(signatures, settings)
    shingles, offsets = flatten(tile["shingles"], np.uint64)
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    is_present = np.zeros(len(vocabulary), np.int32)
    roots = components.copy()

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        is_present[codes[offsets[row] : offsets[row + 1]]] = 1
        hits = is_present[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        is_present[codes[offsets[row] : offsets[row + 1]]] = 0
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= settings.min_percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    for row in range(1, len(tile)):
        candidates = np.flatnonzero(roots[:row] != roots[row])
        band_matches = buckets[candidates] == buckets[row]
        candidates = candidates[
            (
                band_matches.any(axis=1)
                if band == _ANY_BAND
                else band_matches.argmax(axis=1) == band
            )
        ]
        agreement = np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
        candidates = candidates[
            np.argsort(-agreement)[: np.sum(agreement >= settings.min_agreement)]
        ]
        # Verify the best candidate first: if it matches, the rest of its component can be skipped.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[roots[batch] != roots[row]]
            if len(batch) and len(matches := verify_candidates(row, batch)):
                merged_roots = np.append(roots[matches], roots[row])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    merges = np.unique(np.stack([components, roots])[:, components != roots], axis=1)
    return pa.table({"node": merges[0], "root": merges[1]})


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    tokens = TokenizedTexts(texts, lower=True)
    hashes = tokens.hashes()
    window_hashes = hash_windows(hashes, shingle_words)
    shingle_sets = []
    for start, count in zip(tokens.offsets.tolist(), tokens.counts.tolist()):
        if count < shingle_words:
            shingle_sets.append(
                hash_windows(hashes[start : start + count], shingle_words)[:1]
            )
        else:
            shingles = np.sort(window_hashes[start : start + count - shingle_words + 1])
            shingle_sets.append(shingles[ValueRuns(shingles).starts])
    return shingle_sets


def _generate_hash_coefficients(count: int, seed: int) -> np.ndarray:
    return mix_hash64(np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) | 1


def _compute_signatures(
    shingle_sets: list[np.ndarray], settings: MinHashSettings
) -> np.ndarray:
    """Compute each set's MinHash signature using hash functions of the form (a x + b) mod 2^32."""
    a, b = (
        _generate_hash_coefficients(settings.n_hashes, seed).astype(np.uint32)[:, None]
        for seed in (1, 2)
    )
    signatures = np.full(
        (len(shingle_sets), settings.n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashed = a * shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
            hashed += b
            np.minimum(signature, hashed.min(axis=1), out=signature)
    return signatures


def _compute_band_buckets(
    signatures: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    hashed = mix_hash64(signatures + _generate_hash_coefficients(settings.n_hashes, 3))
    return (
        hashed.reshape(-1, settings.bands, settings.band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "buckets": list(
                    _compute_band_buckets(
                        _compute_signatures(shingle_sets, settings), settings
                    )
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "pivot": batch["pivot"],
                "size": [len(shingles) for shingles in shingle_sets],
                "shingles": [shingles.tobytes() for shingles in shingle_sets],
                "signature": [
                    signature.tobytes()
                    for signature in _compute_signatures(shingle_sets, settings)
                ],
            }
        )
