"""A two-level index from URL to the records of a web archive.

Captures are sorted by SURT key, which starts with the reversed host, so the pages of a site are
contiguous. They are stored as CDXJ lines in gzip blocks, and a sparse index (the ``directory``
file) holds the first key and byte range of each block. A lookup binary-searches the sparse index
and reads only the blocks it needs.

Keys are range-partitioned into shards, each with its own blocks and sparse index, so a task loads
only one sparse index at a time. Only the shard list, one row per shuffle partition of the build,
is shared by all tasks.
"""

from __future__ import annotations

import gzip
import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from straphanger.llm.shared_files import qualify_path, new_file, open_file
from straphanger.llm.workspace import store

_SHARD_SCHEMA = "first_key string, last_key string, blocks string, directory string"
_CAPTURE_DETAILS_SCHEMA = (
    "url string, digest string, filename string, offset bigint, length bigint"
)
_LINES_PER_BATCH = 4096

# Skips the scheme, user info and "www."; the capture groups are host, port, path and query.
_URL_PARTS_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def to_surt_key(url: Column | str) -> Column:
    """The sort key: ``org,example)/a?x=2&y=1`` for ``http://www.Example.org:80/a?y=1&x=2#top``."""
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


class CaptureIndex:
    """URL index of the web archive in ``folder``.

    Lookups return one row per matching capture: ``key``, ``timestamp``, ``url``, ``digest``,
    ``filename``, ``offset`` and ``length``. Null and unknown URLs return no rows, and repeated
    input URLs are deduplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = qualify_path(spark, f"{folder}/index")
        self._shards = sorted(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
        )

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = 1000
    ) -> CaptureIndex:
        """Build an archive's index. The captures of one URL may span many blocks and shards."""
        spark = captures.sparkSession
        details_json = to_json(struct("url", "digest", "filename", "offset", "length"))
        keyed_df = captures.withColumn("key", to_surt_key("url"))
        lines_df = keyed_df.select(
            "key", concat_ws(" ", "key", "timestamp", details_json).alias("line")
        )
        write_partition = partial(
            _write_shard,
            folder=qualify_path(spark, f"{folder}/index"),
            size=block_lines,
        )
        shards_df = (
            lines_df.repartitionByRange(
                int(spark.conf.get("spark.sql.shuffle.partitions")), "line"
            )
            .sortWithinPartitions("line")
            .mapInArrow(write_partition, _SHARD_SCHEMA)
        )
        store(shards_df, f"{folder}/shards")
        return cls(spark, folder)

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose SURT key matches that of an input ``url``."""
        return self._find(
            urls.select(
                to_surt_key("url").alias("low"), to_surt_key("url").alias("high")
            )
        )

    def find_sites(self, hosts: DataFrame) -> DataFrame:
        """Return the captures of each ``host`` and its subdomains, on the default ports."""
        host_prefix = substring_index(to_surt_key("host"), ")", 1)
        # The host prefix is followed by ")", or by "," for a subdomain. Both sort before "-".
        low = concat(host_prefix, lit(")"))
        high = concat(host_prefix, lit("-"))
        return self._find(hosts.select(low.alias("low"), high.alias("high")))

    def _find(self, key_ranges: DataFrame) -> DataFrame:
        index_dir, shards = self._files, self._shards
        first_keys = [s.first_key for s in shards]
        last_keys = [s.last_key for s in shards]

        @arrow_udf("array<int>")
        def find_overlapping_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
            starts = (bisect_left(last_keys, low) for low in lows.to_pylist())
            stops = (bisect_right(first_keys, high) for high in highs.to_pylist())
            return pa.array(map(list, map(range, starts, stops)), pa.list_(pa.int32()))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ranges = itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            )
            for shard_id, shard_ranges in itertools.groupby(
                ranges, lambda row: row["shard"]
            ):
                lines = _search_shard(
                    index_dir,
                    shards[shard_id].blocks,
                    shards[shard_id].directory,
                    shard_ranges,
                )
                for line_batch in _batched(lines, _LINES_PER_BATCH):
                    yield pa.record_batch({"line": line_batch})

        fields = split("line", " ", 3)
        return (
            key_ranges.dropna()
            .distinct()
            .withColumn("shard", explode(find_overlapping_shards("low", "high")))
            .repartition(max(len(shards), 1), "shard")
            .sortWithinPartitions("shard", "low")
            .mapInArrow(search_partition, "line string")
            .select(fields[0], fields[1], from_json(fields[2], _CAPTURE_DETAILS_SCHEMA))
            .toDF("key", "timestamp", "details")
            .select("key", "timestamp", "details.*")
        )


def _batched(items: Iterator, size: int) -> Iterator[list]:
    return iter(lambda: list(itertools.islice(items, size)), [])


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, size: int
) -> Iterator[pa.RecordBatch]:
    lines = itertools.chain.from_iterable(
        batch["line"].to_pylist() for batch in batches
    )
    if (first_line := next(lines, None)) is None:
        return
    with new_file(folder, ".cdxj.gz") as (data_name, data_file), new_file(
        folder, ".idx"
    ) as (index_name, index_file):
        for block in _batched(itertools.chain([first_line], lines), size):
            offset = data_file.tell()
            length = data_file.write(
                gzip.compress("\n".join([*block, ""]).encode(), 6, mtime=0)
            )
            index_file.write(f"{_extract_key(block[0])} {offset} {length}\n".encode())
    shard_metadata = [
        [_extract_key(first_line)],
        [_extract_key(block[-1])],
        [data_name],
        [index_name],
    ]
    yield pa.record_batch(
        shard_metadata, ["first_key", "last_key", "blocks", "directory"]
    )


def _search_shard(
    folder: str, data_name: str, index_name: str, key_ranges: Iterable[dict]
) -> Iterator[str]:
    """Yield the shard's lines with keys from ``low`` to ``high`` inclusive, for each key range."""
    with open_file(folder, index_name) as file:
        index_entries = [
            line.split(" ") for line in file.read().decode().split("\n")[:-1]
        ]
    first_keys = [key for key, _, _ in index_entries]
    with open_file(folder, data_name) as file:

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[str]:
            _, offset, length = index_entries[block_id]
            return (
                gzip.decompress(file.read_at(int(length), int(offset)))
                .decode()
                .split("\n")[:-1]
            )

        for key_range in key_ranges:
            low, high = key_range["low"], key_range["high"]
            # Start one block early, since the preceding block may end with matching keys.
            first_block = max(bisect_left(first_keys, low) - 1, 0)
            for block_id in range(first_block, bisect_right(first_keys, high)):
                lines = read_block(block_id)
                start = bisect_left(lines, low, key=_extract_key)
                yield from lines[start : bisect_right(lines, high, key=_extract_key)]
