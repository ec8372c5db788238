"""A sorted, compressed index of web captures that supports lookups without a full scan.

The lines ``<URL key> <rest>`` are sorted across shards and compressed in *blocks*, each a separate gzip member.
Each shard has a sparse *block index* with one entry per block, and a manifest, written last, records the key
range of each shard::

    manifest.json
    <shard>.cdxj.gz    the blocks, which together form a standard gzip file of CDXJ lines
    <shard>.idx        first key, last key, offset and length of each block

A lookup is a binary search of the manifest and one block index, followed by a range read of the matching blocks.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from martwright.llm.task_files import TaskFolder
from martwright.session import get_shuffle_partitions
from martwright.sources.files import Folder

MANIFEST = "manifest.json"
LINES_PER_BLOCK = 1000
ROWS_PER_BATCH = 10_000

BLOCK_REQUESTS_SCHEMA = (
    "shard string, offset long, length long, low string, high string"
)


def write_index(
    captures: DataFrame, location: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index materialized rows of ``url_key`` and ``rest``, writing one shard per shuffle partition.

    Shards are range-partitioned on the whole line, so the captures of one host, or even one URL, can span many.
    """
    folder = Folder(captures.sparkSession, location)
    qualified_path = folder.location

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        block, task_folder, shard, block_index = (
            list(islice(lines, lines_per_block)),
            TaskFolder(qualified_path),
            uuid4().hex,
            [],
        )
        if not block:
            return
        with task_folder.create(f"{shard}.cdxj.gz") as stream:
            while block:
                compressed = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                )
                block_index.append(
                    (
                        _key(block[0]),
                        _key(block[-1]),
                        stream.tell(),
                        stream.write(compressed),
                    )
                )
                block = list(islice(lines, lines_per_block))
        with task_folder.create(f"{shard}.idx") as stream:
            stream.write(json.dumps(block_index).encode())
        yield pa.record_batch(
            {
                "first_key": [block_index[0][0]],
                "last_key": [block_index[-1][1]],
                "shard": [shard],
            }
        )

    lines = captures.select(concat_ws(" ", "url_key", "rest").alias("line"))
    sorted_lines = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), "line"
    ).sortWithinPartitions("line")
    shards = sorted_lines.mapInArrow(
        write_shard, "first_key string, last_key string, shard string"
    ).collect()
    folder.create_text(MANIFEST, json.dumps(sorted(shards)))


def search_index(ranges: DataFrame, location: str) -> DataFrame:
    """Return ``url_key`` and ``rest`` for the lines whose key is in ``[low, high)``, once per matching range.

    Block requests are resolved first and then repartitioned by block, so a range that covers many blocks is read
    in parallel, and a block shared by many ranges is read once.
    """
    folder = Folder(ranges.sparkSession, location)
    qualified_path = folder.location
    manifest = ranges.sparkSession.sparkContext.broadcast(
        json.loads(folder.read_text(MANIFEST))
    )

    def find_blocks(requests: Iterator[tuple]) -> Iterator[tuple]:
        task_folder = TaskFolder(qualified_path)
        load_block_index = lru_cache(4)(
            lambda shard: json.loads(task_folder.read(f"{shard}.idx"))
        )
        for low, high in requests:
            for _, _, shard in _find_overlapping_entries(manifest.value, low, high):
                for _, _, offset, length in _find_overlapping_entries(
                    load_block_index(shard), low, high
                ):
                    yield shard, offset, length, low, high

    def read_blocks(requests: Iterator[tuple]) -> Iterator[tuple]:
        task_folder = TaskFolder(qualified_path)

        @lru_cache(1)
        def load_block(shard: str, offset: int, length: int) -> list[list[str]]:
            text = gzip.decompress(
                task_folder.read(f"{shard}.cdxj.gz", offset, length)
            ).decode()
            return [line.split(" ", 1) for line in text.split("\n")[:-1]]

        for *block_address, low, high in requests:
            lines = load_block(*block_address)
            yield from lines[bisect_left(lines, [low]) : bisect_left(lines, [high])]

    sorted_ranges = (
        ranges.select("low", "high")
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    block_requests = _map_partitions(sorted_ranges, find_blocks, BLOCK_REQUESTS_SCHEMA)
    requests_by_block = block_requests.repartition(
        get_shuffle_partitions(block_requests.sparkSession), "shard", "offset"
    )
    return _map_partitions(
        requests_by_block.sortWithinPartitions("shard", "offset"),
        read_blocks,
        "url_key string, rest string",
    )


def _key(line: str) -> str:
    return line.partition(" ")[0]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted entries (first key, last key, ...) for those whose key range overlaps ``[low, high)``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, emitting its output in Arrow batches of bounded size."""
    column_names = [field.split()[0] for field in schema.split(",")]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], column_names
            )

    return df.mapInArrow(process_partition, schema)
