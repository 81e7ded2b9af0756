"""A two-level index that maps URLs to web archive captures.

Each capture is a line `<URL key> <page id> <JSON>`. Keys begin with the reversed host, so a site's
pages sort together. The sorted lines are stored as separately compressed blocks, and each index
file ends with a sparse directory of its blocks' first keys. A lookup is a binary search in a
directory, one range read, and a binary search in that block.

    <path>/blocks/<hash>.cdx.gz    compressed blocks followed by their directory
    <path>/files/                  Parquet manifest: each file's key range and directory location
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.llm.byte_files import range_reader, write_file
from reachtally.llm.sizing import compute_partition_count

_MANIFEST_SCHEMA = "first binary, last binary, file string, offset long, length long"
_LOOKUP_SCHEMA = "low binary, high binary, file string, offset long, length long"
_LINES_PER_FILE = 2**20
# These two limits cap the broadcast manifest at about 10 MB.
_MAX_FILES = 2**14
_MANIFEST_KEY_BYTES = 256
# Sorts after every valid UTF-8 byte.
_MAX_KEY_SENTINEL = b"\xff"
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?"
    r"(?<host>[^/?#:]*)(?<port>[^/?#]*)(?<path>[^?#]*)\??(?<query>[^#]*)"
)


def url_key(url: Column | str) -> Column:
    """A URL made to sort by site: `https://www.Example.com/a?z=1&b=2` is `com,example)/a?b=2&z=1`.

    The key is in lower case, without scheme, user, `www.`, usual port or fragment. Spaces and
    control characters become `%20`. A null URL has the key of an empty one.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def capture_key(url: Column | str, page_id: Column | None = None) -> Column:
    """Build the key prefix for all captures of a URL, or for one capture if `page_id` is given."""
    if page_id is None:
        return F.concat(url_key(url), F.lit(" "))
    return F.concat(
        url_key(url), F.lit(" "), F.lpad(F.hex(page_id), 16, "0"), F.lit(" ")
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored under `path`."""

    spark: SparkSession
    path: str

    def write(self, captures: DataFrame, block_lines: int = 1000) -> None:
        """Index `captures` by `url` and `page_id`, storing all columns except `url` as JSON."""
        entry = F.to_json(F.struct(*captures.drop("url").columns))
        line = F.concat(capture_key("url", F.col("page_id")), entry).cast("binary")
        # The line includes the page id, so a URL with many captures does not skew the partitions.
        num_files = min(
            compute_partition_count(self.spark, captures.count(), _LINES_PER_FILE),
            _MAX_FILES,
        )
        lines = captures.select(line.alias("line")).repartitionByRange(
            num_files, "line"
        )
        write_partition = partial(_write_index_file, f"{self.path}/blocks", block_lines)
        manifest = _map_partitions(
            lines.sortWithinPartitions("line"), write_partition, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{self.path}/files")

    def find(self, prefixes: DataFrame) -> DataFrame:
        """Return the JSON `entry` of each matching line, once per distinct matching prefix.

        `prefixes` has one column: a `capture_key` or any prefix of one, such as `com,example)` for
        a host. Each stage is rebalanced, so a prefix that spans many blocks, or a hot block, is
        spread across tasks.
        """
        folder = f"{self.path}/blocks"
        manifest = (
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{self.path}/files")
            .collect()
        )
        manifest_bc = self.spark.sparkContext.broadcast(sorted(map(tuple, manifest)))
        low = F.col("prefix").cast("binary")
        bounds = (
            low.alias("low"),
            F.concat(low, F.lit(_MAX_KEY_SENTINEL)).alias("high"),
        )
        key_ranges = prefixes.toDF("prefix").dropna().distinct().select(*bounds)
        directories = _map_partitions(
            key_ranges,
            lambda rows: _find_directories(manifest_bc.value, rows),
            _LOOKUP_SCHEMA,
        )
        blocks = _map_partitions(
            _partition_by_location(directories),
            partial(_find_blocks, folder),
            _LOOKUP_SCHEMA,
        )
        return _map_partitions(
            _partition_by_location(blocks),
            partial(_read_entries, folder),
            "entry string",
        )


def _write_index_file(
    folder: str, block_lines: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Write a partition's sorted lines to one index file and yield its manifest row."""
    lines = (line for (line,) in rows)
    content = bytearray()
    directory = []
    for block in iter(lambda: list(islice(lines, block_lines)), []):
        compressed = gzip.compress(b"\n".join(block) + b"\n", 6, mtime=0)
        directory.append(
            (_extract_key(block[0]).decode(), len(content), len(compressed))
        )
        content += compressed
    if directory:
        footer = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
        file = write_file(folder, ".cdx.gz", content + footer)
        first_key = directory[0][0].encode()
        last_key = _extract_key(block[-1])
        key_range = (
            first_key[:_MANIFEST_KEY_BYTES],
            last_key[:_MANIFEST_KEY_BYTES] + _MAX_KEY_SENTINEL,
        )
        yield *key_range, file, len(content), len(footer)


def _find_directories(
    manifest: list[tuple], wanted: Iterator[tuple]
) -> Iterator[tuple]:
    """For each key range, yield the directory location of every file that overlaps it."""
    first_keys, last_keys = ([row[i] for row in manifest] for i in (0, 1))
    for low, high in wanted:
        for row in manifest[
            bisect_left(last_keys, low) : bisect_left(first_keys, high)
        ]:
            yield low, high, *row[2:]


def _find_blocks(folder: str, wanted: Iterator[tuple]) -> Iterator[tuple]:
    """For each key range and directory, yield the blocks that may contain matching keys."""
    with range_reader(folder) as read:
        load_directory = lru_cache(maxsize=1)(
            lambda *location: json.loads(gzip.decompress(read(*location)))
        )
        for low, high, file, *location in wanted:
            blocks = load_directory(file, *location)
            start, end = (
                bisect_left(blocks, key, key=lambda block: block[0].encode())
                for key in (low, high)
            )
            for _, offset, length in blocks[max(start - 1, 0) : end]:
                yield low, high, file, offset, length


def _read_entries(folder: str, wanted: Iterator[tuple]) -> Iterator[tuple]:
    """For each key range and block, yield the entries whose keys fall in the range."""
    with range_reader(folder) as read:
        load_block = lru_cache(maxsize=1)(
            lambda *location: gzip.decompress(read(*location)).splitlines()
        )
        for low, high, *location in wanted:
            lines = load_block(*location)
            for line in lines[bisect_left(lines, low) : bisect_left(lines, high)]:
                yield (line.removeprefix(_extract_key(line)).decode(),)


def _extract_key(line: bytes) -> bytes:
    return line[: line.index(b" {") + 1]


def _partition_by_location(wanted: DataFrame) -> DataFrame:
    return wanted.hint("rebalance", "file", "offset").sortWithinPartitions(
        "file", "offset"
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each partition, transferring them in Arrow batches."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while columns := list(zip(*islice(results, 4096))):
            yield pa.record_batch(
                {str(i): list(values) for i, values in enumerate(columns)}
            )

    return rows.mapInArrow(map_batches, schema)
