"""Store web pages as WARC files and fetch them by URL through a capture index.

    <path>/warc/<hash>.warc.gz    records, compressed individually to allow random access
    <path>/index/                 the capture index, written last

Only indexed records are part of the archive, so orphaned files from failed tasks are harmless.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reachtally.llm.byte_files import range_reader, write_file
from reachtally.llm.capture_index import CaptureIndex
from reachtally.llm.ids import filter_valid_ids
from reachtally.llm.sizing import configure_for_long_texts, get_shuffle_partitions
from reachtally.llm.texts import split_batches
from reachtally.llm.warc_records import Record, serialize_record
from reachtally.operators.joins import lookup_join
from reachtally.sources.workspace import materialise

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_READ_RANGE_BYTES = 2**16
_BATCH_BYTES = 4 * 2**20
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "is_revisit": pa.bool_(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """A WARC archive stored at `path`, which must be accessible to both Spark and Arrow."""

    spark: SparkSession
    path: str

    @property
    def index(self) -> CaptureIndex:
        """The archive's capture index."""
        return CaptureIndex(self.spark, f"{self.path}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 64 * 2**20,
        block_lines: int = 1000,
    ) -> None:
        """Write and index one WARC record per (`page_id`, `url`, `html`) row.

        The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
        `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response
        record and the others become revisit records. A null or empty URL is recorded as
        `about:blank`, and characters that are invalid in a header are percent-encoded. Duplicate
        rows each get a record. A naive `captured_at` is treated as UTC.
        """
        configure_for_long_texts(self.spark)
        utc_time = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
        writer = partial(
            _write_records,
            f"{self.path}/warc",
            f"{utc_time:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
        )
        payload = F.coalesce("html", F.lit("")).cast("binary")
        # SHA-1 has known collisions, so deduplicate on SHA-256.
        digest = F.when(F.length(payload) >= min_revisit_bytes, F.sha2(payload, 256))
        pages = filter_valid_ids(pages, "page_id").select(
            "page_id", "url", payload.alias("payload"), digest.alias("digest")
        )
        records = pages.join(
            materialise(_find_revisits(pages)), ["page_id", "digest"], "left"
        )
        captures = materialise(
            records.mapInArrow(writer, from_arrow_schema(_CAPTURES_SCHEMA))
        )
        self.index.write(materialise(_build_index_entries(captures)), block_lines)

    def fetch(self, prefixes: DataFrame) -> DataFrame:
        """Fetch the pages matching `prefixes` (see `CaptureIndex.find`) using range reads.

        Returns `page_id`, `url`, `record_type`, `refers_to` (the page id a revisit references),
        `payload` (for a revisit, the full payload of its response) and `payload_digest` (the
        payload's hex SHA-1). The job fails if a record does not match its header.
        """
        entry = F.from_json(
            "entry", f"record {_LOCATION_TYPE}, response {_LOCATION_TYPE}"
        )
        locations = (
            self.index.find(prefixes).select(entry.alias("entry")).select("entry.*")
        )
        range_key = F.xxhash64(
            "record.file", F.floor(F.col("record.offset") / _READ_RANGE_BYTES)
        )
        # Location rows are small but expensive to process, so prevent partition coalescing.
        partitioned = locations.repartition(
            get_shuffle_partitions(self.spark), range_key
        )
        reader = partial(_read_records, f"{self.path}/warc")
        return partitioned.sortWithinPartitions("record").mapInArrow(
            reader, from_arrow_schema(_PAGES_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Read all pages, with the same schema as `fetch`."""
        return self.fetch(self.spark.range(1, numPartitions=1).select(F.lit("")))


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `digest` and `refers_to` for pages that reuse another page's payload."""
    digests = materialise(pages.select("page_id", "url", "digest")).dropna(
        subset="digest"
    )
    responses = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("refers_to")
    )
    return (
        lookup_join(digests.drop("url"), responses, ["digest"])
        .where(F.col("page_id") != F.col("refers_to.page_id"))
        .distinct()
    )


def _build_index_entries(captures: DataFrame) -> DataFrame:
    """Return each capture with its `record` location and, for revisits, its `response` location."""
    located = captures.withColumn("record", F.struct("file", "offset", "length"))
    originals = located.where(~F.col("is_revisit"))
    revisits = located.where("is_revisit")
    responses = originals.groupBy("digest").agg(F.min("record").alias("response"))
    entries = lookup_join(revisits, responses, ["digest"]).unionByName(
        originals, allowMissingColumns=True
    )
    return entries.select("url", "page_id", "record", "response")


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write pages to WARC files of roughly `file_bytes` each and yield the record locations."""
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    while True:
        buffer, captures = bytearray(), []
        for page in pages:
            refers_to = page["refers_to"] and tuple(page["refers_to"].values())
            record = serialize_record(
                page["page_id"], page["url"], page.pop("payload"), date, refers_to
            )
            location = {"offset": len(buffer), "length": len(record)}
            captures.append(page | location | {"is_revisit": bool(refers_to)})
            buffer += record
            if len(buffer) >= file_bytes:
                break
        if not captures:
            return
        file_info = {"file": write_file(folder, ".warc.gz", buffer)}
        yield pa.RecordBatch.from_pylist(
            [capture | file_info for capture in captures], _CAPTURES_SCHEMA
        )


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records at the given locations and yield batches of roughly `_BATCH_BYTES`."""
    with range_reader(folder) as read_range:
        pages, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            pages.append(_read_page(read_range, **entry))
            buffered_bytes += len(pages[-1]["payload"]) + entry["record"]["length"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)


def _read_page(
    read_range: Callable[..., bytes], record: dict, response: dict | None
) -> dict:
    page_record = Record.parse(read_range(*record.values()))
    payload_record = (
        Record.parse(read_range(*response.values())) if response else page_record
    )
    refers_to = page_record.fields.get("Refers-To-Page-ID")
    return {
        "page_id": int(page_record.fields["Page-ID"]),
        "url": page_record.fields["WARC-Target-URI"],
        "record_type": page_record.fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload_record.payload,
        "payload_digest": page_record.checked_digest(payload_record.payload),
    }
