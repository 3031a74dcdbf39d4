"""Web archives: WARC records in seekable Zstandard bundles, with deduplicated payloads.

An archive consists of a ``bundles`` directory and a Parquet ``index`` mapping record ids to their
bundle, frame and offset. Tasks write uniquely named bundles and Spark commits the index, so the
index is the source of truth: orphaned files from failed tasks are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.llm.buffers import text_slices
from stayline.llm.corpus import text_or_empty
from stayline.llm.seekable import BundleReader, RecordLocation, write_bundle
from stayline.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from stayline.operators.joins import prepare_lookup, salted_join
from stayline.sources.files import Folder
from stayline.sources.scratch import materialise

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 512 << 20

INDEX_SCHEMA = "record_id string, frame long, offset long, length long, bundle string"

_PAYLOAD_BYTES_PER_CHUNK = 4 << 20


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``record_id`` to each page and, for revisits, a reference to the ``original`` page."""
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    uuid_substitution = (
        r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "urn:uuid:$1-$2-3$3-8$4-$5",
    )
    pages_with_ids = (
        pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn("record_id", F.regexp_replace(row_hash, *uuid_substitution))
    )
    content_hashes = materialise(
        pages_with_ids.where(F.length("payload") >= min_revisit_bytes).selectExpr(
            "content",
            "struct(page_id IS NULL AS nameless, page_id, record_id, url) AS page",
        )
    )
    originals = (
        content_hashes.groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = (
        salted_join(
            content_hashes.select("content", "page.record_id"), originals, ["content"]
        )
        .where("record_id <> original.record_id")
        .select("record_id", "original")
        .distinct()
    )
    return pages_with_ids.join(prepare_lookup(revisits), "record_id", "left").drop(
        "content"
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    records = (
        (page["record_id"], format_record(page, date))
        for batch in batches
        for row_slice in text_slices(batch["payload"], _PAYLOAD_BYTES_PER_CHUNK)
        for page in batch[row_slice].to_pylist()
    )

    def iter_bundle_records(
        first_record: tuple[str, bytes],
    ) -> Iterator[tuple[str, bytes]]:
        total_bytes = 0
        for record_id, record in chain([first_record], records):
            yield record_id, record
            total_bytes += len(record)
            if total_bytes >= bundle_bytes:
                return

    file_system, path = _file_system(folder)
    for first_record in records:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as stream:
            locations = write_bundle(
                stream, iter_bundle_records(first_record), frame_bytes
            )
        columns = [
            *map(pa.array, zip(*locations)),
            pa.repeat(bundle_name, len(locations)),
        ]
        yield pa.record_batch(columns, [*RecordLocation._fields, "bundle"])


def _read_located(
    reader: BundleReader, locations: Iterable[RecordLocation], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for frame_index, frame_locations in groupby(locations, attrgetter("frame")):
        frame = reader.frame(frame_index)
        records = [
            parse_record(frame[loc.offset : loc.offset + loc.length])
            for loc in frame_locations
        ]
        yield pa.record_batch(list(zip(*records)), schema=schema)


class WebArchive:
    """A WARC archive on storage shared by all executors: local, HDFS, S3 or Google Cloud Storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = Folder(spark, path).uri()

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Create the archive, with a record for each row of ``page_id``, ``url`` and ``html``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
        (nulls last) becomes the response and the rest become revisits. Record ids are derived from
        row contents, so duplicate rows produce identical records. A null ``html`` is treated as
        empty and a missing ``url`` becomes ``about:blank``. Spaces and control characters in URLs
        are percent-encoded.
        """
        date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
        write_partition = partial(
            _write_bundles,
            folder=f"{self.path}/bundles",
            date=date.strftime("%Y-%m-%dT%H:%M:%SZ"),
            frame_bytes=frame_bytes,
            bundle_bytes=bundle_bytes,
        )
        index = _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, INDEX_SCHEMA
        )
        index.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Read the index of record locations."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def records(self) -> DataFrame:
        """Read all records from the bundles. A corrupt bundle fails the job."""
        folder = f"{self.path}/bundles"
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = _file_system(folder)
            for bundle_name in chain.from_iterable(
                batch["bundle"].to_pylist() for batch in batches
            ):
                with file_system.open_input_file(f"{path}/{bundle_name}") as file:
                    reader = BundleReader(file)
                    yield from _read_located(reader, reader.locations(), schema)

        # Prevent size-based partition coalescing: each row is tiny but triggers a full bundle read.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bundles = self.index().select("bundle").distinct().repartition(num_partitions)
        return bundles.mapInArrow(read_bundles, RECORD_SCHEMA)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that contain them."""
        folder = f"{self.path}/bundles"
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = _file_system(folder)
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
                locations = map(
                    RecordLocation._make,
                    map(itemgetter(*RecordLocation._fields), bundle_entries),
                )
                with file_system.open_input_file(f"{path}/{bundle_name}") as file:
                    yield from _read_located(BundleReader(file), locations, schema)

        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.index()
            .join(record_ids.select("record_id"), "record_id", "left_semi")
            .repartition(num_partitions, "bundle")
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(read_frames, RECORD_SCHEMA)
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response and set ``refers_to`` to that page id.

    ``records`` is scanned more than once; drop ``payload`` first if it is not needed.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    ).dropDuplicates(["refers_to_record"])
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    resolved = salted_join(revisits, originals, ["refers_to_record"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
