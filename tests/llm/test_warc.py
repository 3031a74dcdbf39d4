import io
import os
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from stayline.llm import warc
from stayline.llm.seekable import BundleReader, write_bundle
from stayline.llm.warc import WebArchive, resolve_revisits
from stayline.llm.warc_records import format_record, parse_record
from stayline.sources.frames import create_small_dataframe
from tests.llm.corpora import row_multiset, random_text, with_clashing_columns
from tests.llm.trials import run_in_subprocess

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archive(spark, tmp_path):
    return WebArchive(spark, str(tmp_path / "my archive"))


def test_bundle_is_valid_zstandard_and_seekable():
    records = [(f"id {i}", random_text(i, 40).encode()) for i in range(50)]
    stream = io.BytesIO()
    locations = write_bundle(stream, records, frame_bytes=1000)
    decompressed = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert decompressed.readall() == b"".join(record for _, record in records)

    reader = BundleReader(pa.BufferReader(stream.getvalue()))
    assert (
        reader.locations() == locations
        and reader.n_frames == locations[-1].frame + 1 > 10
    )
    for loc, record in zip(reversed(locations), reversed(records)):
        assert (
            loc.record_id,
            reader.frame(loc.frame)[loc.offset : loc.offset + loc.length],
        ) == record


def test_corrupted_payload_fails_digest_check():
    page = {
        "record_id": "urn:x",
        "page_id": 1,
        "url": None,
        "payload": b"abc",
        "original": None,
    }
    record = format_record(page, "2026-01-01T00:00:00Z")
    assert parse_record(record).payload_digest == "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    # The payload is corrupted on purpose.
    with pytest.raises(ValueError, match="fails its digest"):
        parse_record(record.replace(b"abc", b"abd"))


def test_edge_case_pages_round_trip(spark, archive, no_broadcasts):
    # Synthetic payload and URL that mimic WARC record framing.
    fake_record = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né"
    long_text = random_text(1, 200_000)
    rows = [
        (5, "u5", fake_record),
        (3, "u3\r\nWARC-Type: x", fake_record),
        (None, "u", fake_record),
    ]
    rows += [
        (1, None, None),
        *[(2, "u2", ""), (7, "u7", long_text)] * 2,
        (8, "u8", long_text),
    ]
    archive.write(
        with_clashing_columns(
            create_small_dataframe(spark, rows, PAGES_SCHEMA)
        ).repartition(3)
    )
    restored_df = resolve_revisits(archive.records()).selectExpr(
        "page_id", "url", "record_type", "refers_to", "string(payload)"
    )
    assert row_multiset(restored_df) == {
        (3, "u3%0D%0AWARC-Type:%20x", "response", None, fake_record): 1,
        (5, "u5", "revisit", 3, fake_record): 1,
        (None, "u", "revisit", 3, fake_record): 1,
        (1, "about:blank", "response", None, ""): 1,
        (2, "u2", "revisit", 1, ""): 2,
        (7, "u7", "response", None, long_text): 2,
        (8, "u8", "revisit", 7, long_text): 1,
    }


def test_small_payloads_are_not_stored_as_revisits(spark, archive):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    archive.write(
        create_small_dataframe(spark, rows, PAGES_SCHEMA), min_revisit_bytes=3
    )
    assert row_multiset(
        archive.records().filter("record_type = 'revisit'"), "page_id", "payload"
    ) == {(4, None): 1}


def test_fetch_by_id_reads_only_required_frames(spark, archive, tmp_path):
    pages = create_small_dataframe(
        spark, [(i, f"u{i}", random_text(i, 100)) for i in range(60)], PAGES_SCHEMA
    ).coalesce(1)
    captured_at = datetime(2026, 1, 2, 12, tzinfo=timezone.utc)
    archive.write(pages, captured_at=captured_at, frame_bytes=3000, bundle_bytes=20_000)
    bundles = sorted((tmp_path / "my archive" / "bundles").iterdir())
    assert len(bundles) > 2
    assert b"WARC-Date: 2026-01-02T12:00:00Z" in zstandard.decompress(
        bundles[0].read_bytes()
    )

    # Simulate an orphan file from a failed task, then corrupt each bundle's first frame.
    (bundles[0].parent / "left-over.warc.zst").write_bytes(b"half a bundle")
    requested_df = archive.index().filter("frame > 0")
    expected = row_multiset(
        archive.records().join(requested_df, "record_id", "left_semi")
    )
    for bundle in bundles:
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    assert row_multiset(archive.fetch(requested_df)) == expected and len(expected) > 30
    with pytest.raises(PythonException):
        archive.records().collect()


def write_with_dying_tasks(spark, path):
    """Archive 200 pages in two tasks that each crash mid-bundle on their first attempt."""
    original_write_bundles = warc._write_bundles

    def inject_crash(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield batch

    warc._write_bundles = lambda batches, **options: original_write_bundles(
        inject_crash(batches), **options
    )
    pages = spark.range(0, 200, 1, 2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) html"
    )
    WebArchive(spark, path).write(pages, frame_bytes=1000, bundle_bytes=6000)


def test_write_task_retry_does_not_lose_or_duplicate_records(archive, tmp_path):
    retry_conf = {
        "spark.master": "local[2, 4]",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    run_in_subprocess(partial(write_with_dying_tasks, path=archive.path), retry_conf)
    assert row_multiset(archive.records(), "page_id", "payload") == {
        (i, b"%d" % i): 1 for i in range(200)
    }
    bundles_on_disk = {
        bundle.name for bundle in (tmp_path / "my archive" / "bundles").iterdir()
    }
    assert {
        name for (name,) in row_multiset(archive.index(), "bundle")
    } < bundles_on_disk


def test_empty_input_produces_empty_archive(spark, archive):
    archive.write(create_small_dataframe(spark, [], PAGES_SCHEMA))
    assert resolve_revisits(archive.records()).count() == 0
