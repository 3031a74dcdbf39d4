"""Exact deduplication that handles heavy hitters separately to avoid skew.

Misra-Gries summaries identify every digest that may be frequent. These few candidates are counted
exactly and their ids to keep are broadcast, so their duplicates are resolved without a shuffle. Only
the other digests are shuffled, and none accounts for more than ``1 / (counters + 1)`` of the rows.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The
row with the largest id in each group is kept, with null ids ranked last.
"""

from __future__ import annotations

import heapq
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.corpus import pack_rows, doc_id, unpack_rows, text_or_empty
from stayline.sources.scratch import materialise, materialise_and_count

NUM_COUNTERS = 4096


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the normalised text."""
    normalised = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.unhex(F.sha2(normalised, 256)).alias("digest")


def misra_gries(batches: Iterable[Iterable[bytes]], counters: int) -> Counter[bytes]:
    """Build a Misra-Gries frequency summary with at most ``counters`` entries.

    For n items and estimates summing to m, each undercounts by at most (n - m) / (counters + 1).
    """
    summary: Counter[bytes] = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            decrement = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - decrement for item, n in summary.items() if n > decrement}
            )
    return summary


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    summary = misra_gries((batch["digest"].to_pylist() for batch in batches), counters)
    if summary:
        yield pa.record_batch(
            {"digest": list(summary), "at_least": list(summary.values())}
        )


def find_heavy_hitters(digests: DataFrame, row_count: int, counters: int) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for digests on over n / (counters + 1) rows.

    By the Misra-Gries error bound, such a digest also exceeds that fraction of the total summary
    counts. At most ``counters`` digests can, so the candidates and the result are safe to broadcast.
    """
    summarise = partial(_summarise_partition, counters=counters)
    schema = "digest binary, at_least long"
    summaries = materialise(digests.select("digest").mapInArrow(summarise, schema))
    summary_total = summaries.agg(F.sum("at_least")).first()[0] or 0
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .filter(F.col("at_least") > summary_total // (counters + 1))
    )
    heavy_hitters = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, row_count // (counters + 1)))
    )
    return F.broadcast(materialise(heavy_hitters))


def exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Identical rows each count towards ``group_size``, and all rows with id ``keep_id`` are ``kept``.
    """
    digests, row_count = materialise_and_count(docs.select(doc_id(), text_digest()))
    heavy_hitters = find_heavy_hitters(digests, row_count, counters)
    digest_window = Window.partitionBy("digest")
    non_skewed = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return non_skewed.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id AS kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Keep exactly one row per distinct text, even if the row to keep is itself duplicated."""
    digests, row_count = materialise_and_count(docs.select(doc_id(), text_digest()))
    dedup_window = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    return unpack_rows(
        pack_rows(docs, doc_id(), text_digest())
        .join(find_heavy_hitters(digests, row_count, counters), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
    )
