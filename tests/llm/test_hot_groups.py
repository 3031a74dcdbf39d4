"""No operator sends a hot group to one task, even when nothing is small enough to broadcast."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayline.llm.chat import format_conversations
from stayline.llm.decontamination import decontaminate
from stayline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from stayline.llm.quality import train_quality_classifier
from stayline.llm.sanitisation import sanitise
from stayline.llm.simhash import drop_near_duplicates, near_duplicates
from stayline.llm.substring_dedup import remove_repeated_passages
from stayline.llm.warc import WebArchive, resolve_revisits
from stayline.operators import joins
from stayline.operators.skew import HOT_KEY_ROWS_SETTING
from stayline.session import run_concurrently
from stayline.sources.frames import create_small_dataframe
from stayline.sources.scratch import new_scratch_folder
from tests.llm.corpora import random_text
from tests.llm.trials import largest_shuffle_reads

HOT_ROWS = 6_000
NUM_FILES = 16

# A made-up text with an address, which also serves as the benchmark's only item.
HOT_TEXT = "write to quorlen@example.org about marfield bakeries"

SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": str(NUM_FILES),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.shuffle.compress": "false",
    HOT_KEY_ROWS_SETTING: "500",
}


def classify(docs):
    labels = create_small_dataframe(
        docs.sparkSession, [(7, 1), (11, 0)], "doc_id long, quality int"
    )
    return train_quality_classifier(docs, labels).keep_good(docs)


def drop_contaminated(docs):
    items = create_small_dataframe(
        docs.sparkSession, [(1, HOT_TEXT)], "item_id long, text string"
    )
    return decontaminate(docs, items)


def archive_and_read(docs):
    archive = WebArchive(docs.sparkSession, new_scratch_folder(docs.sparkSession))
    archive.write(docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html"))
    return resolve_revisits(archive.records())


def format_as_chats(docs):
    turns = docs.selectExpr("doc_id AS conv_id", "0 AS turn", "'user' AS role", "text")
    return format_conversations(turns)


OPERATORS = (
    exact_duplicates,
    drop_exact_duplicates,
    classify,
    drop_contaminated,
    archive_and_read,
    near_duplicates,
    drop_near_duplicates,
    format_as_chats,
    remove_repeated_passages,
    sanitise,
)


def run_operators(spark, folder):
    def run(operator):
        spark.sparkContext.setJobGroup(operator.__name__, "")
        operator(spark.read.parquet(folder)).write.format("noop").mode(
            "overwrite"
        ).save()

    joins.MAX_BROADCAST_ROWS = -1
    run_concurrently(spark, run, OPERATORS)


@pytest.fixture(scope="module")
def largest_reads(tmp_path_factory):
    """A third of the rows repeat one row, a third copy its text, and a third have no id."""
    rows = [(7, HOT_TEXT)] * HOT_ROWS
    rows += [(10 + i, HOT_TEXT) for i in range(HOT_ROWS)]
    rows += [(None, random_text(i, 10)) for i in range(HOT_ROWS)]
    folder = tmp_path_factory.mktemp("hot_groups")
    for number in range(NUM_FILES):
        part = pa.table(
            list(map(list, zip(*rows[number::NUM_FILES]))), ["doc_id", "text"]
        )
        pq.write_table(part, folder / f"{number}.parquet")
    job = partial(run_operators, folder=str(folder))
    return largest_shuffle_reads(job, SETTINGS, tmp_path_factory.mktemp("events"))


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_task_reads_a_whole_hot_group(largest_reads, operator):
    assert 0 < largest_reads[operator.__name__] < HOT_ROWS
