"""Tests that each compaction task processes the rows of a single output file."""

from __future__ import annotations

from stayline.sources.tables import Partitioning
from tests.growth.metrics import collect_stage_metrics


def test_compaction_uses_one_task_per_output_file(spark, warehouse):
    table = warehouse.table("t", Partitioning("part", "nullif(id % 12, 0)"))
    table.replace(spark.range(1200))
    [write_stage] = [
        s
        for s in collect_stage_metrics(spark, lambda: table.compact(80))
        if s.outputRecords()
    ]
    assert write_stage.numTasks() == len(table.read().inputFiles()) == 24
    assert sorted(row.id for row in table.read().collect()) == list(range(1200))
