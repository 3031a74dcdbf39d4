"""Check that query results are unchanged when shuffle output and cached blocks are lost mid-job."""

import pytest

import corpus_pipeline
from stayline.llm import queries
from tests.comparison import assert_same_rows
from tests.failures import losing_the_executor

QUERIES = (
    queries.exact_duplicate_groups,
    queries.quality_scores,
    queries.archived_pages,
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.repeated_passage_removal,
    queries.personal_data_spans,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("query", QUERIES)
def test_query_recovers_from_executor_loss(spark, samples, query):
    data_dir = str(samples / "sf0.001")
    expected = query(spark, data_dir).toArrow()
    with losing_the_executor(spark):
        assert_same_rows(query(spark, data_dir), expected)
