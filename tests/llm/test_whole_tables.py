"""Tests for behaviour shared by all operators, the built-in queries and the pipeline."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stayline.llm import queries
from stayline.llm.corpus import read_table
from stayline.llm.language import identify_languages, build_language_profiles
from stayline.llm.sanitisation import sanitise
from stayline.llm.substring_dedup import remove_repeated_passages
from stayline.llm.tokenization import decode_documents
from stayline.plain_sql import plain_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    row_multiset,
    documents,
    with_clashing_columns,
)

TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES = (
    queries.exact_duplicate_groups,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.archived_pages,
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.encoded_documents,
    queries.repeated_passage_removal,
    queries.personal_data_spans,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(plain_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, small_dir, name, stage
):
    labelled_df = read_table(spark, small_dir, "documents").join(
        read_table(spark, small_dir, "labels").filter("quality = 1"), "doc_id"
    )
    quality_text = labelled_df.orderBy("doc_id").first().text
    rows = [
        (1, quality_text),
        (1, quality_text),
        (None, quality_text),
        (2, None),
        (3, ""),
        (None, None),
    ]
    null_length_df = documents(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    docs = with_clashing_columns(null_length_df)
    result = stage(spark, docs, small_dir)
    if stage is corpus_pipeline.encode:
        assert row_multiset(result, "doc_id") == row_multiset(docs, "doc_id")
    else:
        output_rows = row_multiset(result)
        assert result.dtypes == docs.dtypes
        assert (
            output_rows <= row_multiset(docs)
            and (1, quality_text, None, *CLASHING_NAMES) in output_rows
        )


def test_other_operators_ignore_clashing_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "a text")]).withColumn("lang", F.lit("en"))
    )
    assert identify_languages(docs, build_language_profiles(docs)).first() == (
        1,
        "en",
        1.0,
    )
    assert remove_repeated_passages(docs).first() == (1, 6, [], b"a text")
    assert sanitise(docs).first() == (1, "a text", [])


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    def collect_ids(df):
        return {row.doc_id for row in df.select("doc_id").collect()}

    def write_corpus(name, docs):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        for table in ("labels.parquet", "benchmark.parquet"):
            (tmp_path / name / table).symlink_to(f"{sample_dir}/{table}")
        return f"{tmp_path}/{name}"

    sample_df = read_table(spark, sample_dir, "documents")
    near_duplicates_df = sample_df.filter("doc_id < 20").withColumns(
        {"doc_id": F.col("doc_id") + 10**6, "text": F.concat("text", F.lit(" "))}
    )
    docs = sample_df.unionByName(near_duplicates_df)
    data_dir = write_corpus("all", docs)
    texts = dict(docs.select("doc_id", "text").collect())

    def write_subset(doc_ids, name):
        return write_corpus(name, docs.filter(F.col("doc_id").isin(doc_ids)))

    quality_ids = collect_ids(
        queries.quality_scores(spark, data_dir).filter("predicted = 1")
    )
    exact_dedup_ids = collect_ids(
        queries.exact_duplicate_groups(spark, write_subset(quality_ids, "good")).filter(
            "kept"
        )
    )
    components_df = queries.near_duplicate_classes(
        spark, write_subset(exact_dedup_ids, "distinct")
    )
    near_dedup_ids = collect_ids(components_df.filter("doc_id = component_id"))
    clean_ids = near_dedup_ids - collect_ids(
        queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    )
    assert (
        len(texts)
        > len(quality_ids)
        > len(exact_dedup_ids)
        > len(near_dedup_ids)
        > len(clean_ids)
        > len(texts) / 2
    )

    encoded_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = decode_documents(encoded_df, queries.default_tokenizer(spark))
    assert row_multiset(decoded_df) == {
        (doc_id, texts[doc_id]): 1 for doc_id in clean_ids
    }
