"""Queries that run the operators on a data directory's tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import quality
from stayline.llm.corpus import doc_id, in_fold, read_table
from stayline.llm.decontamination import detect_contamination
from stayline.llm.exact_dedup import exact_duplicates
from stayline.llm.identifiers import IDENTIFIER_TYPES
from stayline.llm.language import identify_languages, build_language_profiles
from stayline.llm.sanitisation import sanitise
from stayline.llm.simhash import near_duplicates
from stayline.llm.substring_dedup import remove_repeated_passages
from stayline.llm.tokenization import encode_documents, load_model
from stayline.llm.transducer import Transducer
from stayline.llm.warc import WebArchive, resolve_revisits
from stayline.sources.scratch import materialise, new_scratch_folder

TOKENIZER_FILE = "piece_bpe_32k.model"


def _is_quality_holdout() -> Column:
    return in_fold(2, 4).alias("held_out")


def labelled_classifier(
    spark: SparkSession, data_dir: str
) -> quality.QualityClassifier:
    """Train a quality classifier on the ``labels`` table, holding out a quarter of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    docs = read_table(spark, data_dir, "documents")
    return quality.train_quality_classifier(docs, train_labels, metadata=["n_chars"])


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Transducer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_model(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = labelled_classifier(spark, data_dir).score(docs)
    scored_docs = docs.select(doc_id(), _is_quality_holdout(), score.alias("score"))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark item it contains, if any."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages to ``folder`` (scratch space by default) and read back record metadata."""
    archive = WebArchive(spark, folder or new_scratch_folder(spark))
    archive.write(read_table(spark, data_dir, "pages"))
    records = resolve_revisits(materialise(archive.records().drop("payload", "url")))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(0, 5)
    predictions = identify_languages(
        docs, build_language_profiles(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, default_tokenizer(spark, tokenizer_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, PII spans and sanitised text digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    type_names = [identifier_type.name for identifier_type in IDENTIFIER_TYPES]
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in type_names
        ),
        F.sha2(format_spans(filter_spans(*type_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )
