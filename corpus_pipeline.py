"""From raw documents to token ids that are fit for training a language model.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing the quality labels and the benchmark. Every stage except the last only filters rows and
preserves the schema. See the operators in ``stayline.llm`` for how edge cases are handled.

    spark-submit corpus_pipeline.py /data/tables /data/tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stayline import session_builder
from stayline.llm.corpus import read_table
from stayline.llm.decontamination import decontaminate
from stayline.llm.exact_dedup import drop_exact_duplicates
from stayline.llm.queries import default_tokenizer, labelled_classifier
from stayline.llm.simhash import drop_near_duplicates
from stayline.llm.tokenization import encode_documents
from stayline.sources.scratch import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return labelled_classifier(spark, sf_dir).keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and verify them with a round-trip decode."""
    return encode_documents(docs, default_tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(session_builder("corpus").getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
