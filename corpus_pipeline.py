"""Preprocess raw documents into packed training sequences.

Every stage takes a Spark session, the previous stage's output and the input directory. All but the
last preserve their input columns. Handling of nulls, empty or very long texts, ties, duplicate rows
and extra columns follows each stage's underlying operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cotejo.llm.corpus import read_table
from cotejo.llm.decontamination import drop_contaminated
from cotejo.llm.encoding import Vocabulary
from cotejo.llm.markov import build_labelled_samples, train_randomness
from cotejo.llm.packing import pack_sequences
from cotejo.llm.quality import drop_low_quality
from cotejo.llm.secret_scan import redact_secrets
from cotejo.llm.simhash import drop_near_duplicates
from cotejo.session import build_session
from cotejo.sinks.scratch import materialize, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier co-trained on ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars``, keeping every document."""
    redacted_df = redact_secrets(docs, train_randomness(build_labelled_samples(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 token ids, each with its document segments."""
    return pack_sequences(docs, Vocabulary.from_file(), capacity=2048)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    scratch_dir = create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
