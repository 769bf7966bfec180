"""Queries that run each corpus operator with production settings on a full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from cotejo.llm.corpus import read_table
from cotejo.llm.decontamination import flag_contaminated
from cotejo.llm.embedding_dedup import find_near_duplicate_vectors
from cotejo.llm.encoding import Vocabulary
from cotejo.llm.labels import is_held_out
from cotejo.llm.main_text import extract_main_text
from cotejo.llm.markov import build_labelled_samples, train_randomness
from cotejo.llm.packing import pack_sequences, explode_pieces
from cotejo.llm.quality import score_quality
from cotejo.llm.secret_scan import PATTERN_KINDS, find_secrets
from cotejo.llm.simhash import find_near_duplicates
from cotejo.llm.token_files import read_token_files, write_token_files
from cotejo.llm.toxicity import score_toxicity, train_toxicity
from cotejo.llm.url_filter import classify_urls, create_rule_table
from cotejo.sinks.scratch import create_scratch_folder

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity 0.98, its group and keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    sequences = pack_sequences(
        read_table(spark, folder, "documents"), Vocabulary.from_file(), 2048
    )
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", _checksum(), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back each document's position and checksum."""
    path = create_scratch_folder(spark).uri
    write_token_files(
        read_table(spark, folder, "documents"), Vocabulary.from_file(), path
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its component at Hamming distance 4."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the known-pattern matches."""
    docs = read_table(spark, folder, "documents")
    return find_secrets(docs, train_randomness(build_labelled_samples(docs))).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% of held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").where(~is_held_out())
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's content, metadata and blended quality scores, and its keep flag."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, read_table(spark, folder, "labels"))


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the matching benchmark items."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(docs, read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    return classify_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )
