"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import string
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    position,
    regexp_extract_all,
    split,
    transform,
    xxhash64,
)

from cotejo.llm.corpus import text_or_empty
from cotejo.llm.expressions import let

ALPHABET = string.ascii_letters + string.digits + "+/_-="
# State 0 represents both the start of a string and any character outside the alphabet.
_N_STATES = len(ALPHABET) + 1
# Longer strings are scored in independent chunks to bound memory usage.
_CHARACTERS_PER_CHUNK = 4096

# Words that are common in source code and configuration, regardless of the corpus language.
_CODE_WORDS = """
abstract access account adapter add address api application array async auth backup base block
buffer build bundle cache callback change check class client column command commit component config
connection context controller copy count create current custom data database debug default delete
deploy directory display document download element enable engine error event exception export
factory field file filter format function get global group handler header host http image import
index input install instance interface item job json key layout length level library link list load
local log manager map max message method model module name network node number object option output
package page parameter parse path policy print private process project property provider proxy
public query queue read record request resource response result review schema search security
server service session set size source sql start state static storage stream string style system
table task template test text thread timeout token type update url user util value version view
window worker write xml zone
"""
_CODE_WORD_REPEATS = 40


def _encode_bigrams(value: Column) -> Column:
    """Encode each character's state and the preceding state as a single bigram index."""

    def to_bigrams(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _N_STATES + state,
        )

    return let(
        transform(split(value, ""), lambda c: position(c, lit(ALPHABET))), to_bigrams
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log-likelihood ratios of the random model to the ordinary model."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio in nats. Positive values favour the random model."""
        serialized_ratios = lit(" ".join(f"{ratio:.3f}" for ratio in self.log_ratios))
        chunks = regexp_extract_all(
            value, lit(f"(?s).{{1,{_CHARACTERS_PER_CHUNK}}}"), 0
        )

        def sum_log_ratios(ratios: Column) -> Column:
            def add_chunk_score(score: Column, chunk: Column) -> Column:
                return aggregate(
                    _encode_bigrams(chunk),
                    score,
                    lambda acc, bigram: acc + ratios[bigram],
                )

            return aggregate(chunks, lit(0.0), add_chunk_score)

        return let(split(serialized_ratios, " ").cast("array<double>"), sum_log_ratios)


def train_randomness(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit both models to ``(sample, is_random)`` rows by counting character bigrams.

    Only the counts, at most two per bigram, are collected to the driver. Null or empty samples and
    null labels are ignored. States with no observed transitions get a uniform distribution.
    """
    bigram_counts = (
        samples.where("is_random IS NOT NULL AND sample <> ''")
        .select("is_random", explode(_encode_bigrams(col("sample"))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )
    ordinary_counts, random_counts = counts = [
        [[smoothing] * _N_STATES for _ in range(_N_STATES)] for _ in range(2)
    ]
    for is_random, bigram, count in bigram_counts.collect():
        counts[is_random][bigram // _N_STATES][bigram % _N_STATES] += count
    return RandomnessModel(
        tuple(
            log(
                n_random
                / sum(random_counts[prev_state])
                * sum(ordinary_counts[prev_state])
                / n_ordinary
            )
            for prev_state in range(_N_STATES)
            for n_random, n_ordinary in zip(
                random_counts[prev_state], ordinary_counts[prev_state]
            )
        )
    )


def build_labelled_samples(
    docs: DataFrame, n_docs: int = 2000, n_words: int = 20_000
) -> DataFrame:
    """Generate synthetic ``(sample, is_random)`` rows for a corpus with no hand-labelled secrets.

    Ordinary samples are common source code words plus up to ``n_words`` words from about ``n_docs``
    documents, formatted in common identifier styles, along with numbers and runs of one character.
    Random samples are digests of those words in the encodings typically used for secret keys.
    """
    sampled_docs = docs.where(
        pmod(xxhash64("text"), lit(max(docs.count(), 1))) < n_docs
    )
    corpus_words = (
        sampled_docs.select(
            explode(regexp_extract_all(text_or_empty(), lit("[A-Za-z]+"), 0))
        )
        .selectExpr("lower(col) AS word", "0 AS variant")
        .distinct()
        .orderBy(xxhash64("word"))
        .limit(n_words)
    )
    code_words = docs.sparkSession.range(0, _CODE_WORD_REPEATS, 1, 1).select(
        explode(split(lit(_CODE_WORDS.strip()), r"\s")).alias("word"), col("id") + 1
    )
    ordinary_sql = f"""array(
        word || initcap(word), initcap(word) || '_' || word, upper(word || '_' || word),
        word || '-' || word || '/' || word,
        CASE pmod(number, 8) WHEN 0 THEN string(number) WHEN 1 THEN word || number % 10000
            WHEN 2 THEN word || '_' || number % 100 || '_' || word
            WHEN 3 THEN word || '-' || number % 10000 || '-' || number % 97 || '/' || word
            WHEN 4 THEN repeat(substr('{ALPHABET}', int(number % {len(ALPHABET)}) + 1, 1), 20)
        END)"""
    random_sql = """array(
        CASE pmod(number, 8) WHEN 0 THEN digest WHEN 1 THEN upper(digest)
            WHEN 2 THEN conv(left(digest, 16), 16, 36) || conv(right(digest, 16), 16, 36)
            WHEN 3 THEN lower(conv(left(digest, 16), 16, 36) || conv(right(digest, 16), 16, 36))
            WHEN 4 THEN translate(base64(unhex(digest)), '+/=', '-_')
            ELSE base64(unhex(digest)) END)"""
    return (
        corpus_words.union(code_words)
        .selectExpr(
            "word",
            "sha2(word || variant, 256) AS digest",
            "shiftrightunsigned(xxhash64(word, variant), 1) AS number",
        )
        .selectExpr(
            f"stack(2, false, {ordinary_sql}, true, {random_sql}) AS (is_random, samples)"
        )
        .select(explode("samples").alias("sample"), "is_random")
    )
