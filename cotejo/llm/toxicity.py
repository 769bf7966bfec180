"""Bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its words and their character n-grams, which feeds a
linear softmax layer. The embeddings and the layer are trained jointly. An unseen misspelling of an
insult still shares most n-grams, and therefore most embeddings, with the original word.

A few words can make a long text toxic, and the remaining n-grams are noise that causes overfitting.
Feature selection in Spark therefore keeps only n-grams significantly more frequent in toxic texts;
the rest map to the zero vector. This also keeps training features sparse, even for long texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    log,
    min_by,
    split,
)

from cotejo.llm.arrays import (
    TokenizedTexts,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
    split_words,
    iter_text_slices,
)
from cotejo.llm.corpus import select_id_and_text, text_or_empty
from cotejo.llm.labels import get_majority_labels, sample_per_class
from cotejo.sinks.scratch import materialize, create_scratch_folder

_SHORTEST, _LONGEST = 3, 6
_BYTES_AT_ONCE = 1 << 20
# An n-gram gets an embedding only if its toxic-to-clean frequency ratio and its G statistic exceed
# these thresholds. The G threshold corresponds to p = 0.001.
_MIN_RATIO, _MIN_G = 3, 10.83
_PREFILTER_BITS = 20
# Pad every text with this many zero vectors so that a single n-gram cannot dominate a short text.
_PADDING = 4000
# Selected n-grams make up about 1% of a toxic text, so training scales features up to compensate.
_GAIN = 100.0
_STEPS, _LEARNING_RATE, _DECAY = 500, 0.03, 1e-6
# MinHash over a text's 4-word shingles. Near-duplicates almost always have the same value.
_MINHASH_SQL = (
    "array_min(transform(words, (word, i) -> xxhash64(slice(words, i + 1, 4))))"
)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each ``<word>`` and its n-grams, and the word index of each hash."""
    words = pc.utf8_trim(pc.utf8_lower(words), string.punctuation)
    delimited = "".join(map("<{}>".format, words.to_numpy(zero_copy_only=False)))
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_to_word = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 2
    )
    rolling_hashes = mix_hashes(code_points)
    hashes = []
    word_indices = []
    for length in range(2, _LONGEST + 1):
        rolling_hashes = mix_hashes(rolling_hashes[:-1] + code_points[length - 1 :])
        if length >= _SHORTEST:
            within_word = (
                char_to_word[: len(rolling_hashes)] == char_to_word[length - 1 :]
            )
            hashes.append(rolling_hashes[within_word])
            word_indices.append(char_to_word[length - 1 :][within_word])
    word_hashes = np.zeros(len(words), np.uint64)
    np.add.at(word_hashes, word_indices[0], mix_hashes(hashes[0]))
    return np.concatenate([*hashes, word_hashes]), np.concatenate(
        [*word_indices, np.arange(len(words))]
    )


def _count_term_frequencies(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word index and count of each distinct (text, word) pair."""
    n_words = max(len(words.distinct), 1)
    pairs, counts = np.unique(words.owners * n_words + words.codes, return_counts=True)
    return *np.divmod(pairs, n_words), counts


class _SparseFeatures(NamedTuple):
    """Sparse feature matrix in COO format.

    ``shares[i]`` is the relative frequency of vocabulary entry ``columns[i]`` in text ``rows[i]``.
    """

    rows: np.ndarray
    columns: np.ndarray
    shares: np.ndarray


def _vectorize_texts(texts: pa.Array, vocabulary: np.ndarray) -> _SparseFeatures:
    words = split_words(texts)
    hashes, word_indices = _hash_subwords(words.distinct)
    n_subwords = np.bincount(word_indices, minlength=len(words.distinct))
    totals = (
        np.diff(lengths_to_offsets(n_subwords[words.codes])[words.offsets]) + _PADDING
    )

    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    matches = np.flatnonzero(prefilter[hashes >> (64 - _PREFILTER_BITS)])
    matches = matches[np.isin(hashes[matches], vocabulary)]
    matches = matches[np.argsort(word_indices[matches], kind="stable")]
    vocab_indices = np.searchsorted(vocabulary, hashes[matches])
    n_matches = np.bincount(word_indices[matches], minlength=len(words.distinct))

    has_match = n_matches[words.codes] > 0
    matched_words = TokenizedTexts(
        words.distinct,
        words.codes[has_match],
        lengths_to_offsets(has_match)[words.offsets],
    )
    text_ids, word_ids, counts = _count_term_frequencies(matched_words)
    n_features = max(len(vocabulary), 1)
    flat_indices = np.repeat(text_ids, n_matches[word_ids]) * n_features
    flat_indices += vocab_indices[
        concat_ranges(lengths_to_offsets(n_matches)[word_ids], n_matches[word_ids])
    ]
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    rows, columns = np.divmod(flat_indices, n_features)
    return _SparseFeatures(
        rows,
        columns,
        np.bincount(inverse, np.repeat(counts, n_matches[word_ids])) / totals[rows],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, their embeddings, and a softmax layer over (clean, toxic)."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _vectorize_texts(texts, self.vocabulary)
        text_embeddings = np.zeros((len(texts), self.vectors.shape[1]))
        np.add.at(
            text_embeddings,
            features.rows,
            self.vectors[features.columns] * features.shares[:, None],
        )
        logits = text_embeddings @ self.softmax + self.bias
        return sigmoid(logits[:, 1] - logits[:, 0])

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The column must not contain nulls."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_text_slices(texts, _BYTES_AT_ONCE)
            return pa.array(
                np.concatenate([self.probabilities(texts[chunk]) for chunk in chunks])
            )

        return toxicity(text)


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram occurrences per class, counting each word once per text."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], _BYTES_AT_ONCE):
            words = split_words(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            text_ids, word_ids, _ = _count_term_frequencies(words)
            hashes, word_indices = _hash_subwords(words.distinct)
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            counts = {"subword": unique_hashes.view(np.int64)}
            for label, name in enumerate(("clean", "toxic")):
                doc_freqs = np.bincount(
                    word_ids[labels[text_ids] == label], minlength=len(words.distinct)
                )
                counts[name] = np.bincount(inverse, doc_freqs[word_indices]).astype(
                    np.int32
                )
            yield pa.record_batch(counts)


def _choose_vocabulary(counts: DataFrame, max_size: int) -> np.ndarray:
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not n_clean or not n_toxic:
        return np.empty(0, np.uint64)
    pooled_rate = (col("clean") + col("toxic")) / (n_clean + n_toxic)
    g_stat = 2 * sum(
        coalesce(col(name) * log(col(name) / (pooled_rate * total)), lit(0))
        for name, total in (("clean", n_clean), ("toxic", n_toxic))
    )
    is_predictive = (
        col("toxic") / n_toxic > _MIN_RATIO * (col("clean") + 0.5) / n_clean
    ) & (g_stat > _MIN_G)
    selected = (
        counts.where(is_predictive)
        .orderBy(g_stat.desc(), "subword")
        .limit(max_size)
        .select("subword")
    )
    return np.sort(selected.toArrow()["subword"].to_numpy().view(np.uint64))


def _vectorize_batches(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], _BYTES_AT_ONCE):
            features = _vectorize_texts(batch["text"][chunk], vocabulary)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(features.rows),
                    "entry": features.columns.astype(np.int32),
                    "share": features.shares.astype(np.float32),
                }
            )


def _fit_with_adam(
    features: _SparseFeatures,
    labels: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, softmax weights and bias with full-batch Adam on cross-entropy loss.

    Each parameter matrix has a single adaptive step size. With per-element step sizes, rare n-grams
    would be updated as fast as frequent ones.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-0.1, 0.1, shape) / shape[1]
    softmax = rng.normal(0, shape[1] ** -0.5, (shape[1], 2))
    bias = np.log(np.bincount(labels, weights, 2) + 1.0)
    if not len(features.rows):
        return embeddings, softmax, bias
    scaled_freqs = features.shares * _GAIN
    sign = np.array([-1.0, 1.0])
    parameters = [(embeddings, 1), (softmax, 1), (bias, 10)]
    first_moments = [0.0] * 3
    second_moments = [0.0] * 3
    for step in range(1, _STEPS + 1):
        direction = softmax @ sign
        margins = np.bincount(
            features.rows,
            scaled_freqs * (embeddings @ direction)[features.columns],
            len(labels),
        )
        errors = (sigmoid(margins + bias @ sign) - labels) * weights / weights.sum()
        feature_grads = np.bincount(
            features.columns, scaled_freqs * errors[features.rows], len(embeddings)
        )
        gradients = (
            np.outer(feature_grads, direction) + _DECAY * embeddings,
            np.outer(feature_grads @ embeddings, sign) + _DECAY * softmax,
            errors.sum() * sign,
        )
        for i, ((param, lr_scale), gradient) in enumerate(zip(parameters, gradients)):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * gradient
            second_moments[i] = 0.99 * second_moments[i] + 0.01 * np.mean(gradient**2)
            grad_rms = np.sqrt(second_moments[i] / (1 - 0.99**step)) + 1e-12
            param -= (
                lr_scale
                * _LEARNING_RATE
                * first_moments[i]
                / (1 - 0.9**step)
                / grad_rms
            )
    return embeddings * _GAIN, softmax, bias


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 4000,
    vocabulary_size: int = 4096,
    dimensions: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` documents and their ``(doc_id, toxic)`` labels.

    Samples about ``rows_per_class`` full texts per class, at most twice that in total, and removes
    near-duplicates. Null ids and labels are ignored, and conflicting labels for an id are resolved
    by majority vote. If either class is missing, the model scores every text with the smoothed
    toxic base rate, which is 0.5 when there are no labels.
    """
    texts = select_id_and_text(docs)
    sampled_labels = sample_per_class(
        get_majority_labels(labels, "toxic"), ["label"], "doc_id", rows_per_class, seed
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
        .withColumn("words", split("text", " "))
        .groupBy(expr(_MINHASH_SQL).alias("sketch"), "label", "weight")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
    )
    with create_scratch_folder(docs.sparkSession) as scratch:
        examples = materialize(examples, scratch)
        counts = (
            examples.mapInArrow(_count_subwords, "subword bigint, clean int, toxic int")
            .groupBy("subword")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        )
        vocabulary = _choose_vocabulary(materialize(counts, scratch), vocabulary_size)
        vectorize = partial(_vectorize_batches, vocabulary)
        feature_table = examples.mapInArrow(
            vectorize, "doc_id bigint, entry int, share float"
        ).toArrow()
        label_table = (
            examples.select("doc_id", "label", "weight").toArrow().sort_by("doc_id")
        )
    doc_ids, classes, weights = (column.to_numpy() for column in label_table)
    sorted_features = feature_table.sort_by(
        [("doc_id", "ascending"), ("entry", "ascending")]
    )
    feature_doc_ids, vocab_indices, frequencies = (
        column.to_numpy() for column in sorted_features
    )
    features = _SparseFeatures(
        np.searchsorted(doc_ids, feature_doc_ids), vocab_indices, frequencies
    )
    shape = len(vocabulary), dimensions
    return ToxicityModel(
        vocabulary, *_fit_with_adam(features, classes, weights, shape, seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, scoring the full text without a shuffle.

    ``predicted`` is 1 if the score is at least 0.5. A null or empty text embeds to the zero vector
    and scores the same as a text with no in-vocabulary n-grams. Rows with null or duplicate ids are
    scored normally, other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
