"""Document quality classifier: a factorization machine over words, text statistics and metadata.

Each feature has a linear weight and a low-rank latent vector, and pairwise interactions are dot
products of those vectors. The sum-of-squares identity (Rendle, 2010) computes all interactions in
one pass over a document's features. The model is trained on a bounded sample of the labeled
documents and then scores all documents without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from audiencemill.llm.frames import sanitize_text, expand_struct
from audiencemill.llm.text_arrays import (
    IS_SPACE,
    TextBuffer,
    WordSpans,
    sizes_to_bounds,
    byte_lookup_table,
    bounds_to_segment_ids,
    apply_text_udf,
    concat_ranges,
    find_run_bounds,
    segment_sums,
)
from audiencemill.operators.columns import column

# A document has at most one feature per word bucket, so the training sample stays below 400 MB
# regardless of text length. It is about 25 MB for typical texts.
MAX_TRAINING_DOCUMENTS = 10_000
_WORD_BUCKETS = 1 << 12
_METADATA_BUCKETS = 1 << 8
_NUM_BINS = 8

_BYTE_CLASSES = [
    byte_lookup_table(range(ord("A"), ord("Z") + 1)),
    byte_lookup_table(b"0123456789"),
    byte_lookup_table(b".,"),
    byte_lookup_table(b"!?"),
    byte_lookup_table(b"\"'()-:;"),
    byte_lookup_table(b"#$%&*+/<=>@[\\]^_`{|}~"),
    byte_lookup_table(range(0x80, 0x100)),
    IS_SPACE,
]
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_STATISTICS_OFFSET = _WORD_BUCKETS
_BINS_OFFSET = _STATISTICS_OFFSET + _NUM_STATISTICS
_METADATA_OFFSET = _BINS_OFFSET + _NUM_STATISTICS * _NUM_BINS
NUM_FEATURES = _METADATA_OFFSET + _METADATA_BUCKETS

_BATCH_SIZE = 64
_MIN_STEPS = 400
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-3


class SparseFeatures(NamedTuple):
    """CSR matrix: row i has the ``indices`` and ``values`` at ``bounds[i]:bounds[i + 1]``."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> SparseFeatures:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        positions = concat_ranges(self.bounds[rows], sizes)
        return SparseFeatures(
            self.indices[positions], self.values[positions], sizes_to_bounds(sizes)
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained factorization machine.

    ``parameters[feature]`` holds a linear weight followed by a latent vector. ``metadata`` lists
    the metadata columns used as features.
    """

    bias: float
    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(self, rows: SparseFeatures) -> np.ndarray:
        return self.bias + _forward(self.parameters, rows)[0]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_documents: int = MAX_TRAINING_DOCUMENTS,
    rank: int = 4,
    epochs: int = 6,
) -> QualityModel:
    """Train a binary classifier on at most ``training_documents`` documents, sampled by id hash.

    ``metadata`` lists additional columns of ``docs`` to use as features; numeric values are
    bucketed by magnitude. Rows with a null id or label, and labels with no matching document, are
    ignored. Multiple labels for one id are averaged, and documents that share an id are
    deduplicated deterministically. With no training data, every score is 0.5. Training is
    reproducible.
    """
    join_key = column(id_column).alias("id")
    label = column(label_column).cast("double").alias("label")
    labels = labels.select(join_key, label).filter(F.col("label").between(0, 1))
    labels = labels.join(docs.select(join_key), "id", "semi").groupBy("id")
    ordered_labels = labels.agg(F.avg("label").alias("label")).orderBy(
        F.xxhash64("id"), "id"
    )
    inputs = docs.select(join_key, *_build_input_columns(docs, text_column, metadata))
    features = apply_text_udf(
        _extract_feature_lists,
        "indices ARRAY<SMALLINT>, values ARRAY<FLOAT>",
        F.col("text"),
        F.col("meta"),
    )
    sample = inputs.join(F.broadcast(ordered_labels.limit(training_documents)), "id")
    sample = sample.select("id", "label", features.alias("row"))
    sample = sample.groupBy("id").agg(
        F.max("label").alias("label"), F.max("row").alias("row")
    )
    sample = sample.select("id", "label", "row.*").toArrow().sort_by("id")

    rows = SparseFeatures(
        pc.list_flatten(sample["indices"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
        sizes_to_bounds(pc.list_value_length(sample["indices"]).to_numpy()),
    )
    bias, parameters = fit_factorization_machine(
        rows, sample["label"].to_numpy(), NUM_FEATURES, rank, epochs
    )
    return QualityModel(bias, parameters, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the text is labeled 1.

    A null text is scored as an empty string, and null metadata is treated as a distinct value. Rows
    are scored independently on their full text. An existing ``score`` column is replaced. Empty
    input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array, meta: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(model.logits(extract_features(texts, meta))))

    scores = apply_text_udf(
        score_batch, "DOUBLE", *_build_input_columns(docs, text_column, model.metadata)
    )
    return expand_struct(docs, F.struct(scores.alias("score")))


def fit_factorization_machine(
    rows: SparseFeatures, labels: np.ndarray, features: int, rank: int, epochs: int
) -> tuple[float, np.ndarray]:
    """Minimize the logistic loss with mini-batch AdaGrad and return the bias and parameters."""
    if not len(labels):
        return 0.0, np.zeros((features, 1 + rank), np.float32)
    rng = np.random.default_rng(0)
    bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    parameters = rng.normal(0, 0.02, (features, 1 + rank)).astype(np.float32)
    parameters[:, 0] = 0
    squared_grad_sum = np.full(parameters.shape, 0.1)
    num_batches = math.ceil(len(labels) / _BATCH_SIZE)
    for _ in range(max(epochs, math.ceil(_MIN_STEPS / num_batches))):
        for batch_indices in np.array_split(rng.permutation(len(labels)), num_batches):
            batch = rows.take(batch_indices)
            logits, terms, sums = _forward(parameters, batch)
            errors = _sigmoid(bias + logits) - labels[batch_indices]
            row_ids = bounds_to_segment_ids(batch.bounds)
            entry_grads = sums[row_ids] - terms
            entry_grads[:, 0] = 1
            entry_grads *= (errors[row_ids] * batch.values)[:, None]
            gradient = np.stack(
                [np.bincount(batch.indices, grad, features) for grad in entry_grads.T],
                1,
            )
            gradient += _WEIGHT_DECAY * len(batch_indices) * parameters
            squared_grad_sum += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return bias, parameters


def extract_features(texts: pa.Array, meta: pa.Array) -> SparseFeatures:
    """Build features from L2-normalized hashed words, raw and binned statistics, and metadata."""
    num_docs = len(texts)
    text_bytes = TextBuffer.of(texts)
    words = WordSpans.of(text_bytes)
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    term_keys, term_counts = np.unique(
        bounds_to_segment_ids(words.bounds) * _WORD_BUCKETS + buckets,
        return_counts=True,
    )
    term_bounds = np.searchsorted(term_keys, np.arange(num_docs + 1) * _WORD_BUCKETS)
    weights = np.log1p(term_counts)
    weights /= np.repeat(
        np.sqrt(segment_sums(weights**2, term_bounds)), np.diff(term_bounds)
    )

    statistics = _compute_text_statistics(text_bytes, words)
    stat_indices = np.arange(_NUM_STATISTICS)
    bins = np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    meta_indices = meta.flatten().to_numpy().reshape(num_docs, -1)
    dense_indices = np.hstack(
        [
            np.tile(_STATISTICS_OFFSET + stat_indices, (num_docs, 1)),
            _BINS_OFFSET + stat_indices * _NUM_BINS + bins,
            _METADATA_OFFSET + meta_indices,
        ]
    )
    dense_values = np.full(dense_indices.shape, 0.5)
    dense_values[:, :_NUM_STATISTICS] = statistics

    num_dense = dense_indices.shape[1]
    row_ends = np.repeat(term_bounds[1:], num_dense)
    return SparseFeatures(
        np.insert(term_keys % _WORD_BUCKETS, row_ends, dense_indices.ravel()),
        np.insert(weights, row_ends, dense_values.ravel()).astype(np.float32),
        term_bounds + np.arange(num_docs + 1) * num_dense,
    )


def _compute_text_statistics(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Return per-text statistics in [0, 1]: byte class ratios, lengths and word repetition."""
    text_sizes = np.diff(texts.bounds)
    byte_counts = np.stack(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.bounds[1:-1])
        ]
    )
    class_ratios = byte_counts @ np.array(_BYTE_CLASSES, float).T / text_sizes[:, None]

    word_count = np.diff(words.bounds)
    inv_word_count = 1 / np.maximum(word_count, 1)
    repeats_previous = np.zeros(len(words.hashes), bool)
    repeats_previous[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds[:-1][word_count > 0]] = False
    doc_word_keys = np.sort(
        bounds_to_segment_ids(words.bounds) << 40
        | (words.hashes >> np.uint64(24)).view(np.int64)
    )
    run_bounds = find_run_bounds(doc_word_keys)
    doc_indices = doc_word_keys[run_bounds[:-1]] >> 40
    max_term_counts = np.zeros(len(text_sizes), np.int64)
    np.maximum.at(max_term_counts, doc_indices, np.diff(run_bounds))
    word_statistics = [
        np.log1p(word_count) / 12,
        segment_sums(words.ends - words.starts, words.bounds) * inv_word_count / 16,
        np.sqrt(byte_counts[:, ord("\n")] * inv_word_count),
        np.sqrt(segment_sums(repeats_previous, words.bounds) * inv_word_count),
        np.sqrt(max_term_counts * inv_word_count),
        np.bincount(doc_indices, minlength=len(text_sizes)) * inv_word_count,
    ]
    return np.minimum(np.column_stack([np.sqrt(class_ratios), *word_statistics]), 1)


def _forward(
    parameters: np.ndarray, rows: SparseFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's logit without the bias, the per-feature terms, and their per-row sums.

    The sum of pairwise interactions is half the difference between the squared sum and the sum of
    squares.
    """
    terms = parameters.take(rows.indices, axis=0) * rows.values[:, None]
    sums = segment_sums(terms, rows.bounds)
    sum_of_squares = segment_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds
    )
    return (
        sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares),
        terms,
        sums,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _extract_feature_lists(texts: pa.Array, meta: pa.Array) -> pa.Array:
    rows = extract_features(texts, meta)
    list_arrays = [
        pa.ListArray.from_arrays(rows.bounds, values)
        for values in (rows.indices.astype(np.int16), rows.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])


def _build_input_columns(
    docs: DataFrame, text_column: str, metadata: Sequence[str]
) -> list[Column]:
    """Return the sanitized ``text`` and a ``meta`` array of hash buckets, one per metadata value."""
    buckets = []
    for name in metadata:
        value = column(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.round(F.log2(F.abs(value.cast("double")) + 1))
        buckets.append(F.pmod(F.xxhash64(F.lit(name), value), F.lit(_METADATA_BUCKETS)))
    return [
        sanitize_text(text_column).alias("text"),
        F.array(*buckets).cast("array<int>").alias("meta"),
    ]
