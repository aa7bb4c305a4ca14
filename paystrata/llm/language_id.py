"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts: each task builds a language-by-feature count
matrix, and Spark sums the matrices. The model has the same fixed shape regardless of corpus size,
so it can be broadcast. Scoring looks up the log-probabilities of the features in a batch of texts
and sums them per text, which is a sparse matrix product.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from paystrata.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    batch_slices,
    struct_array,
)
from paystrata.llm.frames import PassthroughColumns, valid_text, with_struct_fields

UNDETERMINED = "und"

# Maximum model size in cells (languages times features); each cell takes four bytes.
MAX_MODEL_CELLS = 2**24
# By default, use the largest of these bit widths that keeps the model within MAX_MODEL_CELLS.
FEATURE_BITS = range(10, 18)
# Prior weight of the unknown-language class, which has a uniform feature distribution.
UNKNOWN_PRIOR = 0.01

_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Naive Bayes parameters fitted by ``train_language_model``."""

    languages: list[str]
    orders: tuple[int, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray  # shape: (n_languages, n_features)


def train_language_model(
    docs: DataFrame,
    *,
    orders: Sequence[int] = (1, 2, 3, 4),
    feature_bits: int | None = None,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full ``text`` of every document with a ``lang`` label.

    ``orders`` are the lengths of the n-grams, which are hashed to ``2**feature_bits`` features. The
    default is 17 bits for up to 128 languages, and one fewer for each doubling, up to 16,384
    languages. Raises ``ValueError`` if there are more languages than ``MAX_MODEL_CELLS`` allows.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time. An
    empty training set produces a model with no languages.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select(valid_text("lang"), valid_text("text"))
    bit_widths = FEATURE_BITS if feature_bits is None else [feature_bits]
    max_languages = MAX_MODEL_CELLS >> min(bit_widths)
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer feature_bits than {min(bit_widths)}"
        )
    feature_bits = max(
        bits for bits in bit_widths if len(doc_counts) << bits <= MAX_MODEL_CELLS
    )
    languages, n_features, orders = sorted(doc_counts), 2**feature_bits, tuple(orders)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(len(languages) * (n_features + 1), np.int64)
        for batch in batches:
            lang_idx = pc.index_in(
                batch[0], pa.array(languages, batch[0].type)
            ).to_numpy()
            for row_slice in batch_slices(batch[1]):
                code_points, offsets = _to_code_points(batch[1][row_slice])
                row_starts = np.repeat(
                    lang_idx[row_slice] * (n_features + 1), np.diff(offsets)
                )
                for features in _ngram_features(
                    code_points, offsets, orders, feature_bits
                ):
                    np.add.at(cells, row_starts + features, 1)
        nonzero = np.flatnonzero(cells)
        yield pa.record_batch({"cell": nonzero, "n": cells[nonzero]})

    partial_counts = labelled.mapInArrow(count_ngrams, "cell bigint, n bigint")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros((len(languages), n_features + 1))
    cells.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    counts = cells[:, :n_features] + smoothing
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(languages, orders, log_priors, log_likelihoods)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and its ``score``.

    The score is the language's posterior probability, which is low if another language fits equally
    well or if none fits better than chance. Ties are broken by language name. A text that is null
    or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Predictions depend only on ``text``, so duplicate rows get the same result. Empty input returns
    an empty result.
    """
    labels = [*model.languages, UNDETERMINED]
    orders = model.orders
    log_priors = model.log_priors
    feature_bits = model.log_likelihoods.shape[1].bit_length() - 1
    padded = np.pad(model.log_likelihoods, [(0, 0), (0, 1)])
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(padded)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        rows = np.flatnonzero(
            has_letter.to_numpy(zero_copy_only=False) & bool(len(log_priors))
        )
        texts = texts.take(rows)
        for row_slice in batch_slices(texts):
            code_points, offsets = _to_code_points(texts[row_slice])
            log_joint = np.tile(log_priors[:, None], len(offsets) - 1)
            n_grams = np.maximum(
                np.diff(offsets) + 1 - np.array(orders)[:, None], 0
            ).sum(axis=0)
            log_unknown = np.log(UNKNOWN_PRIOR) - n_grams * feature_bits * np.log(2)
            for features in _ngram_features(code_points, offsets, orders, feature_bits):
                for log_probs, weights in zip(log_joint, broadcast_weights.value):
                    log_probs += np.add.reduceat(
                        weights.take(features), offsets[:-1], dtype=float
                    )
            label_idx[rows[row_slice]] = log_joint.argmax(axis=0)
            log_evidence = np.logaddexp(np.logaddexp.reduce(log_joint), log_unknown)
            scores[rows[row_slice]] = np.exp(log_joint.max(axis=0) - log_evidence)
        return struct_array(lang_pred=pa.array(labels).take(label_idx), score=scores)

    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return with_struct_fields(docs, predict.asNondeterministic()(valid_text("text")))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any) with at least ``min_score``.

    Matching rows are returned unchanged. Null texts and texts with no letters are always dropped.
    """
    passthrough = PassthroughColumns(docs, "text")
    allowed_languages = [
        name for name in languages or model.languages if name != UNDETERMINED
    ]
    is_match = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return passthrough.restore(
        identify_languages(passthrough.rows, model).where(is_match)
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the lowercased texts, padded with a space on each side."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    encoded = flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32), sizes_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def _ngram_features(
    code_points: np.ndarray, offsets: np.ndarray, orders: tuple[int, ...], bits: int
) -> Iterator[np.ndarray]:
    """Yield feature indices per order, using ``2**bits`` for n-grams that overrun their text."""
    hashes = np.zeros(len(code_points), np.uint32)
    for order in range(1, max(orders) + 1):
        hashes = (
            (hashes ^ (hashes >> np.uint32(15))) + np.roll(code_points, 1 - order)
        ) * _MULTIPLIER
        if order in orders:
            features = (hashes >> np.uint32(32 - bits)).astype(np.intp)
            for from_end in range(1, order):
                features[np.maximum(offsets[1:] - from_end, offsets[:-1])] = 2**bits
            yield features
