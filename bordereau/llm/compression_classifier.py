"""Score text quality by comparing its compressed size under dictionaries trained on good and bad text.

Both zstandard dictionaries are trained on a bounded labelled sample. Scoring needs no shuffle.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from bordereau.llm.documents import LabelledSample
from bordereau.llm.fitting import minimize, sigmoid
from bordereau.llm.tasks import apply_text_udf

logger = logging.getLogger(__name__)

DICTIONARY_BYTES = 112_640

_COMPRESSION_LEVEL = 3
_FOLDS = 4
# A long text mostly compresses against itself, not the dictionary. Separate blocks weight all of it equally.
_BLOCK_BYTES = 256
# At this text size, the compression features and the prior for very short texts each get half their weight.
_SHRINKAGE_BYTES = 64


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the logistic regression weights that map compression features to a probability."""

    bad: bytes
    good: bytes
    weights: np.ndarray


def train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated texts if there are too few to train on."""
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError as exc:
        logger.warning("%d texts serve as their own dictionary: %s", len(texts), exc)
        return b"".join(blocks)


def train_classifier(sample: LabelledSample) -> CompressionModel:
    """Train the dictionaries and calibrate the scores to the class balance of all labelled documents.

    A dictionary compresses its own training texts unusually well, so calibration uses out-of-fold features to avoid
    leakage. If either class has no examples, every text scores the smoothed proportion of good documents, which is
    0.5 if nothing is labelled.
    """
    bad, good = (
        [text.encode() for text in texts] for texts in (sample.bad, sample.good)
    )
    if not bad or not good:
        return CompressionModel(
            b"",
            b"",
            np.array([np.log((sample.all_good + 1) / (sample.all_bad + 1)), 0, 0, 0]),
        )

    features, labels = [], []
    for fold in range(_FOLDS):
        train_sets = (
            [text for i, text in enumerate(texts) if i % _FOLDS != fold]
            for texts in (bad, good)
        )
        features.append(
            _compute_features(
                *map(train_dictionary, train_sets),
                bad[fold::_FOLDS] + good[fold::_FOLDS],
            )
        )
        labels += [0] * len(bad[fold::_FOLDS]) + [1] * len(good[fold::_FOLDS])
    sample_weights = np.where(
        labels, sample.all_good / len(good), sample.all_bad / len(bad)
    )
    weights = _calibrate(
        np.concatenate(features),
        np.array(labels),
        sample_weights / sample_weights.mean(),
    )
    return CompressionModel(train_dictionary(bad), train_dictionary(good), weights)


def quality_score(text: Column | str, model: CompressionModel) -> Column:
    """Return the probability that the whole text is good. Null is scored as an empty string."""
    return apply_text_udf(partial(_score, model), "score double", text)["score"]


def classify(
    docs: DataFrame, model: CompressionModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The score depends only on the text, which may be of any length. Null and empty texts score like the shortest
    labelled ones. Rows are scored independently, so null and duplicate ids are preserved, and empty input gives empty
    output. Other columns are neither read nor returned.
    """
    scored = docs.select("doc_id", quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (scored["score"] >= threshold).cast("int"))


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array(
        [
            sum(len(compressor.compress(block)) for block in _split_blocks(text))
            for text in texts
        ]
    )


def _compute_features(
    bad_dict: bytes, good_dict: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    """Return per text: intercept, good-dictionary savings per 100 input and output bytes, and inverse length."""
    sizes = np.array([len(text) + _SHRINKAGE_BYTES for text in texts])
    bad_sizes = _compressed_sizes(bad_dict, texts)
    good_sizes = _compressed_sizes(good_dict, texts)
    saved = 100 * (bad_sizes - good_sizes)
    compressed = bad_sizes + good_sizes + _SHRINKAGE_BYTES
    return np.column_stack(
        [
            np.ones(len(texts)),
            saved / sizes,
            saved / compressed,
            4 * _SHRINKAGE_BYTES / sizes,
        ]
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        errors = sample_weights * (sigmoid(log_odds) - labels)
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds),
            errors @ features,
        )

    return minimize(loss, features.shape[1], ridge=0.1)


def _score(model: CompressionModel, texts: pa.Array) -> dict:
    features = _compute_features(
        model.bad, model.good, texts.cast(pa.large_binary()).to_pylist()
    )
    return {"score": sigmoid((features * model.weights).sum(axis=1))}
