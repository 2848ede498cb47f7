"""Text quality scores from hashed word n-grams.

A logistic regression over hashed word n-grams is trained with
follow-the-regularised-leader updates, one document at a time, and scores a
text as a sparse dot product.  Besides the words themselves, n-grams of
word shapes (capitals, marks, repeated words) let the model judge texts
whose words it has never seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.llm.sampling import sample_by_label, unit_hash
from webstrata.llm.text_arrays import MARK, blocks, mix, sums_per_text, words

SLOT_BITS = 18


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def feature_slots(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the n-grams of a block and the text each belongs to, in text order.

    For every word there are four: the word, the word pair, and the two and
    four latest shapes.  A shape tells capitals, runs of marks by
    their characters, and whether the word repeats one of the two before it.
    """
    found = words(raw, offsets)
    n = len(found.code)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    capitals = np.concatenate(([0], np.cumsum((raw >= 65) & (raw <= 90))))
    upper = capitals[found.start + found.length] - capitals[found.start]
    shape = (1 + np.minimum(upper, 2) + (upper == found.length) * 4).astype(np.uint64)
    shape = np.where(found.kind == MARK, found.code, shape)

    def before(values: np.ndarray, k: int) -> np.ndarray:
        """The value k words earlier in the same text, else 0."""
        out = np.zeros_like(values)
        same = found.text[k:] == found.text[:-k]
        out[k:][same] = values[:-k][same]
        return out

    repeats = (found.kind != MARK) & ((found.code == before(found.code, 1)) | (found.code == before(found.code, 2)))
    shape = np.where(repeats, np.uint64(99), shape)
    pair = mix(before(shape, 1) + np.uint64(3)) + shape
    grams = np.stack([found.code,
                      mix(before(found.code, 1)) + found.code,
                      pair,
                      mix(mix(before(pair, 2)) + pair) + np.uint64(7)], 1)
    return (mix(grams.ravel()) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.repeat(found.text, 4)


def _train(l1: float, l2: float, rate: float):
    """FTRL-proximal over the documents of one task, in their order."""
    def run(batches):
        z, squares = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)
        seen = 0
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first, raw, offsets in blocks(batch.column("text")):
                slots, text = feature_slots(raw, offsets)
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    own, counts = np.unique(slots[bounds[i]:bounds[i + 1]], return_counts=True)
                    own = np.append(own, 1 << SLOT_BITS)
                    x = np.append(counts / max(1, np.sqrt(counts.sum())), 1.0)
                    w = _weights(z[own], squares[own], l1, l2, rate)
                    slope = (_sigmoid(w @ x) - labels[first + i]) * x
                    z[own] += slope - (np.sqrt(squares[own] + slope ** 2) - np.sqrt(squares[own])) / rate * w
                    squares[own] += slope ** 2
                    seen += 1
        if seen:
            yield pa.RecordBatch.from_pydict({"weights": [_weights(z, squares, l1, l2, rate).tobytes()]})
    return run


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _weights(z, squares, l1, l2, rate):
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(squares)) / rate + l2))


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality",
                      key: str = "doc_id", docs_per_label: int = 8000, l1: float = 0.05, l2: float = 0.1,
                      rate: float = 0.1) -> QualityModel:
    """Learn from texts and their labels (1 good, 0 bad), matched by ``key``.

    At most about ``docs_per_label`` rows of each label take part, drawn and
    ordered by the hash of ``key``, in one task and one pass.  The draw comes
    before the join, so what is broadcast has that bound and no text is
    shuffled but those drawn.  Rows without a label are left out, null texts
    are empty ones.  No rows give a model that scores every text 0.5.
    """
    drawn = sample_by_label(labels.where(F.col(label).isin(0, 1)), label, key, docs_per_label)
    sample = (docs.select(key, F.col(text).alias("text"))
              .join(F.broadcast(drawn.select(key, F.col(label).cast("double").alias("label"))), key)
              .select("text", "label", unit_hash(key, seed=1).alias("turn")))
    trained = (sample.repartition(1).sortWithinPartitions("turn", "text", "label")
               .mapInArrow(_train(l1, l2, rate), "weights binary").collect())
    weights = np.frombuffer(trained[0]["weights"]) if trained else np.zeros((1 << SLOT_BITS) + 1)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the model's score for no words.  Columns of
    ``docs`` that have one of these names are replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, raw, offsets in blocks(texts):
            slots, of = feature_slots(raw, offsets)
            n = len(offsets) - 1
            size = np.bincount(of, minlength=n).clip(1)
            out[first:first + n] = sums_per_text(model.weights[slots].astype(float), of, n) / np.sqrt(size)
        return pa.array(_sigmoid(out + model.bias))

    scored = docs.select(*[c for c in docs.columns if c.lower() not in ("score", "predicted")],
                         score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
