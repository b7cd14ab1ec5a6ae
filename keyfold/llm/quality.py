"""Document quality from learned vectors of words and character n-grams.

Every word, pair of words and character n-gram of a document is hashed to a vector.
The mean of the vectors goes through a softmax layer.  Vectors and layer
are trained together by stochastic gradient descent on a bounded sample of
labelled documents, document by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyfold.llm.words import NOT_SPACE, Slice, find_words, slices

BITS = 17
DIMENSIONS = 12
_SEED = 11


def fit_quality(docs: DataFrame, label: str = "quality", sample: int = 4_000, epochs: int = 5, rate: float = 40.0) -> np.ndarray:
    """Train on at most ``sample`` different labelled texts, those with the smallest hashes.

    ``docs`` has text and the label, 1 for good and 0 for bad; rows without label or
    text are passed over.  Returns for each feature how far it moves the score: the
    trained network is linear in the features, so scoring needs no more than that.  The last
    entry is the score of a document without features.
    """
    known = docs.where(F.col(label).isin(0, 1) & F.col("text").isNotNull())
    known = known.select(F.xxhash64("text").alias("order"), F.col(label).cast("int").alias("label"), "text")
    last = known.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    chosen = known.where(F.col("order") <= F.lit(last)).dropDuplicates(["order"]).orderBy("order")
    found = chosen.mapInArrow(_bags, "label int, feature array<int>, weight array<float>").toArrow()
    bags = [
        (int(y), f.values.to_numpy(), w.values.to_numpy())
        for y, f, w in zip(found["label"].to_numpy(), found["feature"], found["weight"], strict=True)
        if len(f.values)
    ]
    draw = np.random.default_rng(_SEED)
    vectors = draw.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    share = float(np.mean([y for y, _, _ in bags])) if bags else 0.5
    bias = np.log(np.clip([1 - share, share], 0.01, 0.99)).astype(np.float32)
    steps = 0
    for _ in range(epochs):
        for k in draw.permutation(len(bags)):
            y, feature, weight = bags[k]
            pace = rate * (1 - steps / (epochs * len(bags)))
            steps += 1
            own = vectors[feature]
            hidden = weight @ own
            logits = hidden @ layer + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[y] -= 1
            back = layer @ error
            layer -= pace / 100 * np.outer(hidden, error)
            bias -= pace / 1000 * error
            vectors[feature] = own - pace * weight[:, None] * back
    moves = vectors @ (layer[:, 1] - layer[:, 0])
    return np.append(moves, bias[1] - bias[0]).astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Each document's doc_id and score, the estimated chance that it is good; null and empty texts get that of an empty document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2^17 numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            total, count = np.zeros(len(batch)), np.zeros(len(batch))
            for part in slices(batch.column("text")):
                for feature, doc in _features(part):
                    own = slice(part.first, part.first + len(part))
                    total[own] += np.bincount(doc, weights=model[feature], minlength=len(part))
                    count[own] += np.bincount(doc, minlength=len(part))
            logit = total / np.maximum(count, 1) + model[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))).astype(np.float64))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def _features(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers with their document: words, pairs of words (a repeated word is one and the same pair) and 4 bytes in a row."""
    words = find_words(part, NOT_SPACE, lower=False)
    top = np.uint64(64 - BITS)
    yield (words.hashes >> top).astype(np.int64), words.doc
    if len(words.hashes) > 1:
        same = words.doc[1:] == words.doc[:-1]
        pair = np.where(words.hashes[1:] == words.hashes[:-1], np.uint64(1), words.hashes[1:] * np.uint64(3) + words.hashes[:-1])
        yield ((pair * np.uint64(0x9E3779B97F4A7C15)) >> top).astype(np.int64)[same], words.doc[1:][same]
    if len(part.data) > 3:
        data = part.data.astype(np.uint32)
        four = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
        doc = np.repeat(np.arange(len(part)), np.diff(part.bounds))
        same = doc[3:] == doc[:-3]
        yield ((four * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)[same], doc[3:][same]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's different features and their share."""
    for batch in batches:
        features, weights = [], []
        for row in range(len(batch)):
            found = [feature for feature, _ in _features(next(slices(batch.column("text").slice(row, 1))))]
            feature, n = np.unique(np.concatenate(found), return_counts=True)
            features.append(feature.astype(np.int32))
            weights.append((n / max(n.sum(), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(features, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))], ["label", "feature", "weight"]
        )
