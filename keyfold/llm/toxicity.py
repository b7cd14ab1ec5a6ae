"""Toxicity by two Kneser-Ney language models and a table of toxic expressions.

The models, one of toxic and one of ordinary documents, predict each character from the three
before it, so they also know insults by their stems and endings that stood in no labelled document.
What a model has seldom or never seen in its own class is smoothed with counts that both share:
after how many different characters a sequence occurs.  They know 32 character classes, so
their counts have 2^20 entries at most and go to every executor.

The table holds whole words, pairs of words, and sequences of characters beyond ASCII that
stand in toxic documents clearly more often than in ordinary ones.  It grows with the labelled
documents, and each document's expressions are joined to it.

All labelled documents are counted.  The score of a document weighs how likely each model
finds it, as the mean log-likelihood ratio of its characters, and the expressions in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyfold.llm.tables import bit_filter, passes, small_side, stored, text_key
from keyfold.llm.words import ALPHANUMERIC, Slice, find_words, mix, rolling, slices, span_hashes

#: Characters in a sequence, and bits for each.
ORDER, BITS = 4, 5
ENTRIES = 1 << ORDER * BITS
DISCOUNT = 0.75
#: Steps of the ratio and of the length's logarithm for which labelled documents are counted to calibrate the score.
STEP, LENGTH_STEP, EVIDENCE_STEP = 0.0005, 0.25, 0.5
#: Lengths of character sequences beyond ASCII: words in scripts without spaces, and stems in others.
CHARACTERS = (2, 4)
#: Bytes whose sequences are counted at once, as each count walks through all entries.
COUNTED_BYTES = 1 << 20
#: Size of the filters that drop expressions which no table holds.
FILTER_BITS = 26


@dataclass
class ToxicityModel:
    """The log-likelihood ratio of each sequence's last character, that of each toxic expression, and how they become a chance."""

    ratios: np.ndarray
    expressions: DataFrame
    weights: np.ndarray
    base: float = 0.5


def fit_toxicity(docs: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Count the characters of labelled documents and calibrate the score.

    ``docs`` has text and the label, 1 for toxic and 0 for ordinary; rows without a
    label or text are passed over.  A tenth of the documents, chosen by a hash of the text,
    is not counted but used to turn the likelihood ratio into a chance.
    """
    known = docs.where(F.col(label).isin(0, 1) & F.col("text").isNotNull()).select("text", F.col(label).cast("int").alias("label"))
    part = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(10))
    found = known.where(part > 0).mapInArrow(_count, "entry int, label int, n long").groupBy("entry", "label").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, ENTRIES))
    counts[found["label"].to_numpy(), found["entry"].to_numpy()] = found["n"].to_numpy()
    shared = _shared(counts.sum(axis=0) > 0)
    ratios = np.log(_likelihood(counts[1], shared) / _likelihood(counts[0], shared)).astype(np.float32)

    expressions = _toxic_expressions(known.where(part > 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratio, length = _mean_ratios(ratios, batch.column("text"))
            evidence = batch.column("__evidence").to_numpy()
            steps = [np.round(ratio / STEP), np.round(np.log(np.maximum(length, 1)) / LENGTH_STEP), np.round(evidence / EVIDENCE_STEP)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(x.astype(np.int32)) for x in steps)], ["label", "ratio", "length", "evidence"])

    checked = _with_evidence(known.where(part == 0), expressions).mapInArrow(measure, "label int, ratio int, length int, evidence int")
    seen = checked.groupBy("label", "ratio", "length", "evidence").agg(F.count("*").alias("n")).toPandas().astype(float)
    signs = _signs(seen["ratio"].to_numpy() * STEP, seen["length"].to_numpy() * LENGTH_STEP, seen["evidence"].to_numpy() * EVIDENCE_STEP)
    weights, base = _calibrate(signs, seen["label"].to_numpy(), seen["n"].to_numpy())
    return ToxicityModel(ratios, expressions, weights, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's doc_id, text_key and score, the estimated chance that it is toxic.

    A null or empty text, or one without letters and digits, gets the share of toxic documents among the labelled ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.ratios, model.weights, model.base))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = _chances(*shared.value, batch.column("text"), batch.column("__evidence"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(chance)], ["doc_id", "text_key", "score"])

    texts = _with_evidence(docs.select("doc_id", text_key().alias("text_key"), "text"), model.expressions)
    return texts.mapInArrow(score, "doc_id long, text_key long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with the columns of ``docs``; documents without letters and digits stay."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ratios, model.weights, model.base))
    text, columns = docs.columns.index("text"), docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            characters = _mean_ratios(shared.value[0], batch.column(text))[1]
            chance = _chances(*shared.value, batch.column(text), batch.column("__evidence"))
            yield batch.select(columns).filter(pa.array((chance < threshold) | (characters == 0)))

    return _with_evidence(docs, model.expressions).mapInArrow(keep, docs.schema)


def _toxic_expressions(known: DataFrame) -> DataFrame:
    """Expressions and the logarithm of how many times more often toxic documents hold them, if that is no chance."""
    known = known.select("label", F.lower("text").alias("text"))
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}

    def count(label: int, among: np.ndarray | None = None) -> DataFrame:
        found = known.where(F.col("label") == label).select(F.lit(0).cast("long").alias("key"), "text")
        return found.mapInArrow(_expressions(among), "key long, expression long").groupBy("expression").agg(F.count("*").alias(f"n{label}"))

    toxic = stored(count(1).where("n1 > 1"))
    both = toxic.join(count(0, bit_filter(toxic, "expression", FILTER_BITS)), "expression", "left")
    n1, n0 = F.col("n1") + 0.5, F.coalesce("n0", F.lit(0)) + 0.5
    ratio = F.log(n1 / (sizes.get(1, 0) + 1)) - F.log(n0 / (sizes.get(0, 0) + 1))
    return stored(both.select("expression", ratio.alias("ratio"), F.sqrt(1 / n1 + 1 / n0).alias("error")).where("ratio > 2 * error").drop("error"))


def _with_evidence(docs: DataFrame, expressions: DataFrame) -> DataFrame:
    """The documents with a column __evidence: the sum of the ratios of all toxic expressions in them."""
    row = F.struct(text_key().alias("text"), F.monotonically_increasing_id().alias("row"))
    texts = docs.select(row.alias("key"), F.lower("text").alias("text"))
    found = texts.mapInArrow(_expressions(bit_filter(expressions, "expression", FILTER_BITS)), "key struct<text: long, row: long>, expression long")
    # Summed where the document is read, so one row for each is shuffled; equal texts have equal sums.
    own = found.join(small_side(expressions), "expression").groupBy("key").agg(F.sum("ratio").alias("sum"))
    evidence = own.groupBy(F.col("key.text").alias("__key")).agg(F.max("sum").alias("__sum"))
    joined = docs.join(small_side(stored(evidence)), text_key() == F.col("__key"), "left")
    return joined.select(*(docs[c] for c in docs.columns), F.coalesce("__sum", F.lit(0.0)).alias("__evidence"))


def _expressions(among: np.ndarray | None):
    """Each document's distinct words, pairs of words and character sequences beyond ASCII, as hashes; only those that pass the filter, if there is one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words = find_words(part, ALPHANUMERIC)
                pairs = np.flatnonzero(words.doc[1:] == words.doc[:-1])
                hashes, docs = [words.hashes, rolling(words.hashes, 2)[pairs]], [words.doc, words.doc[pairs]]
                start = np.flatnonzero((part.data & 0xC0) != 0x80)
                border = np.append(start, len(part.data))
                own = np.searchsorted(part.bounds, start, "right") - 1
                beyond = np.concatenate([[0], np.cumsum(part.data[start] >= 0x80)])
                for n in CHARACTERS:
                    at = np.arange(max(0, len(start) - n + 1))
                    at = at[(beyond[at + n] > beyond[at]) & (own[at] == own[at + n - 1])]
                    hashes.append(mix(span_hashes(part.data, border[at], border[at + n]) + np.uint64(n)))
                    docs.append(own[at])
                value, doc = np.concatenate(hashes), np.concatenate(docs)
                if among is not None:
                    keep = passes(among, value)
                    value, doc = value[keep], doc[keep]
                once = np.unique(mix(value + mix(doc.astype(np.uint64))), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(part.first + doc[once])), pa.array(value[once].view(np.int64))], ["key", "expression"]
                )

    return find


def _byte_classes() -> np.ndarray:
    """0 for white space and signs, one class for each letter in either case, one for digits, four for parts of other characters."""
    table = np.zeros(256, np.uint32)
    for k in range(26):
        table[ord("A") + k] = table[ord("a") + k] = k + 1
    table[ord("0") : ord("9") + 1] = 27
    table[0xC0:] = 28
    table[0x80:0xC0] = 29 + np.arange(0x40) % 3
    return table


def _sequences(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER characters at every letter or digit and just after each word, as numbers, and their documents."""
    own = _byte_classes()[part.data]
    doc = np.repeat(np.arange(len(part)), np.diff(part.bounds))
    entry = own.copy()
    for k in range(1, ORDER):
        entry[k:] |= np.where(doc[k:] == doc[:-k], own[:-k], 0).astype(np.uint32) << np.uint32(BITS * k)
    kept = own > 0
    kept[1:] |= (own[:-1] > 0) & (doc[1:] == doc[:-1])
    return entry[kept], doc[kept]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column("label").to_numpy()
        counts = np.zeros((2, ENTRIES), np.int64)
        for part in slices(batch.column("text"), COUNTED_BYTES):
            entry, doc = _sequences(part)
            toxic = label[part.first + doc] == 1
            counts[0] += np.bincount(entry[~toxic], minlength=ENTRIES)
            counts[1] += np.bincount(entry[toxic], minlength=ENTRIES)
        own, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(entry, pa.int32()), pa.array(own, pa.int32()), pa.array(counts[own, entry])], ["entry", "label", "n"])


def _shared(seen: np.ndarray) -> np.ndarray:
    """The chance of each last character after one character less, by the number of different characters before."""
    before = seen.reshape(1 << BITS, -1).sum(axis=0).reshape(-1, 1 << BITS)
    total = before.sum(axis=1, keepdims=True)
    kinds = (before > 0).sum(axis=1, keepdims=True)
    chance = (np.maximum(before - DISCOUNT, 0) + DISCOUNT * kinds / (1 << BITS)) / np.maximum(total, 1)
    return np.where(total > 0, chance, 1 / (1 << BITS)).ravel()


def _likelihood(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The chance of each last character in one class; what the discount frees is spread as in ``shared``."""
    own = counts.reshape(-1, 1 << BITS)
    total = own.sum(axis=1, keepdims=True)
    freed = np.where(total > 0, DISCOUNT * (own > 0).sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
    backoff = np.tile(shared, 1 << BITS).reshape(own.shape)
    return (np.maximum(own - DISCOUNT, 0) / np.maximum(total, 1) + freed * backoff).ravel()


def _mean_ratios(ratios: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The mean log-likelihood ratio of each text, and the number of characters it is the mean of."""
    ratio, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for part in slices(texts):
        entry, doc = _sequences(part)
        own = slice(part.first, part.first + len(part))
        count[own] = np.bincount(doc, minlength=len(part))
        ratio[own] = np.bincount(doc, weights=ratios[entry], minlength=len(part))
    return ratio / np.maximum(count, 1), count


def _signs(ratio: np.ndarray, length: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """What the chance depends on: the mean ratio says the more, the longer the text is."""
    return np.stack([ratio, ratio * length, length, evidence, np.ones(len(ratio))])


def _chances(ratios: np.ndarray, weights: np.ndarray, base: float, texts: pa.Array, evidence: pa.Array) -> np.ndarray:
    ratio, count = _mean_ratios(ratios, texts)
    logit = weights @ _signs(ratio, np.log(np.maximum(count, 1)), evidence.to_numpy())
    return np.where(count > 0, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), base)


def _calibrate(signs: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights that turn the signs into the chance of a toxic label, and that label's share (logistic regression by Newton steps)."""
    base = float((n @ label + 0.5) / (n.sum() + 1))
    if not len(label):
        return np.zeros(len(signs)), base
    center = np.average(signs, axis=1, weights=n)
    scale = np.maximum(np.sqrt(np.average((signs - center[:, None]) ** 2, axis=1, weights=n)), 1e-6)
    center[-1], scale[-1] = 0, 1
    x = (signs - center[:, None]) / scale[:, None]
    weights = np.zeros(len(signs))
    weights[-1] = np.log(base / (1 - base))
    ridge = np.array([0.1] * (len(signs) - 1) + [1e-6])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        slope = x @ (n * (label - chance)) - ridge * weights
        step = np.linalg.solve((x * (n * chance * (1 - chance))) @ x.T + np.diag(ridge), slope)
        weights = weights + step / max(1.0, float(np.abs(step).max()))
    weights = weights / scale
    weights[-1] -= weights[:-1] @ center[:-1]
    return weights, base
