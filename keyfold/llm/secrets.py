"""Secrets in text: fixed rules, and a small character network for what the rules miss.

The rules find assigned passwords and keys, cloud access keys and long hexadecimal
strings.  Their findings also label examples for a convolutional network over the
characters of a candidate and its surroundings.  Candidates are all strings that
could be a credential.  The network's threshold is set on examples it was not trained
on, so that it finds the wanted share of known secrets and as little else as possible.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings of credential characters; the network judges each of them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
#: Characters that the network reads at once, and those before and behind a candidate that it reads too.
WIDTH, AROUND = 48, 16
FILTERS, REACH = 24, 5
STEPS = WIDTH - REACH + 1
_CLASSES = 24
#: Candidates judged at once; their answers fit in a processor's cache.
JUDGED = 128
#: Tables that the examples are dealt to: one sets the threshold, the others train the network one after the other.
PARTS = 5
#: Examples that a task learns from at once.
CHUNK = 8192


@dataclass
class SecretModel:
    """A convolution over character classes, its largest answer for each filter, a logistic layer, and how its answer becomes a chance."""

    kernel: np.ndarray
    bias: np.ndarray
    layer: np.ndarray
    threshold: float
    scale: float = 1.0
    shift: float = 0.0


def rule_findings(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed rules find, by start and then by kind as in KINDS."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _overlaps(known: list[tuple[int, int, str]]):
    """Tells whether any of these findings, in order of their start, overlaps a span."""
    starts, ends = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    return overlaps


def labelled_candidates(docs: DataFrame) -> list[DataFrame]:
    """Examples for ``fit_secrets``: every candidate with its surroundings, and 1 if a fixed rule finds it, else 0.

    Equal texts count once.  The examples come in PARTS tables, dealt by the texts' hashes, so that equal
    texts never stand in two of them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views, secrets = [], []
            for text in map(_text, batch.column("text")):
                covered = _overlaps(rule_findings(text))
                for start, end, view in _candidates(text):
                    views.append(view)
                    secrets.append(int(covered(start, end)))
                    if len(views) == CHUNK:
                        yield _examples(views, secrets)
                        views, secrets = [], []
            yield _examples(views, secrets)

    order = F.xxhash64("text")
    texts = docs.select("text").where(F.col("text").isNotNull())
    parts = [texts.where(F.pmod(order, F.lit(PARTS)) == k).distinct().sortWithinPartitions(order, "text") for k in range(PARTS)]
    return [part.mapInArrow(find, "view string, secret int") for part in parts]


def fit_secrets(examples: list[DataFrame], recall: float = 0.95, rate: float = 0.5) -> SecretModel:
    """Train the network on all labelled examples (view, secret), calibrate it and set its threshold.

    The first table is kept out of training.  With each other one, all tasks go on from the same network, each with
    its own examples, and the mean of their networks is the next.  Then the network's answers to all examples of the
    first table are turned into the chance of a secret.  The threshold finds ``recall`` of the secrets
    among them, and lies halfway from there to the next example that is none.  Without examples of both labels nothing is ever found.
    """
    draw = np.random.default_rng(5)
    model = SecretModel(
        draw.normal(0, 0.3, (REACH, _CLASSES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), draw.normal(0, 0.3, FILTERS + 1).astype(np.float32), np.inf
    )
    checked, *parts = examples
    for part in parts:
        model = _trained(model, part, rate)
    answers = _answer_counts(model, checked)
    answer, secrets, others = (answers[c].to_numpy().astype(float) for c in ("answer", "secrets", "others"))
    if not secrets.any() or not others.any():
        return model
    model.scale, model.shift = _calibrate(answer, secrets, others)
    found = np.cumsum(secrets[::-1])[::-1]  # secrets with this answer or a higher one
    highest = answer[np.flatnonzero(found >= recall * found[0])[-1]]
    other = answer[(others > 0) & (answer < highest)].max(initial=highest - 20)
    model.threshold = float(_sigmoid(model.scale * (highest + other) / 2 + model.shift))
    return model


def _examples(views: list[str], secrets: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(views, pa.string()), pa.array(secrets, pa.int32())], ["view", "secret"])


def _trained(model: SecretModel, examples: DataFrame, rate: float) -> SecretModel:
    """The mean of the networks that the tasks make of this one, each by its examples."""
    sizes = np.cumsum([model.kernel.size, model.bias.size])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SecretModel(model.kernel.copy(), model.bias.copy(), model.layer.copy(), np.inf)
        draw, count, known, views, labels = np.random.default_rng(6), 0, [], [], []

        def step(times: int) -> None:
            # Secrets are rare: earlier ones come again beside the new examples.
            new = [view for view, secret in zip(views, labels, strict=True) if secret]
            known[:] = (known + new)[-CHUNK:]
            again = max(0, len(views) // 8 - len(new)) if known else 0
            chosen = [known[k] for k in draw.integers(0, len(known), again)] if again else []
            _descend(own, views + chosen, np.array(labels + [1] * again, np.float32), times, rate, draw)
            views.clear()
            labels.clear()

        for batch in batches:
            views += batch.column("view").to_pylist()
            labels += batch.column("secret").to_pylist()
            if len(views) >= CHUNK:
                count += len(views)
                step(1)
        if views:
            times = 1 if count else -(-CHUNK // len(views))  # few examples are read several times
            count += len(views)
            step(times)
        if count:
            numbers = np.concatenate([own.kernel.ravel(), own.bias, own.layer]).astype(float)
            # Whole numbers have the same sum in any order of the tasks.
            sums = [np.arange(len(numbers)), np.rint(numbers * (1 << 20)).astype(np.int64) * count, np.full(len(numbers), count)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in sums], ["place", "total", "count"])

    found = examples.mapInArrow(learn, "place long, total long, count long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    table = found.orderBy("place").toArrow()
    if not table.num_rows:
        return model
    mean = (table["total"].to_numpy() / table["count"].to_numpy() / (1 << 20)).astype(np.float32)
    kernel, bias, layer = np.split(mean, sizes)
    return SecretModel(kernel.reshape(model.kernel.shape), bias, layer, np.inf)


def _descend(model: SecretModel, views: list[str], labels: np.ndarray, times: int, rate: float, draw: np.random.Generator) -> None:
    """Change the network by gradient steps over these examples; both labels weigh the same."""
    secrets = min(max(float(labels.mean()), 0.01), 0.99)
    weight = np.where(labels > 0, 0.5 / secrets, 0.5 / (1 - secrets)).astype(np.float32)
    kernel = model.kernel.reshape(-1)
    for _ in range(times):
        for rows in np.array_split(draw.permutation(len(views)), -(-len(views) // 64)):
            pooled, seen = _answers(model, [views[row] for row in rows])
            error = (weight[rows] * (_chance(model, pooled) - labels[rows]) / len(rows)).astype(np.float32)
            back = error[:, None] * model.layer[:-1] * (pooled > 0)
            model.layer[:-1] -= rate * error @ pooled
            model.layer[-1] -= rate * error.sum()
            model.bias -= rate * back.sum(axis=0)
            back = (rate * back).ravel()
            for k in range(REACH):  # only the character groups that gave the largest answers learn
                np.subtract.at(kernel, ((k * _CLASSES + seen[k]) * FILTERS + np.arange(FILTERS)).ravel(), back)


def _answer_counts(model: SecretModel, examples: DataFrame) -> pa.Table:
    """How many secrets and other examples get each answer of the network, to 1/256, in ascending order."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _group_answers(model)
        for batch in batches:
            views = batch.column("view").to_pylist()
            logits = [_logit(model, _largest(tables, views[k : k + JUDGED])) for k in range(0, len(views), JUDGED)]
            places = np.rint(np.concatenate([np.zeros(0), *logits]) * 256).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places), batch.column("secret")], ["place", "secret"])

    counts = examples.mapInArrow(answer, "place long, secret int").groupBy("place").agg(F.sum("secret").alias("secrets"), F.sum(1 - F.col("secret")).alias("others"))
    return counts.orderBy("place").select((F.col("place") / 256).alias("answer"), "secrets", "others").toArrow()


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Every secret of each document, in whole texts.

    Returns one row for each row of ``docs``: doc_id and findings, an array of start, end
    (code points, end exclusive) and kind, ordered by start, then kind: assign, access and
    hex by the fixed rules, learned for candidates that only the network finds.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        answers = _group_answers(model)

        def judge(views: list[str], places: list[tuple[int, int, int]], found: list[list]) -> None:
            chance = _chance(model, _largest(answers, views)) if views else np.zeros(0)
            for k in np.flatnonzero(chance >= model.threshold).tolist():
                row, start, end = places[k]
                found[row].append((start, end, "learned"))
            views.clear()
            places.clear()

        for batch in batches:
            found, views, places = [], [], []
            for row, text in enumerate(map(_text, batch.column("text"))):
                known = rule_findings(text)
                found.append(known)
                covered = _overlaps(known)
                for start, end, view in _candidates(text):
                    if not covered(start, end):
                        views.append(view)
                        places.append((row, start, end))
                        if len(views) == JUDGED:
                            judge(views, places, found)
            judge(views, places, found)
            order = (*KINDS, "learned")
            rows = [[dict(zip(("start", "end", "kind"), x, strict=True)) for x in sorted(own, key=lambda x: (x[0], order.index(x[2])))] for own in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "findings"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, findings array<struct<start: long, end: long, kind: string>>")


def _text(cell: pa.Scalar) -> str:
    return cell.as_py() or ""


def _candidates(text: str) -> Iterator[tuple[int, int, str]]:
    """Start and end of each candidate, and its view: the candidate with the characters around it, at least WIDTH of them."""
    wider = " " * AROUND + text
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        yield start, end, wider[start : end + 2 * AROUND].ljust(WIDTH)


@cache
def _room() -> np.ndarray:
    """Memory for two tables of answers that every step uses again: fresh memory costs more time than the answers."""
    return np.empty((2, JUDGED * STEPS * FILTERS), np.float32)


def _taken(table: np.ndarray, rows: np.ndarray, part: int) -> np.ndarray:
    """These rows of a table; they last until the next call with this part of the room."""
    size = rows.size * FILTERS
    room = _room()[part, :size].reshape(*rows.shape, FILTERS) if size <= _room().shape[1] else None
    return np.take(table, rows, axis=0, out=room, mode="clip")


@cache
def _classes() -> np.ndarray:
    """Character classes: white space, digits, letters in groups, each usual sign on its own, everything else."""
    table = np.full(128, 1, np.int64)
    table[[9, 10, 13, 32]] = 0
    table[48:58] = 2
    for k, letters in enumerate(("abcdef", "ghijkl", "mnopq", "rstuvwxyz")):
        table[[ord(c) for c in letters]] = 3 + k
        table[[ord(c) for c in letters.upper()]] = 7 + k
    for k, sign in enumerate("=:\"'+/_.-@(),"):
        table[ord(sign)] = 11 + k
    return table


def _windows(views: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of windows that together show the network all of each view, and each view's first window."""
    sizes = np.array([len(view) for view in views])
    counts = -(-(sizes - REACH + 1) // STEPS)
    first = np.cumsum(counts) - counts
    own = np.repeat(np.arange(len(views)), counts)
    place = np.minimum((np.arange(len(own)) - first[own]) * STEPS, sizes[own] - WIDTH) + (np.cumsum(sizes) - sizes)[own]
    points = np.frombuffer("".join(views).encode("utf-32-le"), np.uint32)
    return _classes()[np.minimum(points, 127)][place[:, None] + np.arange(WIDTH)], first


def _answers(model: SecretModel, views: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's largest answer over all of each view, and the character classes that gave it."""
    codes, first = _windows(views)
    steps = np.ascontiguousarray(codes.T)  # the same step of all windows lies together
    answers = _taken(model.kernel[0], steps[:STEPS], 0)
    for k in range(1, REACH):
        answers += _taken(model.kernel[k], steps[k : k + STEPS], 1)
    answers += model.bias
    largest = answers.max(axis=0)
    left = np.arange(STEPS, 0, -1, dtype=np.uint8)[:, None, None]
    at = STEPS - ((answers == largest) * left).max(axis=0).astype(np.int64)  # the first step with this answer
    best = np.maximum.reduceat(largest, first, axis=0)
    counts = np.diff(np.append(first, len(codes)))
    order = np.arange(len(codes))[:, None]
    window = np.minimum.reduceat(np.where(largest == np.repeat(best, counts, axis=0), order, len(codes)), first, axis=0)
    at = np.take_along_axis(at, window, axis=0)
    return np.maximum(best, 0), [codes[window, at + k] for k in range(REACH)]


def _group_answers(model: SecretModel) -> tuple[np.ndarray, np.ndarray]:
    """What the filters answer to every three character classes in a row and to every two behind them: both add up to the convolution."""
    first, second, third, fourth, fifth = model.kernel
    three = first[:, None, None] + second[:, None] + third + model.bias
    return three.reshape(-1, FILTERS), (fourth[:, None] + fifth).reshape(-1, FILTERS)


def _largest(answers: tuple[np.ndarray, np.ndarray], views: list[str]) -> np.ndarray:
    """Each filter's largest answer over all of each view, as ``_answers`` gives it, from the tables of ``_group_answers``."""
    codes, first = _windows(views)
    steps = np.ascontiguousarray(codes.T)
    two = steps[:-1] * _CLASSES + steps[1:]
    three = two[:-1] * _CLASSES + steps[2:]
    found = _taken(answers[0], three[:STEPS], 0)
    found += _taken(answers[1], two[3:], 1)
    return np.maximum(np.maximum.reduceat(found.max(axis=0), first, axis=0), 0)


def _logit(model: SecretModel, pooled: np.ndarray) -> np.ndarray:
    return pooled @ model.layer[:-1] + model.layer[-1]


def _chance(model: SecretModel, pooled: np.ndarray) -> np.ndarray:
    return _sigmoid(model.scale * _logit(model, pooled).astype(float) + model.shift)


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrate(answer: np.ndarray, secrets: np.ndarray, others: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn answers into the chance of a secret (logistic regression by Newton steps over counted answers)."""
    x, weights = np.stack([answer, np.ones(len(answer))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = _sigmoid(weights @ x)
        slope = x @ (secrets - (secrets + others) * chance) - 0.01 * (weights - [1, 0])
        step = np.linalg.solve((x * ((secrets + others) * chance * (1 - chance))) @ x.T + 0.01 * np.eye(2), slope)
        weights = weights + step / max(1.0, float(np.abs(step).max()))
    return float(max(weights[0], 1e-3)), float(weights[1])
