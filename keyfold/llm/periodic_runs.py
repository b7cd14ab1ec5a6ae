"""Runs in which a document repeats the same words over and over.

Blocks of 8, 16, 32, ... words are searched for in the words that follow them: a block and a place
match where the squared differences of their word numbers add up to zero.  All places are
added up at once as a convolution, by a number theoretic transform, so sums are whole numbers
and never rounded.  The distance from a block to its match is a possible period, and the match
is extended to both sides as far as words that far apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run repeats its period so many times at least.  Blocks are as long as this number allows.
TIMES = 3
#: Words handled at once; longer documents are handled on their own.
SLICE_WORDS = 1 << 17

#: A prime with 2^27 dividing PRIME - 1, and a number whose powers are all its residues.
PRIME, ROOT = 2_013_265_921, 31
_BASES = (1_103_515_245, 69_069_069)


def find_periodic_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Every run of ``min_words`` words or more that repeats its period three times or more.

    Words are runs of characters other than ASCII white space, numbered from 0.  A run is a
    stretch of words with smallest period p that can't be longer without losing that
    period; it counts if it has max(min_words, 3 * p) words.  Runs may overlap.

    Returns a row for each row of ``docs``: doc_id, runs (start, length and period, by start, then
    period) and collapsed, the words joined by single spaces, without those that any run
    holds behind its first period.  A null, empty or blank text has no runs and an empty result.
    Each row is judged on its own, so repeated and null ids change nothing.  Further columns
    of ``docs`` are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for texts_words in _slices(batch.column("text")):
                found = _runs(texts_words, min_words)
                for words, own in zip(texts_words, found, strict=True):
                    runs.append([{"start": s, "length": e - s, "period": p} for s, e, p in own])
                    texts.append(b" ".join(_collapsed(words, own)).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def _slices(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, some texts at a time."""
    texts, size = [], 0
    for text in column:
        words = (text.as_py() or "").encode().split()
        if texts and size + len(words) > SLICE_WORDS:
            yield texts
            texts, size = [], 0
        texts.append(words)
        size += len(words)
    if texts:
        yield texts


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    stays = np.ones(len(words), bool)
    for start, end, period in runs:
        stays[start + period : end] = False
    return [words[k] for k in np.flatnonzero(stays)]


@dataclass
class _Text:
    """Texts one after the other: a number for each word, and where the text that holds it begins and ends."""

    words: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _runs(texts: list[list[bytes]], min_words: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, end, period)."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if sizes.max() < min_words:
        return out
    numbers = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text = _Text(numbers, np.repeat(ends - sizes, sizes), np.repeat(ends, sizes))
    back, extend = _returns(text), None
    found = np.zeros((0, 3), np.int64)
    # Wherever a long enough run lies, a whole block of this size and its repetition lie in it.
    block = 1 << (((2 * min_words // TIMES + 1) // 2).bit_length() - 1)
    low = 1
    while TIMES * low <= sizes.max():
        near = _matches(text, back, found, block, low, 2 * block)
        if len(near):
            extend = extend or _Extender(text)
            start, end = extend(near[:, 0], near[:, 1])
            long = end - start >= np.maximum(min_words, TIMES * near[:, 1])
            found = _smallest_periods(np.concatenate([found, np.stack([start, end, near[:, 1]], 1)[long]]))
        block, low = 2 * block, 2 * block
    for start, end, period in found[np.lexsort((found[:, 2], found[:, 0]))].tolist():
        first = int(text.begin[start])
        out[int(np.searchsorted(ends, start, "right"))].append((start - first, end - first, period))
    return out


def _returns(text: _Text) -> np.ndarray:
    """How far behind each word its text has the same word again."""
    order = np.argsort(text.words, kind="stable")
    again = (text.words[order[1:]] == text.words[order[:-1]]) & (text.begin[order[1:]] == text.begin[order[:-1]])
    out = np.full(len(order), len(order) + 1)
    out[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return out


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _matches(text: _Text, back: np.ndarray, known: np.ndarray, block: int, low: int, high: int) -> np.ndarray:
    """Blocks that stand again ``low`` to ``high`` - 1 words further on in their text, as (place, distance).

    A block with a word that doesn't return within reach has no match and is not transformed.
    Matches inside a known run are left out, as they only tell multiples of its period.
    """
    place = np.arange(0, len(text.words) - block - low + 1, block)
    place = place[text.end[place] >= place + block + low]
    far = np.concatenate([[0], np.cumsum(back >= high)])
    place = place[far[place + block] == far[place]]
    reach = np.zeros(len(text.words), np.int64)
    np.maximum.at(reach, known[:, 0], known[:, 1])
    reach = np.maximum.accumulate(reach)

    distances = np.arange(low, high)
    size = 1 << (len(distances) + block - 2).bit_length()
    padded = np.concatenate([text.words, np.zeros(high + block, np.int64)])
    out = [np.zeros((0, 2), np.int64)]
    step = max(1, (1 << 18) // size)
    for k in range(0, len(place), step):
        own = place[k : k + step]
        blocks = padded[own[:, None] + np.arange(block)]
        behind = padded[own[:, None] + np.arange(low, high + block - 1)]
        row, ahead = np.nonzero(_squared_differences(blocks, behind, size) == 0)
        start, distance = own[row], distances[ahead]
        last = start + distance + block
        keep = (last <= text.end[start]) & (last > reach[start])
        out.append(np.stack([start[keep], distance[keep]], 1))
    return np.concatenate(out)


def _squared_differences(blocks: np.ndarray, behind: np.ndarray, size: int) -> np.ndarray:
    """For each row, the squared differences between the block and every stretch of its length behind it, added up modulo PRIME."""
    width = blocks.shape[1]
    sums = np.zeros((len(behind), behind.shape[1] + 1), np.int64)
    np.cumsum(behind * behind % PRIME, axis=1, out=sums[:, 1:])
    squares = sums[:, width:] - sums[:, :-width] + (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    product = _transform(_padded(behind, size)) * _transform(_padded(blocks[:, ::-1], size)) % PRIME
    return (squares - 2 * _inverse(product)[:, width - 1 : behind.shape[1]]) % PRIME


def _padded(rows: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((len(rows), size), np.int64)
    out[:, : rows.shape[1]] = rows
    return out


@cache
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The powers of a root of unity of order 2 * half."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(half, np.int64)
    done = 1
    while done < half:
        out[done : 2 * done] = out[:done] * pow(root, done, PRIME) % PRIME
        done *= 2
    return out


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) * _powers(half, False) % PRIME], 2).reshape(len(rows), -1)
        half //= 2
    return rows


def _inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], 2).reshape(len(rows), -1)
        half *= 2
    return rows * pow(size, -1, PRIME) % PRIME


class _Extender:
    """Extends matches to both sides by comparing hashes of whole stretches, so a long run costs no more than a short one."""

    def __init__(self, text: _Text):
        self.text = text
        self.sums, self.powers = [], []
        for base in _BASES:
            powers = np.ones(len(text.words) + 1, np.int64)
            done = 1
            while done < len(powers):
                left = min(done, len(powers) - done)
                powers[done : done + left] = powers[:left] * pow(base, done, PRIME) % PRIME
                done *= 2
            sums = np.concatenate([[0], np.cumsum((text.words + 1) * powers[:-1] % PRIME)]) % PRIME
            self.sums.append(sums)
            self.powers.append(powers)

    def __call__(self, place: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and word after the last of the stretch around each place in which words ``distance`` apart are equal."""
        left = self._furthest(place, distance, place - self.text.begin[place], -1)
        right = self._furthest(place, distance, self.text.end[place] - place - distance, 1)
        return place - left, place + right + distance

    def _furthest(self, place: np.ndarray, distance: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        length = np.zeros(len(place), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            tried = length + (1 << bit)
            fits = np.flatnonzero(tried <= most)
            a, b = place[fits], place[fits] + way * tried[fits]
            same = self._same(np.minimum(a, b), np.maximum(a, b), distance[fits])
            length[fits[same]] = tried[fits[same]]
        return length

    def _same(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words from start to end are those ``distance`` further on."""
        out = np.ones(len(start), bool)
        for sums, powers in zip(self.sums, self.powers, strict=True):
            own = (sums[end] - sums[start]) % PRIME * powers[distance] % PRIME
            out &= own == (sums[end + distance] - sums[start + distance]) % PRIME
        return out
