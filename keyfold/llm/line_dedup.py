"""Removal of passages that other documents already hold, found by content-defined chunks of lines.

A line ends where a sentence does or, if none ends for some words, after the word with the smallest
hash among them, so lines don't depend on where a text is wrapped.  Rolling hashes over the hashes
of consecutive lines choose where chunks begin.  All of these choices look at nearby words only: a
passage is cut into the same chunks wherever it stands, whatever precedes it.

Chunks that occur again are compared byte by byte.  From them, matches are extended word by word
to where the texts differ: ``min_words`` consecutive words are a window, every window has a chunk
inside, and a passage is a run of windows that all occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from keyfold.llm.tables import bit_filter, passes, stored
from keyfold.llm.words import NOT_SPACE, Slice, Words, find_words, mix, rolling, run_hashes, slices, word_bytes

#: Lines under a rolling hash, and neighbouring rolling hashes of which the smallest begins a chunk.
GROUP, NEAR = 2, 2
#: A window has so many times the words of the longest line, or more; then a whole chunk lies in it.
LINES_IN_WINDOW = 2 * NEAR + GROUP
#: Bits of the filter for each repeated chunk, and the most bits that it may have (32 MB).
BITS_PER_CHUNK, MOST_BITS = 16, 28
#: A passage inside a single line has so many words at least.
LONG_LINE = 50

_SENTENCE_END = word_bytes((0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
_NO_ID = 1 << 62


def remove_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """The documents, each repeated passage left only in the document with the smallest id that holds it.

    A passage has ``min_words`` words at least if a line or a sentence ends in it, and LONG_LINE
    words otherwise.  Words are what stands between white space, compared with case and signs.
    Of each passage, those words go that a document with a smaller doc_id holds, or the same
    document further up.  Documents without an id come after all others, in the order of a hash of
    their texts; rows that share an id, or have none and the same text, all keep the passage.

    Columns are those of ``docs``; n_chars, if there, is counted anew for changed texts.  A
    document that had words and is left without any goes; null, empty and blank texts stay
    as they are.  ``min_words`` is at least LINES_IN_WINDOW.
    """
    if min_words < LINES_IN_WINDOW:
        raise ValueError(f"min_words must be at least {LINES_IN_WINDOW}, not {min_words}")
    own = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(_NO_ID))
    texts = docs.select(own.alias("holder"), "text")
    chunks = texts.select("text").mapInArrow(_chunks(min_words), "chunk long, words binary").groupBy("chunk", "words").count()
    chunks = stored(chunks.where("count > 1").select("chunk"))
    again = bit_filter(chunks, "chunk", min(MOST_BITS, max(16, ceil(log2(1 + BITS_PER_CHUNK * chunks.count())))))

    # The chunk's lower half tells windows apart whose hashes are equal by chance.
    windows = texts.mapInArrow(_windows(min_words, again), "hash long, chunk int, holder long")
    first = windows.groupBy("hash", "chunk").agg(F.min("holder").alias("__holder"))
    held = first.groupBy("__holder").agg(F.collect_list("hash").alias("__held"))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", __changed boolean"
    cut = docs.join(held, own == F.col("__holder"), "left").drop("__holder").mapInArrow(_cut(min_words, again), schema)
    if "n_chars" in docs.columns:
        count = F.when(F.col("__changed"), F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


@dataclass
class Chunks:
    """Chunks of a slice in order: hash, first word and word after the last.

    ``next`` is the word at which a chunk after them would begin.  ``inside[i]`` is the first chunk
    that every copy of the window beginning at word i has inside.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    next: int
    inside: np.ndarray


def _smallest(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that hold the smallest of some n consecutive hashes, the last of equal ones, and which of them it is for each n hashes.

    Only the upper halves of the hashes count; the place takes the lower half.
    """
    if len(values) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    least = (values & ~low) | (low - np.arange(len(values), dtype=np.uint64))
    for k in range(1, n):
        least[: len(values) - k] = np.minimum(least[: len(values) - k], least[1 : len(values) - k + 1])
    place = (low - (least[: len(values) - n + 1] & low)).astype(np.int64)
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    return place[new], np.cumsum(new) - 1


def _find_chunks(part: Slice, words: Words, n: int) -> Chunks:
    """The chunks of all lines; those that reach into the next document occur in no window."""
    weight = np.where(_SENTENCE_END[part.data[words.end - 1]], np.uint64(0), words.hashes)
    last, line = _smallest(weight, n // LINES_IN_WINDOW)
    lines = run_hashes(words.hashes, last[:-1] + 1, last[1:] + 1)
    border, chunk = _smallest(rolling(lines, GROUP), NEAR)
    # A chunk reaches to the end of the lines that begin the next one, so it has several.
    begin, end = border[:-1], border[1:] + GROUP
    windows = max(0, len(words.hashes) - n + 1)
    return Chunks(run_hashes(lines, begin, end), last[begin] + 1, last[end] + 1, last[border[-1]] + 1, chunk[line[:windows]])


def _read(batch: pa.RecordBatch, n: int) -> Iterator[tuple[Slice, Words, Chunks]]:
    for part in slices(batch.column("text")):
        words = find_words(part, NOT_SPACE, lower=False)
        if len(words.hashes) >= n:
            yield part, words, _find_chunks(part, words, n)


def _chunks(n: int):
    """Each chunk with its own words, up to where the next one begins; a space follows each word, so white space makes no difference."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, chunks in _read(batch, n):
                if not len(chunks.start):
                    continue
                places = np.concatenate([[0], np.cumsum(words.end - words.start + 1)])
                text = np.full(places[-1], 0x20, np.uint8)
                inside = np.ones(len(text), bool)
                inside[places[1:] - 1] = False
                text[inside] = part.data[NOT_SPACE[part.data]]
                # Chunks follow each other without a gap.
                bounds = places[np.append(chunks.start, chunks.next)].astype(np.int32)
                own = pa.Array.from_buffers(pa.binary(), len(chunks.start), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
                found = pa.RecordBatch.from_arrays([pa.array(chunks.hashes.view(np.int64)), own], ["chunk", "words"])
                yield found.filter(pa.array(words.doc[chunks.start] == words.doc[chunks.end - 1]))

    return find


def _repeatable(words: Words, chunks: Chunks, n: int, again: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows inside one document whose chunk passes the filter: first word, hash and chunk."""
    own = words.doc[: len(chunks.inside)] == words.doc[n - 1 :]
    at = np.flatnonzero(own & passes(again, chunks.hashes)[chunks.inside])
    return at, run_hashes(words.hashes, at, at + n), chunks.hashes[chunks.inside[at]]


def _windows(n: int, again: np.ndarray):
    """The windows that can occur again, with the documents that hold them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, chunks in _read(batch, n):
                at, hashes, chunk = _repeatable(words, chunks, n, again)
                holder = batch.column("holder").take(pa.array(part.first + words.doc[at]))
                check = chunk.astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(check), holder], ["hash", "chunk", "holder"])

    return find


def _first_here(doc: np.ndarray, hashes: np.ndarray, held: pa.ListArray) -> np.ndarray:
    """Which windows stand for the first time in a document that holds them; ``held`` lists the hashes that each document holds."""
    order = np.lexsort((hashes, doc))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
    order = order[first]
    holder = np.repeat(np.arange(len(held)), pc.list_value_length(held).fill_null(0).to_numpy(zero_copy_only=False))
    known = mix(holder) ^ held.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    out = np.zeros(len(doc), bool)
    out[order] = np.isin(mix(doc[order]) ^ hashes[order], known)
    return out


def _cut(n: int, again: np.ndarray):
    """Takes out of each text the passages whose windows it does not hold first; ``__held`` lists those that it does."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            held = batch.column("__held")
            changed, empty, texts = np.zeros(len(batch), bool), np.zeros(len(batch), bool), []
            for part, words, chunks in _read(batch, n):
                at, hashes, _ = _repeatable(words, chunks, n, again)
                repeated = ~_first_here(words.doc[at], hashes, held.slice(part.first, len(part)))
                if not repeated.any():
                    continue
                gone, start, end = _passages(part, words, at[repeated], n)
                edges = np.zeros(len(part.data) + 1, np.int32)
                np.add.at(edges, start, 1)
                np.add.at(edges, end, -1)
                stays = np.cumsum(edges)[:-1] == 0
                left = np.bincount(words.doc[~gone], minlength=len(part))
                for d in np.unique(words.doc[gone]):
                    changed[part.first + d], empty[part.first + d] = True, left[d] == 0
                    own = slice(part.bounds[d], part.bounds[d + 1])
                    texts.append(part.data[own][stays[own]].tobytes().decode())
            columns = batch.columns[:-1]
            columns[column] = pc.replace_with_mask(columns[column], pa.array(changed), pa.array(texts, columns[column].type))
            names = [*batch.schema.names[:-1], "__changed"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(changed)], names).filter(pa.array(~empty))

    return cut


def _passages(part: Slice, words: Words, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words stand in passages made of the windows that begin at ``at``, and from and to which byte each passage is cut.

    A passage at the beginning of a line goes with the white space behind it, any other with that before it.
    """
    edges = np.zeros(len(words.doc) + 1, np.int64)
    edges[at] += 1
    edges[at + n] -= 1
    inside = np.cumsum(edges)[:-1] > 0
    new_doc = np.ones(len(inside) + 1, bool)
    new_doc[1:-1] = words.doc[1:] != words.doc[:-1]
    begins = np.flatnonzero(inside & (new_doc[:-1] | ~np.concatenate([[True], inside[:-1]])))
    ends = np.flatnonzero(inside & (new_doc[1:] | ~np.concatenate([inside[1:], [True]])))

    # Word k begins a line if a line break stands before it, and a sentence ends with the word before.
    breaks = np.concatenate([[0], np.cumsum(part.data == 0x0A)])
    line = new_doc[:-1].copy()
    line[1:] |= breaks[words.start[1:]] > breaks[words.end[:-1]]
    border = line.copy()
    border[1:] |= _SENTENCE_END[part.data[words.end[:-1] - 1]]
    borders = np.cumsum(border)
    long = (ends - begins + 1 >= LONG_LINE) | (borders[ends] > borders[begins])
    begins, ends = begins[long], ends[long]

    gone = np.zeros(len(inside) + 1, np.int64)
    gone[begins] += 1
    gone[ends + 1] -= 1
    before = np.where(new_doc[begins], part.bounds[words.doc[begins]], words.end[begins - 1])
    behind = np.where(new_doc[ends + 1], part.bounds[words.doc[ends] + 1], np.append(words.start, len(part.data))[ends + 1])
    whole = line[begins]
    return np.cumsum(gone)[:-1] > 0, np.where(whole, words.start[begins], before), np.where(whole, behind, words.end[ends])
