"""Removal of long word sequences that an earlier document already holds.

Every ``words`` consecutive words of a document are an edge of a de Bruijn graph: they lead from
the node of their first words to that of their last ones.  An edge that stands in several documents
has the place where it stands first as its source.  As long as the edges of a document lead to
consecutive places of one source they form a path without a branch, and a grouping compacts it
to two ends.  Then the words at the source's coordinates are read again and compared with the
document's: hashes alone remove nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from keyfold.llm.tables import bit_filter, passes, stored, text_key
from keyfold.llm.words import NOT_SPACE, Words, find_words, mix, slices

#: Words in a group whose hash can be an edge's anchor.
GRAM = 16
#: Bits of the filter for each anchor that several documents hold, and the most bits that it may have (32 MB).
BITS_PER_ANCHOR, MOST_BITS = 16, 28

_BASE = 0x9E3779B97F4A7C15
_LAST = (1 << 63) - 1


def remove_repeated_spans(docs: DataFrame, words: int = 50) -> DataFrame:
    """The texts without the spans of ``words`` words and more that also stand in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space, compared exactly.  A word goes
    if it lies in any ``words`` consecutive words that also begin in a document with a smaller
    doc_id, as the documents are given.  What a document repeats within itself stays.

    Returns a row for each row of ``docs``: doc_id, n_words, n_removed and text, the words left
    joined by single spaces.  A null, empty or blank text has no words and an empty result.  A null
    doc_id counts as larger than any other; rows that share a doc_id don't take words from
    each other.  Further columns of ``docs`` are not read.
    """
    own = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), text_key().alias("key"), "text")
    anchors = own.mapInArrow(_anchors(words), "anchor long, doc long").groupBy("anchor")
    anchors = stored(anchors.agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("anchor"))
    bits = min(MOST_BITS, max(16, ceil(log2(1 + BITS_PER_ANCHOR * anchors.count()))))
    edges = own.mapInArrow(_edges(words, bit_filter(anchors, "anchor", bits)), "edge long, check int, doc long, key long, place int")

    # Equal edges are brought together once, in the order of their documents: the first one is the source of the others.
    equal = Window.partitionBy("edge", "check").orderBy("doc", "key", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = {"from": F.first("doc").over(equal), "from_key": F.first("key").over(equal), "ahead": F.first("place").over(equal) - F.col("place")}
    paths = edges.withColumns(source).where(F.col("doc") > F.col("from")).groupBy("doc", "key", "from", "from_key", "ahead")
    paths = paths.agg(F.array_sort(F.collect_set("place")).alias("places"))
    ends = F.arrays_zip(
        F.expr("filter(places, (x, i) -> i = 0 or get(places, i - 1) < x - 1)").alias("first"),
        F.expr("filter(places, (x, i) -> i = size(places) - 1 or get(places, i + 1) > x + 1)").alias("last"),
    )
    paths = paths.select("doc", "key", "from", "from_key", "ahead", F.inline(ends).alias("first", "last"))

    # As few edges as cover all words of a path are compared with the source.
    cover = F.explode(F.expr(f"array_distinct(concat(sequence(first, last, {words}), array(last)))")).alias("place")
    covers = stored(paths.select("doc", "key", "from", "from_key", "ahead", cover).withColumn("from_place", F.expr("place + ahead")).drop("ahead"))
    wanted = covers.groupBy("from", "from_key").agg(F.collect_set("from_place").alias("places"))
    read = own.join(wanted, (F.col("doc") == F.col("from")) & (F.col("key") == F.col("from_key"))).select("from", "from_key", "text", "places")
    read = read.mapInArrow(_read(words), "from long, from_key long, from_place int, digest binary").distinct()
    spans = covers.join(read, ["from", "from_key", "from_place"]).groupBy("doc", "key").agg(F.collect_set(F.struct("place", "digest")).alias("spans"))

    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), text_key().alias("key"), "text")
    texts = texts.join(spans, ["doc", "key"], "left").select("doc_id", "text", "spans")
    return texts.mapInArrow(_cut(words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string")


def _hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A hash for every n consecutive hashes, put together from those of 1, 2, 4, ... of them."""
    out, done, part, size = None, 0, values, 1
    while size <= n:
        power = np.uint64(pow(_BASE, size, 1 << 64))
        if n & size:
            left = len(values) - done - size + 1
            out = part if out is None else out[:left] * power + part[done : done + left]
            done += size
        part = part[:-size] * power + part[size:]
        size *= 2
    return mix(out)


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every n consecutive values."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - n + size], values[n - size :])


def _anchored(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where n words of one document begin, and their anchors: the smallest hash of the word groups in them."""
    if len(words.hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.doc[: len(words.doc) - n + 1] == words.doc[n - 1 :])
    gram = min(GRAM, n)
    return at, _least(_hashes(words.hashes, gram), n - gram + 1)[at]


def _anchors(n: int):
    """The anchors of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words = find_words(part, NOT_SPACE, lower=False)
                at, anchors = _anchored(words, n)
                doc = words.doc[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
                holder = batch.column("doc").take(pa.array(part.first + doc[new]))
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), holder], ["anchor", "doc"])

    return find


def _edges(n: int, again: np.ndarray):
    """The edges of each document whose anchor other documents may hold too, with their places."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words = find_words(part, NOT_SPACE, lower=False)
                at, anchors = _anchored(words, n)
                keep = passes(again, anchors)
                at, anchors = at[keep], anchors[keep]
                if not len(at):
                    continue
                begins = np.cumsum(words.counts) - words.counts
                row = pa.array(part.first + words.doc[at])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_hashes(words.hashes, n)[at].view(np.int64)),
                        pa.array(anchors.astype(np.uint32).view(np.int32)),
                        batch.column("doc").take(row),
                        batch.column("key").take(row),
                        pa.array((at - begins[words.doc[at]]).astype(np.int32)),
                    ],
                    ["edge", "check", "doc", "key", "place"],
                )

    return find


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _read(n: int):
    """Digests of the n words at each wanted place of a source."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, key, text, places in zip(*batch.columns, strict=True):
                words, places = text.as_py().encode().split(), places.as_py()
                size = len(places)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([source.as_py()] * size, pa.int64()),
                        pa.array([key.as_py()] * size, pa.int64()),
                        pa.array(places, pa.int32()),
                        pa.array([_digest(words[p : p + n]) for p in places], pa.binary()),
                    ],
                    ["from", "from_key", "from_place", "digest"],
                )

    return read


def _cut(n: int):
    """Takes the spans out whose words are those of their source."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if spans.is_valid:
                    stays = np.ones(len(words), bool)
                    for span in spans.as_py():
                        place = span["place"]
                        if _digest(words[place : place + n]) == span["digest"]:
                            stays[place : place + n] = False
                    words = [words[k] for k in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return cut
