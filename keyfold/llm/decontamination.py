"""Finding benchmark passages in documents by winnowed fingerprints.

Of the hashes of every ``window - GRAM + 1`` neighbouring word groups of GRAM words
the smallest is kept.  Two texts that share ``window`` consecutive words then share
such a fingerprint for certain, so a join of fingerprints misses no shared window.
Each match is extended: the windows of the matched benchmark item are
compared with those of the document, and the words inside equal ones are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyfold.llm.tables import bit_filter, passes, small_side, stored, text_key
from keyfold.llm.words import ALPHANUMERIC, Words, find_words, mix, rolling, slices

#: Words in a fingerprinted group.
GRAM = 5
#: Size of the filter that drops document fingerprints which no benchmark item has.
FILTER_BITS = 24
#: An item of fewer words than a window is a common phrase if more documents hold it than both of these allow.
COMMON_DOCS, COMMON_SHARE = 10, 0.001


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items.

    Words are runs of digits, letters A-Z in either case and characters beyond
    ASCII.  ``window`` consecutive words of an item are a window; an item of fewer
    words, but not none, is one window as a whole.  ``items`` has item_id and text;
    further columns of either table are not read.

    Returns one row for each row of ``docs``: doc_id, text_key, n_words, n_hit (words
    inside an occurrence of a window) and items, the distinct ids of the items
    found, sorted as strings.  Null and empty texts have no words and no
    hits; an item without an id marks words but is not listed.
    """
    docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    items = items.select("item_id", text_key().alias("item_key"), "text")
    known = stored(items.mapInArrow(_item_prints(window), "item_id long, item_key long, print long, length int"))
    short = [r.length for r in known.where(f"length < {window}").select("length").distinct().collect()]
    scanned = stored(
        docs.mapInArrow(
            _document_prints(window, short, bit_filter(known, "print", FILTER_BITS)),
            "doc_id long, text_key long, n_words long, prints array<long>",
        )
    )
    matches = (
        scanned.where("size(prints) > 0")
        .select("doc_id", "text_key", F.explode("prints").alias("print"))
        .distinct()
        .join(known.select("print", "item_id", "item_key"), "print")
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "item_id", "item_key")
        .distinct()
    )
    # An item's text is fetched once for each document that shares a fingerprint with it.
    texts = items.dropDuplicates(["item_id", "item_key"])
    same = matches["item_id"].eqNullSafe(texts["item_id"]) & (matches["item_key"] == texts["item_key"])
    matches = matches.join(texts, same).groupBy("id", "key").agg(F.collect_list(F.struct(texts["item_id"], texts["text"])).alias("items"))
    matches = small_side(stored(matches), 100_000)
    same = (docs["text_key"] == matches["key"]) & docs["doc_id"].eqNullSafe(matches["id"])
    hits = (
        docs.join(matches, same)
        .select("id", "key", "text", F.col("items.item_id").alias("item_ids"), F.col("items.text").alias("item_texts"))
        .mapInArrow(_extend(window), "id long, key long, n_hit long, items array<long>")
        .where("n_hit > 0")
        .dropDuplicates(["id", "key"])
    )
    hits = small_side(stored(hits))
    same = (scanned["text_key"] == hits["key"]) & scanned["doc_id"].eqNullSafe(hits["id"])
    ids = F.array_sort(F.transform(F.array_distinct(F.array_compact("items")), lambda x: x.cast("string")))
    return scanned.join(hits, same, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any passage of ``window`` words that stands in a benchmark item, and without any shorter item as a whole.

    A shorter item that more than COMMON_DOCS documents and more than COMMON_SHARE of all hold is a
    common phrase, and does not count.  Null and empty texts stay; columns are those of ``docs``.
    """
    items = items.where("text is not null").select(F.xxhash64("text").alias("item_id"), "text").dropDuplicates(["item_id"])
    found = find_contamination(docs, items, window).where("n_hit > 0")
    found = stored(found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.explode("items").alias("item")))
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), 0))
    short = items.where(words < window).select(F.col("item_id").cast("string").alias("item"))
    most = max(COMMON_DOCS, int(COMMON_SHARE * docs.count()))
    common = found.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") > most).join(short, "item", "left_semi")
    found = small_side(stored(found.join(common, "item", "left_anti").select("__id", "__key").distinct()))
    return docs.join(found, (text_key() == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left_anti")


def _grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n consecutive words of one document, and the index of their first word."""
    hashes = rolling(words.hashes, n)
    inside = np.flatnonzero(words.doc[: len(hashes)] == words.doc[n - 1 :][: len(hashes)])
    return hashes[inside], inside


def _winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents' fingerprints and the index of the word at which each begins."""
    hashes, at = _grams(words, GRAM)
    span = window - GRAM + 1
    if len(hashes) < span:
        return hashes[:0], at[:0]
    least = np.lib.stride_tricks.sliding_window_view(hashes, span).min(axis=1)
    whole = np.flatnonzero(words.doc[at[: len(least)]] == words.doc[at[span - 1 :]])
    least, at = least[whole], at[whole]
    chosen = np.ones(len(least), bool)
    chosen[1:] = (least[1:] != least[:-1]) | (words.doc[at[1:]] != words.doc[at[:-1]])
    return least[chosen], at[chosen]


def _item_prints(window: int):
    """For each item its fingerprints; a short item has one, of all its words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words = find_words(part, ALPHANUMERIC)
                prints, at = _winnow(words, window)
                own = words.doc[at]
                begins = np.cumsum(words.counts) - words.counts
                short = np.flatnonzero((words.counts > 0) & (words.counts < window))
                whole = [_whole(words.hashes[begins[d] : begins[d] + words.counts[d]]) for d in short]
                doc = np.concatenate([own, short]).astype(np.int64)
                prints = np.concatenate([prints, np.array(whole, np.uint64)])
                source = pa.array(part.first + doc)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(source), batch.column("item_key").take(source), pa.array(prints.view(np.int64)), pa.array(np.minimum(words.counts[doc], window), pa.int32())],
                    ["item_id", "item_key", "print", "length"],
                )

    return find


def _whole(hashes: np.ndarray) -> np.uint64:
    return mix(rolling(hashes, len(hashes)) + np.uint64(len(hashes)))[0]


def _document_prints(window: int, short: list[int], known: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            docs, prints = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for part in slices(batch.column("text")):
                words = find_words(part, ALPHANUMERIC)
                counts[part.first : part.first + len(part)] = words.counts
                hashes, at = _winnow(words, window)
                found = [(hashes, at)]
                for n in short:
                    grams, at = _grams(words, n)
                    found.append((mix(grams + np.uint64(n)), at))
                for hashes, at in found:
                    keep = passes(known, hashes)
                    docs.append(part.first + words.doc[at[keep]])
                    prints.append(hashes[keep])
            doc = np.concatenate(docs)
            order = np.argsort(doc, kind="stable")
            ends = np.searchsorted(doc[order], np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prints)[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts), lists], ["doc_id", "text_key", "n_words", "prints"]
            )

    return find


def _extend(window: int):
    """Marks the words of documents that stand in windows of the items matched to them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, items = [], []
            for row in range(len(batch)):
                part = next(slices(batch.column("text").slice(row, 1)))
                words = find_words(part, ALPHANUMERIC)
                marks = np.zeros(len(words.hashes) + 1, np.int64)
                occurring = []
                texts = batch.column("item_texts")[row].values
                for item_id, one in zip(batch.column("item_ids")[row].as_py(), range(len(texts)), strict=True):
                    item = find_words(next(slices(texts.slice(one, 1))), ALPHANUMERIC)
                    n = min(window, len(item.hashes))
                    at = np.flatnonzero(np.isin(rolling(words.hashes, n), rolling(item.hashes, n)))
                    if len(at):
                        occurring.append(item_id)
                        np.add.at(marks, at, 1)
                        np.add.at(marks, at + n, -1)
                hit.append(int((np.cumsum(marks) > 0).sum()))
                items.append(occurring)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(hit, pa.int64()), pa.array(items, pa.list_(pa.int64()))], ["id", "key", "n_hit", "items"]
            )

    return find
