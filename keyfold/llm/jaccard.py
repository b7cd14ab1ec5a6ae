"""Exact similarity join of documents on their word n-grams, counted in vertical fragments.

All n-grams have one global order, rarer ones first.  A document's n-grams in
that order are cut at the same places into fragments.  How many n-grams two
documents share is counted for every fragment on its own and then summed for
the pair, so the n-grams of a long document never have to meet in one place.

Pairs to count are found without comparing all documents.  Documents with equal
sets are one node.  Two similar sets must share one of their rarest n-grams, and
where that n-gram stands in both bounds their similarity.  Among the documents
with such an n-gram each is first compared with the least changed one only; after
that, pairs matter only if these links have not joined them already.  Bit patterns of
the sets rule out most other pairs before n-grams are counted.  So a group
of thousands of near copies costs about one comparison for each member, while any
two documents that are similar enough still end up in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from keyfold.llm.components import connected_components
from keyfold.llm.tables import small_side, stored, text_key
from keyfold.llm.words import NOT_SPACE, Slice, find_words, mix, rolling, slices

#: n-grams are counted by this many bits of their hash; the counts only set the order.
COUNT_BITS = 18
#: Bits of the pattern that tells how far two sets differ at least.
PATTERN_BITS = 2048
#: Bits of an order key that hold how frequent the n-gram's bucket is.
RANK_BITS = 8


def ngram_components(
    docs: DataFrame, n: int = 4, percent: int = 85, fragments: int = 8
) -> DataFrame:
    """Groups of documents that are linked by similar sets of word n-grams.

    Two documents link if 100 * shared n-grams >= percent * n-grams in either.
    Words are runs of characters other than ASCII white space, A-Z in lower case;
    a document of fewer than n words has one n-gram, all its words.

    Returns one row for each row of ``docs``: doc_id, text_key, n_shingles (size
    of the set), component_id, the smallest doc_id that links reach, and component,
    a number that only the component's documents have (null without n-grams).  A null or
    empty text has no n-grams, links with nothing and keeps its own doc_id.  Null
    ids never are the smallest; a component of null ids only has a null id.
    Further columns of ``docs`` are not read.
    """
    docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    counts = _bucket_counts(docs, n)
    ranks = _ranks(counts)
    rows = stored(
        docs.mapInArrow(
            _prefixes(n, percent, ranks),
            "doc_id long, text_key long, n_shingles long, node long, tokens array<long>, pattern array<long>",
        )
    )
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    # A node's n-grams may come from several tasks; of equal neighbours the last stays, if other nodes have the n-gram.
    by_token = Window.partitionBy("token").orderBy("place", "node")
    shared = stored(
        rows.where("tokens is not null")
        .select("node", F.col("n_shingles").alias("size"), F.posexplode("tokens").alias("place", "token"))
        .withColumns({"first": F.first("node").over(by_token), "next": F.lead("node").over(by_token)})
        .where("not node <=> next and (first <> node or next is not null)")
        .drop("first", "next")
    )

    check = _Checker(docs, rows, n, percent, ranks, _cuts(counts, ranks, fragments))
    links, placed = None, shared.withColumn("root", F.col("node"))
    for turn in range(2):
        # Each document is compared with one other only: the least changed, then that of another component.
        order = ["place", "node"] if turn == 0 else [F.xxhash64("root"), "place", "node"]
        hub = F.first(F.struct("node", "place", "size", "root")).over(Window.partitionBy("token").orderBy(*order))
        pairs = placed.withColumn("hub", hub).where(f"root <> hub.root and {_may_link('place', 'size', 'hub.place', 'hub.size', percent)}")
        found = check.links(pairs.select("node", F.col("hub.node").alias("other")))
        links = found if links is None else links.union(found)
        roots = small_side(stored(connected_components(links)))
        placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    placed = placed.withColumn("main", F.first("root").over(by_token))
    outside = placed.where("root <> main").select(
        "token", F.col("node").alias("other"), F.col("place").alias("place2"), F.col("size").alias("size2"), F.col("root").alias("root2")
    )
    apart = "root <> root2 and (root = main or node < other) and " + _may_link("place", "size", "place2", "size2", percent)
    rest = placed.join(outside, "token").where(apart).select("node", "other")
    roots = connected_components(links.union(check.links(rest)))

    members = nodes.join(roots, "node", "left")
    least = members.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("doc_id").alias("component_id"))
    grouped = small_side(
        stored(
            members.where("root is not null or copies > 1")
            .select("node", F.coalesce("root", "node").alias("root"))
            .join(least, "root")
            .select("node", "root", "component_id")
        )
    )
    return rows.join(grouped, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("root", "node").alias("component"),
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest doc_id stays.

    Every document without words stays.  Rows that repeat an id and its text count
    as copies, so one of them stays; a null id counts as the largest.  Columns are
    those of ``docs``.
    """
    groups = ngram_components(docs, **options).where("component is not null")
    order = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "text_key", "doc_id")
    kept = groups.groupBy("component").agg(F.min(order).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__key"))
    rows = groups.groupBy(F.col("doc_id").alias("__id2"), F.col("text_key").alias("__key2")).agg(F.count("*").alias("__rows"))
    same = F.col("__id").eqNullSafe(F.col("__id2")) & (F.col("__key") == F.col("__key2"))
    kept = small_side(stored(kept.join(rows, same).select("__id", "__key", "__rows")))
    found = docs.join(kept, (text_key() == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    once = found.where("__rows = 1").select(docs.columns)
    repeated = found.where("__rows > 1").dropDuplicates(["__id", "__key"]).select(docs.columns)
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return once.union(repeated).union(wordless)


def _sets(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram hashes of a slice's documents one after the other, their number for each, and where each begins."""
    words = find_words(part, NOT_SPACE)
    grams = rolling(words.hashes, n)
    ends = np.cumsum(words.counts)
    begins = ends - words.counts
    sizes = np.where(words.counts >= n, words.counts - n + 1, (words.counts > 0).astype(np.int64))
    out = np.zeros(int(sizes.sum()), np.uint64)
    at = np.cumsum(sizes) - sizes
    full = np.flatnonzero(words.counts >= n)
    whole = np.repeat(begins[full] - at[full], sizes[full]) + _within(at[full], sizes[full])
    out[_within(at[full], sizes[full])] = grams[whole]
    for d in np.flatnonzero((words.counts > 0) & (words.counts < n)):
        out[at[d]] = rolling(words.hashes[begins[d] : ends[d]], int(words.counts[d]))[0]
    return out, sizes, at


def _within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at starts."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _bucket_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of 2^COUNT_BITS buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                grams, _, _ = _sets(part, n)
                total += np.bincount((grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << COUNT_BITS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def _ranks(counts: np.ndarray) -> np.ndarray:
    """The counts on a logarithmic scale of 2^RANK_BITS steps, finest around the usual count."""
    usual = max(1.0, float(np.median(counts)))
    steps = 64 + 24 * np.log2(np.maximum(counts, 1) / usual)
    return np.clip(steps, 0, (1 << RANK_BITS) - 1).astype(np.uint64)


def _ordered(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keys of n-grams that sort in the global order; the lower bits are the n-gram's hash."""
    return (ranks[grams >> np.uint64(64 - COUNT_BITS)] << np.uint64(63 - RANK_BITS)) | (mix(grams) >> np.uint64(RANK_BITS + 1))


def _cuts(counts: np.ndarray, ranks: np.ndarray, fragments: int) -> np.ndarray:
    """Keys that cut the global order into fragments with equally many n-grams."""
    mass = np.bincount(ranks.astype(np.int64), weights=counts, minlength=1 << RANK_BITS)
    ends = np.cumsum(mass)
    goals = ends[-1] * np.arange(1, fragments) / fragments
    rank = np.minimum(np.searchsorted(ends, goals), len(mass) - 1)
    part = np.clip((goals - (ends[rank] - mass[rank])) / np.maximum(mass[rank], 1), 0, 1)
    return ((rank + part) * float(1 << (63 - RANK_BITS))).astype(np.uint64)


def _prefixes(n: int, percent: int, ranks: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a node's n-grams are sent once from each task
        for batch in batches:
            sizes, nodes, tokens, patterns = [], [], [], []
            for part in slices(batch.column("text")):
                grams, lengths, at = _sets(part, n)
                keys = _ordered(grams, ranks)
                for a, length in zip(at.tolist(), lengths.tolist(), strict=True):
                    own = _distinct(keys[a : a + length])
                    size = len(own)
                    sizes.append(size)
                    node = int(np.add.reduce(mix(own)).view(np.int64)) if size else None
                    nodes.append(node)
                    if size and node not in seen:
                        seen.add(node)
                        tokens.append(own[: size - -(-percent * size // 100) + 1].view(np.int64))
                        odd = np.bincount((own & np.uint64(PATTERN_BITS - 1)).astype(np.int64), minlength=PATTERN_BITS) & 1
                        patterns.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    else:
                        tokens.append(None)
                        patterns.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(tokens, pa.list_(pa.int64())),
                    pa.array(patterns, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "node", "tokens", "pattern"],
            )

    return find


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _may_link(place: str, size: str, place2: str, size2: str, percent: int) -> str:
    """Whether two sets whose first shared n-gram stands at these places can be similar enough."""
    left, right = f"({size} - {place})", f"({size2} - {place2})"
    return f"100 * least({left}, {right}) >= {percent} * ({place} + {place2} + greatest({left}, {right}))"


class _Checker:
    """Counts how many n-grams the sets of two nodes share."""

    def __init__(self, docs: DataFrame, rows: DataFrame, n: int, percent: int, ranks: np.ndarray, cuts: np.ndarray):
        self.docs, self.rows, self.percent = docs, rows, percent
        self.read = _fragments(n, ranks, cuts)

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those pairs (node, other) whose shared n-grams, summed over the fragments, are enough, as a and b."""
        pairs = stored(self._close(pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()))
        sets = stored(self._sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
        left = sets.select(F.col("node").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("tokens").alias("tokens_a"))
        right = sets.select(F.col("node").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))
        partial = (
            pairs.join(left, "a")
            .join(right, ["b", "fragment"])
            .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("shared"))
        )
        total = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
        return stored(total.where(f"100 * shared >= {self.percent} * (size_a + size_b - shared)").select("a", "b"))

    def _close(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose patterns allow enough shared n-grams: each differing bit stands for an n-gram that only one has."""
        pairs = small_side(stored(pairs))
        known = self.rows.where("pattern is not null")
        for end in ("a", "b"):
            own = known.select(F.col("node").alias(end), F.col("n_shingles").alias(f"size_{end}"), F.col("pattern").alias(f"pattern_{end}"))
            pairs = own.join(pairs, end)
        differ = F.aggregate(
            F.zip_with("pattern_a", "pattern_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits
        )
        return pairs.where(differ * (100 + self.percent) <= (F.col("size_a") + F.col("size_b")) * (100 - self.percent)).select("a", "b").distinct()

    def _sets(self, nodes: DataFrame) -> DataFrame:
        """The n-grams of these nodes, a row for each fragment, read again from one document each."""
        source = self.rows.join(small_side(stored(nodes)), "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("at"))
        source = small_side(stored(source.select("node", F.col("at.doc_id").alias("id"), F.col("at.text_key").alias("key"))))
        same = (self.docs["text_key"] == source["key"]) & self.docs["doc_id"].eqNullSafe(source["id"])
        texts = self.docs.join(source, same).select("node", "text")
        return texts.mapInArrow(self.read, "node long, fragment int, size long, tokens array<long>").dropDuplicates(["node", "fragment"])


def _fragments(n: int, ranks: np.ndarray, cuts: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, fragment, size, tokens = [], [], [], []
            wanted = batch.column("node").to_pylist()
            row = 0
            for part in slices(batch.column("text")):
                grams, lengths, at = _sets(part, n)
                keys = _ordered(grams, ranks)
                for a, length in zip(at.tolist(), lengths.tolist(), strict=True):
                    own = _distinct(keys[a : a + length])
                    for k, piece in enumerate(np.split(own, np.searchsorted(own, cuts))):
                        if len(piece):
                            node.append(wanted[row])
                            fragment.append(k)
                            size.append(len(own))
                            tokens.append(piece.view(np.int64))
                    row += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.int64()), pa.array(fragment, pa.int32()), pa.array(size, pa.int64()), pa.array(tokens, pa.list_(pa.int64()))],
                ["node", "fragment", "size", "tokens"],
            )

    return find
