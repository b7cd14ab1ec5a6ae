"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence fill whole sequences first; what remains of
them, and all shorter documents, are packed without further cuts by first-fit decreasing.
The pieces are dealt at random into groups of bounded size, and each group is
packed on its own, so packing scales with the number of groups.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyfold.llm.tables import stored

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: A string that is never split.
SPECIAL = "<|endoftext|>"
#: The id that ends each document.
END = 1


def pack_documents(docs: DataFrame, length: int = 2048, group: int = 20_000, ranks: str | None = None) -> DataFrame:
    """Every document's tokens, cut into pieces that lie in sequences of at most ``length`` tokens.

    ``ranks`` is the path of a vocabulary in rank format, by default that of 50,256
    byte pairs in the folder that TOKENIZER_DIR names.  The same vocabulary as a tokenizer's JSON file lies beside it.  The string SPECIAL is a single
    token, with the id after the vocabulary's last.  A null or empty text is its end token only.
    About ``group`` pieces are packed at a time.

    Returns one row for each piece: doc_id, start (the document's tokens before it),
    length, ids_crc32, doc_tokens, sequence_id and offset (where it begins in its
    sequence).  Repeated rows are packed as documents of their own; further columns are not read.
    """
    pieces = stored(
        docs.select("doc_id", "text")
        .mapInArrow(_pieces(length, ranks), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
        .withColumn("piece", F.monotonically_increasing_id())
    )
    whole = pieces.where(F.col("length") == length).withColumns({"sequence_id": F.col("piece") * 2 + 1, "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < length)
    groups = -(-rest.count() // group) or 1
    packed = (
        rest.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(_pack(length), _schema(pieces) + ", sequence_id long, offset long")
    )
    return whole.union(packed.select(whole.columns)).drop("piece")


def token_sequences(docs: DataFrame, packed: DataFrame, ranks: str | None = None) -> DataFrame:
    """The sequences themselves: sequence_id and ids, put together from documents with distinct ids as ``packed`` says."""
    places = packed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))
    pieces = docs.select("doc_id", "text").join(places, "doc_id").mapInArrow(_cut(ranks), "sequence_id long, offset long, ids array<int>")
    parts = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@cache
def _encoding(path: str | None):
    import tiktoken

    with open(_ranks_path(path), "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


@cache
def _tokenizer(path: str | None):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(re.sub(r"\.tiktoken$", ".json", _ranks_path(path)))


def _ids(text: str | None, path: str | None) -> np.ndarray:
    """The text's ids.  The fast encoder refuses some texts, such as a million spaces in a row; they go to the full tokenizer."""
    try:
        ids = _encoding(path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        ids = np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
    return np.concatenate([ids, [END]]).astype("<u4")


def _pieces(length: int, path: str | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, start, size, crc, total = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = _ids(text.as_py(), path)
                for at in range(0, len(ids), length):
                    piece = ids[at : at + length]
                    rows.append(row)
                    start.append(at)
                    size.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, size, crc, total))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return find


def _cut(path: str | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                ids = _ids(text.as_py(), path)
                out += [(p["sequence_id"], p["offset"], ids[p["start"] : p["start"] + p["length"]].astype(np.int32)) for p in places.as_py()]
            sequence, offset, ids = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["sequence_id", "offset", "ids"]
            )

    return find


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item; items go from large to small into the first bin with room.

    Bins are the leaves of a tournament tree whose inner nodes hold the most room
    below them, so the first bin with room is found in one walk from the root.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def _pack(length: int):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece")  # the same result when a task runs again
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), length)
        return pieces.drop(columns="group").assign(sequence_id=((key[0] << 32) + bins) * 2, offset=offsets)

    return pack
