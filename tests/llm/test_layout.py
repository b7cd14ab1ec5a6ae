"""Packing, sharding and nearest codes: exact round trips and plain Python versions."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from keyfold.llm.code_search import nearest_codes, sign_codes
from keyfold.llm.packing import first_fit_decreasing, pack_documents, token_sequences
from keyfold.llm.sharding import balanced_shards


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_every_token_is_packed_once(make_docs, odd_rows, prose):
    rows = [*odd_rows, *((k, prose(k, 20 + 61 * k)) for k in range(40)), (90, "a <|endoftext|> b")]
    packed = pack_documents(make_docs(rows), length=256, group=20).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    own = tokenizer()
    expected = Counter()
    for i, text in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 256):
            expected[i, at, zlib.crc32(ids[at : at + 256].tobytes()), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in packed) == expected


def test_special_string_is_one_token(make_docs, scratch_dir):
    ranks = os.path.join(scratch_dir, "bytes.tiktoken")  # a made-up vocabulary of single bytes
    with open(ranks, "wb") as out:
        out.writelines(base64.b64encode(bytes([k])) + b" %d\n" % k for k in range(256))
    docs = make_docs([(1, "a<|endoftext|>b"), (2, "<|endoftext")])
    ids = {1: [97, 256, 98, 1], 2: [*b"<|endoftext", 1]}
    found = {r.doc_id: (r.doc_tokens, r.ids_crc32) for r in pack_documents(docs, ranks=ranks).collect()}
    assert found == {i: (len(own), zlib.crc32(np.array(own, "<u4").tobytes())) for i, own in ids.items()}


def test_sequences_hold_the_documents_tokens(make_docs, prose):
    rows = [(k, prose(k, 30 + 50 * k)) for k in range(12)]
    docs = make_docs(rows)
    packed = pack_documents(docs, length=128)
    ids = {r.sequence_id: r.ids for r in token_sequences(docs, packed).collect()}
    own = tokenizer()
    texts = defaultdict(dict)
    for r in packed.collect():
        texts[r.doc_id][r.start] = ids[r.sequence_id][r.offset : r.offset + r.length]
    for i, text in rows:
        tokens = [x for _, piece in sorted(texts[i].items()) for x in piece]
        assert tokens[-1] == 1 and own.decode(tokens[:-1]) == text


def test_first_fit_takes_the_first_bin_with_room():
    draw = random.Random(3)
    for n in (0, 1, 2, 37, 200):
        sizes = np.array([draw.randrange(1, 100) for _ in range(n)], np.int64)
        bins, offsets = first_fit_decreasing(sizes, 100)
        room: list[int] = []
        for item in np.argsort(-sizes, kind="stable"):
            fit = next((k for k, left in enumerate(room) if left >= sizes[item]), len(room))
            if fit == len(room):
                room.append(100)
            assert (bins[item], offsets[item]) == (fit, 100 - room[fit])
            room[fit] -= sizes[item]


def test_shards_are_even_and_gapless(make_docs, odd_rows, prose):
    rows = [r for r in odd_rows if r[0] != 103] + [(k % 300, prose(k, 10 + k % 50)) for k in range(900)] + [(7, "same")] * 300
    placed = balanced_shards(make_docs(rows), shards=6).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(sizes) == set(range(6)) and max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in placed)
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == expected
    in_order = [-1 if r.doc_id is None else r.doc_id for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
    assert in_order == sorted(in_order)


def test_nearest_codes_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 64))
    vectors[50:90] = vectors[50]  # more equal codes than neighbours asked for
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    rows += [(0, rows[0][1]), (900, None), (None, rows[3][1]), (901, [1.0, None] + [0.0] * 62)]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).cache()
    known = {r.vec_id: r.code & (1 << 64) - 1 for r in codes.collect() if r.vec_id is not None and r.code is not None}
    found = defaultdict(list)
    for r in nearest_codes(codes, codes.where("vec_id % 25 = 0"), k=10).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.distance))
    assert set(found) == {i for i in known if i % 25 == 0}
    for i, own in found.items():
        best = sorted(((known[i] ^ code).bit_count(), j) for j, code in known.items() if j != i)[:10]
        assert sorted(own) == [(k + 1, j, distance) for k, (distance, j) in enumerate(best)]


def test_empty_tables(spark, make_docs):
    assert pack_documents(make_docs([])).count() == 0
    assert balanced_shards(make_docs([])).count() == 0
    codes = spark.createDataFrame([], "vec_id long, code long")
    assert nearest_codes(codes, codes).count() == 0
    one = spark.createDataFrame([(1, 5), (2, 7)], "vec_id long, code long")
    assert [tuple(r) for r in nearest_codes(one, one.where("vec_id = 1")).collect()] == [(1, 1, 2, 1)]
