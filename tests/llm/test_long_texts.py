"""Very long texts of the kinds that are costly to search end within seconds (all of them are made up)."""

from __future__ import annotations

import time

import pytest

from keyfold.llm.decontamination import find_contamination
from keyfold.llm.packing import pack_documents
from keyfold.llm.personal_data import find_personal_data
from keyfold.llm.secrets import find_secrets, fit_secrets, labelled_candidates


@pytest.fixture()
def seconds():
    start = time.monotonic()
    return lambda: time.monotonic() - start


def test_a_text_full_of_numbers(make_docs, seconds):
    text = " ".join(f"10.0.{k % 256}.{k // 256 % 256} and nr{k}x at {k}" for k in range(40_000))
    found = find_personal_data(make_docs([(1, text), (2, "write to a@b.example")])).collect()
    spans = {r.doc_id: r.rules for r in found}
    assert len(text) > 1_000_000 and len(spans[1]) == 40_000 and len(spans[2]) == 1
    assert all(text[s.start : s.end].startswith("10.0.") for s in spans[1][::1000])
    assert seconds() < 90


def test_a_text_full_of_secrets(make_docs, seconds):
    text = " ".join(f"{k:032x}" for k in range(40_000))
    docs = make_docs([(1, text), (2, "password=abcd1234")])
    found = {r.doc_id: r.findings for r in find_secrets(docs, fit_secrets(labelled_candidates(docs))).collect()}
    assert len(text) > 1_000_000 and len(found[1]) == 40_000 and len(found[2]) == 1
    assert seconds() < 60


def test_a_very_long_benchmark_item(spark, make_docs, prose, seconds):
    item = prose(77, 250_000)
    cut = " ".join(item.split()[1000:1020])
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(make_docs([(1, f"x1 {cut} x2"), (2, item), (3, "x")]), items).collect()}
    assert found[1] == (20, ["7"]) and found[2][1] == ["7"] and found[3] == (0, []) and len(item) > 1_000_000
    assert seconds() < 60


def test_tokens_of_long_white_space(make_docs, seconds):
    text = "a" + " " * 1_500_000 + "b"
    packed = pack_documents(make_docs([(1, text), (2, "a b")])).collect()
    assert sum(r.length for r in packed if r.doc_id == 1) == next(r.doc_tokens for r in packed if r.doc_id == 1) > 10
    assert seconds() < 60
