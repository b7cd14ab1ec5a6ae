"""Repeated spans, periodic runs and fill-in-the-middle examples against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from keyfold.llm import substring_dedup
from keyfold.llm.fill_in_middle import move_middle, restored_text
from keyfold.llm.periodic_runs import find_periodic_runs
from keyfold.llm.queries import run_summary
from keyfold.llm.substring_dedup import remove_repeated_spans

WORD = re.compile("[^\x20\x09-\x0d]+")
LAST = 1 << 64


def left_over(rows: list[tuple], n: int) -> Counter:
    """Every window of n words, looked up among all those of documents with a smaller id."""
    first: dict[tuple, int] = {}
    split = [(LAST if i is None else i, WORD.findall(text or "")) for i, text in rows]
    for i, words in split:
        for k in range(len(words) - n + 1):
            window = tuple(words[k : k + n])
            first[window] = min(i, first.get(window, LAST))
    out = Counter()
    for (i, words), (doc_id, _) in zip(split, rows, strict=True):
        gone = set()
        for k in range(len(words) - n + 1):
            if first[tuple(words[k : k + n])] < i:
                gone |= set(range(k, k + n))
        out[(doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    return out


def removed(docs, n: int) -> Counter:
    return Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_spans(docs, n).collect())


def test_repeated_spans_match_all_windows(make_docs, odd_rows, prose):
    passage, draw = prose(900, 120).split(), random.Random(3)
    rows = list(odd_rows)
    for k in range(25):
        start = draw.randrange(60)
        cut = passage[start : start + draw.randrange(48, 62)]
        rows.append((200 + k, f"{prose(910 + k, 30)}\n\t{'  '.join(cut)} {prose(940 + k, 30)} {' '.join(cut)}"))
    rows += [(230, prose(2, 30_000)), (231, "x " * 200), (232, "x " * 90), (7, " ".join(passage[:49])), (8, " ".join(passage[:50]))]
    assert removed(make_docs(rows), 50) == left_over(rows, 50)


def test_short_spans_and_near_copies(make_docs, prose):
    base, rows = prose(950, 90).split(), []
    for k in range(30):
        words = list(base)
        words[(k * 17) % 90] = f"own{k}"
        rows.append((30 - k, " ".join(words)))
    for n in (5, 17):
        assert removed(make_docs(rows), n) == left_over(rows, n)


def test_one_word_over_and_over_in_two_documents(make_docs):
    rows = [(1, "ha " * 300_000), (2, "ha " * 300_000 + "end")]
    found = {r.doc_id: (r.n_removed, r.text[-6:]) for r in remove_repeated_spans(make_docs(rows)).collect()}
    assert found == {1: (0, " ha ha"[-6:]), 2: (300_000, "end")}


def test_edges_are_made_and_moved_once(spark, make_docs, prose, monkeypatch):
    made, edges = spark.sparkContext.accumulator(0), substring_dedup._edges

    def counted(*args):
        find = edges(*args)

        def count(batches):
            for batch in find(batches):
                made.add(batch.num_rows)
                yield batch

        return count

    monkeypatch.setattr(substring_dedup, "_edges", counted)
    docs = make_docs([(k, prose(960, 149)) for k in range(20)])
    assert sum(r.n_removed for r in remove_repeated_spans(docs).collect()) == 19 * 149
    assert made.value == 20 * 100


def all_runs(words: list[str], least: int = 24) -> list[tuple[int, int, int]]:
    """Every period, tried from the first word to the last."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(p, len(words) + 1):
            if k == len(words) or words[k] != words[k - p]:
                if k - start >= max(least, 3 * p):
                    found.setdefault((start, k - start), p)
                start = k - p + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for s, length, p in runs for k in range(s + p, s + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.fixture(scope="module")
def periodic_rows(odd_rows):
    """Made-up words with planted periods of many lengths, exact and with single changes."""
    draw, rows = random.Random(11), [r for r in odd_rows if r[0] != 103]
    for k in range(500):
        words = [draw.choice("abcdefgh" if k % 3 else "ab") for _ in range(draw.randrange(0, 40))]
        for _ in range(draw.randrange(1, 4)):
            period = [draw.choice("abcxyz"[: draw.randrange(1, 7)]) for _ in range(draw.randrange(1, 75))]
            size = draw.randrange(20, 30) if draw.random() < 0.4 else draw.randrange(2 * len(period), 6 * len(period) + 2)
            words += (period * (size // len(period) + 1))[:size]
            if draw.random() < 0.3:
                words[draw.randrange(len(words))] = "other"
        rows.append((1000 + k, "  ".join(words)))
    return rows


def test_runs_match_all_periods(make_docs, periodic_rows):
    expected = Counter()
    for i, text in periodic_rows:
        words = WORD.findall(text or "")
        runs = all_runs(words)
        expected[(i, tuple(runs), collapsed(words, runs))] += 1
    assert sum(len(runs) for _, runs, _ in expected) > 300
    found = find_periodic_runs(make_docs(periodic_rows)).collect()
    assert Counter((r.doc_id, tuple((x.start, x.length, x.period) for x in r.runs), r.collapsed) for r in found) == expected


def test_run_summary_names_the_strongest(make_docs, periodic_rows):
    expected = Counter()
    for i, text in periodic_rows:
        words = WORD.findall(text or "")
        runs = all_runs(words)
        best = (None,) * 4
        for s, length, p in runs:
            if best[0] is None or length * best[2] > best[1] * p:
                best = (s, length, p, 1000 * length // p)
        lines = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
        expected[(i, len(runs), *best, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, collapsed(words, runs))))] += 1
    assert Counter(map(tuple, run_summary(make_docs(periodic_rows)).collect())) == expected


def test_very_long_runs_end_in_time(make_docs):
    almost = ("a " * 400 + "b ") * 2 + ("a " * 399 + "b ") * 900
    rows = [(1, "ha " * 500_000), (2, almost), (3, " " * 2_000_000 + "x"), (4, " ".join(str(k % 90_000) for k in range(300_000)))]
    start = time.monotonic()
    found = {r.doc_id: [(x.start, x.length, x.period) for x in r.runs] for r in find_periodic_runs(make_docs(rows)).collect()}
    assert time.monotonic() - start < 120
    assert found[1] == [(0, 500_000, 1)] and not found[3] and found[4] == [(0, 300_000, 90_000)]
    assert (402, 400 * 901, 400) in found[2] and len(found[2]) == 903


UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def test_middles_move_and_come_back(make_docs, odd_rows, prose):
    rows = [*odd_rows, *((300 + k, f" {prose(k, k)} \n"[k % 3 :]) for k in range(150)), *((500 + k, f"a <S> b {k}") for k in range(9))]
    rows += [(600 + k, "\t" * 1_000_000 + "é漢 " * 300_000 + " " * 1_000_000) for k in range(4)]
    moved = move_middle(make_docs(rows))
    found = moved.withColumn("back", restored_text()).collect()
    assert Counter((r.doc_id, r.back) for r in found) == Counter((i, t or "") for i, t in rows)
    expected = Counter()
    for i, text in rows:
        text = text or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected[(i, len(units), "plain", None, None, text)] += 1
            continue
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "spm" if h[3] % 100 < 80 else "psm"
        out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected[(i, len(units), form, len(prefix), len(middle), out)] += 1
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in found) == expected


def test_empty_tables(make_docs):
    none = make_docs([])
    assert remove_repeated_spans(none).count() == find_periodic_runs(none).count() == move_middle(none).count() == 0
