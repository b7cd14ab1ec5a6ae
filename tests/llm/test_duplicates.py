"""Similar documents, repeated passages and benchmark passages against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from keyfold.llm.components import connected_components
from keyfold.llm.decontamination import drop_contaminated, find_contamination
from keyfold.llm.jaccard import keep_one_of_each, ngram_components
from keyfold.llm.line_dedup import remove_repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


@pytest.fixture(scope="module")
def near_copies(prose, odd_rows):
    """One text with more and more changed words, some exact copies, unrelated texts and odd rows."""
    rows = list(odd_rows)
    base = prose(7, 150).split()
    for k in range(12):
        words = list(base)
        for place in range(k // 2):
            words[(place * 29 + k * 11) % 150] = f"new{k}x{place}"
        rows.append((k, " ".join(words)))
    rows += [(20 + k, " ".join(base).upper()) for k in range(5)]
    rows += [(40 + k, prose(50 + k, 40 + k)) for k in range(10)]
    return rows + [(60, "two words"), (61, "Two  WORDS"), (62, "one")]


def test_components_match_all_pairs(make_docs, near_copies):
    sets = [(i, shingles(t)) for i, t in near_copies]
    root = list(range(len(sets)))

    def find(a: int) -> int:
        while root[a] != a:
            a = root[a]
        return a

    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                root[find(a)] = find(b)
    least: dict[int, int | None] = {}
    for k, (i, _) in enumerate(sets):
        known = least.get(find(k))
        least[find(k)] = i if known is None else known if i is None else min(i, known)
    expected = Counter((i, len(x), least[find(k)]) for k, (i, x) in enumerate(sets))
    found = ngram_components(make_docs(near_copies)).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected


def test_one_of_each_group_stays(make_docs, near_copies):
    docs = make_docs(near_copies)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert {100, 101, 104} <= set(ids)  # without words
    assert ids[102] == 2  # one of the repeated rows, and the other text under the same id
    assert ids[0] == 1 and not ids[1] and not ids[20]
    assert all(ids[40 + k] == 1 for k in range(10))


def test_chains_and_stars_are_components(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, 100 + k) for k in range(1, 20)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(31)}, **{100 + k: 100 for k in range(20)}}


def test_repeated_passages_stay_once(make_docs, odd_rows, prose):
    passage, inline = prose(300, 70), prose(301, 90)
    rows = [r for r in odd_rows if r[0] not in (None, 102)]
    rows += [(k, f"{prose(310 + k, 40)}\n{passage}\n{prose(330 + k, 40)}") for k in range(4)]
    rows += [(10 + k, f"{prose(350 + k, 33)} {inline} {prose(370 + k, 35)}") for k in range(3)]
    rows += [(30, "Short line."), (31, "Short line."), (32, passage)]
    docs = make_docs(rows)
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    found = {r.doc_id: r for r in result.collect()}
    before = dict(rows)
    assert 32 not in found and len(found) == len(rows) - 1
    assert [passage in found[k].text for k in range(4)] == [True, False, False, False]
    assert found[1].text == f"{prose(311, 40)}\n{prose(331, 40)}" and found[1].n_chars == len(found[1].text)
    assert [inline in found[10 + k].text for k in range(3)] == [True, False, False]
    assert len(found[11].text.split()) < len(before[11].split()) - 40  # a chunk at each end may stay
    for i in (0, 10, 30, 31, 100, 101, 103, 104, 105, 106):
        assert found[i].text == before[i]


def test_passages_inside_paragraphs_go_whole(make_docs, prose):
    sentences = prose(500, 52)
    one = prose(501, 55).replace(".", "")
    part = prose(502, 60).replace(".", "")
    short = prose(503, 45).replace(".", "")
    rows, expected = [], {}
    for n, (passage, cut) in enumerate([(sentences, True), (one + ".", True), (part, True), (short, False)]):
        for k in range(6):
            i = 10 * n + k
            before, behind = f"{prose(600 + i, 30)} own{i}", f"own{i} {prose(700 + i, 30)}"
            rows.append((i, f"{before} {passage} {behind}"))
            expected[i] = f"{before} {behind}" if cut and k else rows[-1][1]
    assert {r.doc_id: r.text for r in remove_repeated_passages(make_docs(rows)).collect()} == expected


def without_repeats(rows: list[tuple[int, str]]) -> dict[int, list[str]]:
    """The words that stay, by comparing every 30 words with those of all texts before them."""
    seen, left = set(), {}
    for i, text in sorted(rows):
        words = [(w, k, line) for line, part in enumerate(text.split("\n")) for k, w in enumerate(part.split())]
        repeated = [False] * len(words)
        for k in range(len(words) - 29):
            window = tuple(w for w, _, _ in words[k : k + 30])
            if window in seen:
                repeated[k : k + 30] = [True] * 30
            seen.add(window)
        left[i], k = [], 0
        while k < len(words):
            end = k
            while end < len(words) and repeated[end]:
                end += 1
            borders = any(words[j][1] == 0 or words[j - 1][0][-1] in ".!?" for j in range(k + 1, end))
            if end == k or not (end - k >= 50 or borders):
                end = max(end, k + 1)
                left[i] += [w for w, _, _ in words[k:end]]
            k = end
    return left


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_all_windows(make_docs, seed):
    random = Random(seed)
    words = [f"w{k}" for k in range(60)] + [f"end{k}." for k in range(seed * 5)]

    def some(n: int) -> str:
        return "".join(random.choice(words) + random.choice("      \n") for _ in range(n))

    passages = [some(n) for n in (29, 30, 31, 35, 49, 50, 51, 80, 200)]
    rows = [(k, some(random.randrange(20)) + "".join(random.choice(passages) + some(random.randrange(12)) for _ in range(random.randrange(4)))) for k in range(60)]
    found = {r.doc_id: r.text.split() for r in remove_repeated_passages(make_docs(rows)).collect()}
    expected = without_repeats(rows)
    assert found == {i: expected[i] for i, text in rows if expected[i] or not text.split()}


def test_passages_of_documents_without_id(make_docs, prose):
    passage = prose(900, 60)
    rows = [(None, f"{passage} one"), (None, f"{passage} two"), (None, f"{passage} two"), (5, prose(901, 40))]
    left = Counter(r.text for r in remove_repeated_passages(make_docs(rows)).collect())
    assert left in (
        Counter([rows[0][1], "two", "two", rows[3][1]]),
        Counter(["one", rows[1][1], rows[1][1], rows[3][1]]),
    )
    with pytest.raises(ValueError):
        remove_repeated_passages(make_docs(rows), min_words=5)


def test_contamination_matches_word_windows(spark, make_docs, odd_rows, prose):
    items = [(1, prose(400, 25)), (2, prose(401, 12)), (3, "only four short words"), (4, None), (5, ""), (2, prose(401, 12))]
    cut = " ".join(prose(400, 25).split()[3:14])
    rows = [*odd_rows, (1, f"start {cut.upper()} end"), (2, " ".join(cut.split()[:9])), (3, f"a, {prose(401, 12)}! Only four, short words {cut}"), (4, prose(402, 80))]

    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    expected = Counter()
    for i, text in rows:
        words, hit, ids = pattern.findall((text or "").translate(LOWER)), set(), set()
        for item, item_text in items:
            own = pattern.findall((item_text or "").translate(LOWER))
            n = min(10, len(own))
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
            for k in range(len(words)):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids.add(str(item))
        expected[(i, len(words), len(hit), ",".join(sorted(ids)))] += 1
    docs, benchmark = make_docs(rows), spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in found) == expected
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(i) for i, _ in rows if i not in (1, 3))


def test_contaminated_copies_side_by_side(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(k, text) for k in range(5)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(10 + k, text) for k in range(4)], "item_id long, text string").coalesce(1)
    found = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(docs, items).collect()}
    assert found == {k: (10, ["10", "11", "12", "13"]) for k in range(5)}
    assert drop_contaminated(docs, items).count() == 0


def test_short_items_count_unless_common(spark, make_docs, prose):
    items = spark.createDataFrame([(1, "Who wrote Faust? Goethe"), (None, "Capital of Peru: Lima"), (3, "see above")], "item_id long, text string")
    rows = [(k, f"{prose(800 + k, 20)} see above") for k in range(20)]
    rows += [(30, f"{prose(830, 20)} who wrote Faust? Goethe! {prose(831, 20)}"), (31, "capital of Peru: Lima, see above")]
    assert {r.doc_id for r in drop_contaminated(make_docs(rows), items).collect()} == set(range(20))


def test_empty_tables(spark, make_docs):
    none = make_docs([])
    assert ngram_components(none).count() == 0
    assert keep_one_of_each(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(none, items).count() == 0
    assert drop_contaminated(make_docs([(1, "some words")]), items).count() == 1
