from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, id string, key string, spans string"
WORDS = [a + b for a in ("ba", "do", "fi", "ku", "le", "mo", "ra", "su") for b in ("n", "ra", "ti", "lo", "sk", "ve", "me")]


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of a given number of words."""

    def write(seed: int, words: int) -> str:
        draw = random.Random(seed)
        out = [draw.choice(WORDS) + str(draw.randrange(90) if draw.random() < 0.02 else "") for _ in range(words)]
        return " ".join(w + "." if k % 7 == 6 else w for k, w in enumerate(out))

    return write


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns whose names the operators use themselves."""

    def make(rows: list[tuple]):
        full = [(i, t, "en", "s", None if t is None else len(t), 1, "x", "y", "z") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null and empty texts, null and repeated ids, repeated rows, a very long text and one without letters."""
    same = prose(1, 60)
    return [
        (100, None),
        (101, ""),
        (None, same),
        (102, same),
        (102, same),
        (102, "another text under a used id"),
        (103, prose(2, 30_000)),
        (104, " \n\t  \n"),
        (105, "é ß 漢字 🙂 ç!"),
        (106, "..... --- !!!"),
    ]
