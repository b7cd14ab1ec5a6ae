"""Fill-in-the-middle examples: texts whose middle part is moved to the end.

A model that reads the text before and after a gap first can learn to fill it.  Cuts lie
between words: one match of a repeated group over the whole text keeps the end of
every repetition, which gives the number of words and both cuts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

#: Marks in front of the parts of a changed text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A word with the white space before it, or the white space at the end.  Possessive, so nothing is kept for going back.
_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
_MARK = regex.compile("<[PSM]>")


def move_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Each text with its middle at the end, in ``rate`` of 100 documents.

    Of the changed texts, ``suffix_first`` of 100 begin with the suffix (form spm: suffix, prefix,
    middle), the others with the prefix (psm: prefix, suffix, middle); the rest stay as they are (plain).
    Form and cuts depend on the seed and the doc_id only, so rows with one doc_id are treated
    alike if their texts are; a null doc_id counts as an empty one.  Prefix and middle may be empty.

    Returns a row for each row of ``docs``: doc_id, n (words, white space at the end counted as one), form,
    prefix_chars and middle_chars (code points; null if plain) and text.  A null text is
    empty.  Empty texts and those that hold a mark stay plain.  Further columns of ``docs`` are not read.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_change(i.as_py(), text.as_py() or "", rate, suffix_first, seed) for i, text in zip(*batch.columns, strict=True)]
            names = ["n", "form", "prefix_chars", "middle_chars", "text"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(change, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def _change(doc_id: int | None, text: str, rate: int, suffix_first: int, seed: int) -> tuple:
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, change, order = (int(draw[k : k + 8], 16) for k in range(0, 32, 8))
    ends = [0, *_UNITS.fullmatch(text).ends(1)] if text else [0]
    n = len(ends) - 1
    if not text or change % 100 >= rate or _MARK.search(text):
        return n, "plain", None, None, text
    a, b = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored_text(text: str = "text", form: str = "form") -> F.Column:
    """The text that ``move_middle`` was given, rebuilt from what it returned."""
    parts = F.split(text, "<[PSM]>")
    order = F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(order, F.col(text))
