"""Personal data in text: fixed rules, and contexts that are learned from what the rules find.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers.  These
are the seeds.  The two words before a finding are its pattern ("reach me", "account no").
Patterns and the identifiers that they introduce form a graph.  A pattern is
trusted if most of the identifiers it introduces are known and several of them differ;
what trusted patterns introduce becomes known in turn, and the patterns are scored again.
All of it is SQL functions, joins and grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from keyfold.llm.tables import small_side, stored, text_key

KINDS = ("email", "ip", "card", "phone")
_SPAN = "struct<start: int, end: int, kind: string>"
_MATCH = "struct<start: int, end: int, value: string, before: string>"

# Matches begin where the leftmost ones do: at the start of a run, or where the last match ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{15}", "phone": r"\+[0-9]"}
_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: What patterns may introduce: a run without white space that holds a digit or @.
_IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"


def find_personal_data(docs: DataFrame, rounds: int = 2, precision: float = 0.6, support: int = 4) -> DataFrame:
    """Every piece of personal data in each document, in whole texts.

    ``rounds`` times, patterns are trusted that introduce at least ``support``
    different known identifiers of a kind and for which these are at least the share
    ``precision`` of all that they introduce.

    Returns one row for each row of ``docs``: doc_id, text_key, rules and spans.  Both are
    arrays of start, end (code points, end exclusive) and kind: what the rules
    find, by kind in the order of KINDS and then by start, and all findings in the
    same order.  Null and empty texts have none.  Further columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    seeds = F.concat(*[_rule(text, kind) for kind in KINDS])
    found = docs.select("doc_id", text_key().alias("text_key"), seeds.alias("seeds"), _identifiers(text).alias("others"))
    found = stored(found)
    learned = _learn(found, rounds, precision, support)
    same = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    rules = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    both = F.concat(rules, F.coalesce(F.col("added"), F.array().cast(f"array<{_SPAN}>")))
    ordered = F.concat(*[F.array_sort(F.filter(both, _of_kind(kind))) for kind in KINDS])
    return found.join(learned, same, "left").select("doc_id", "text_key", rules.alias("rules"), ordered.alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def _matches(text: F.Column, pattern: str, hint: str) -> F.Column:
    """Start, end and value of each match, and the text before it: the gaps between matches tell where they are.

    Only texts with a match of ``hint``, a pattern that is quick to look for, are searched.
    """
    none = F.array().cast(f"array<{_MATCH}>")
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.zip_with(values, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def add(state: F.Column, part: F.Column) -> F.Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        match = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["gap"], F.lit(60)).alias("before"))
        after = F.struct(end.alias("at"), F.array_append(state["out"], match).alias("out"))
        return F.when(part["value"].isNotNull(), after).otherwise(state)  # the last gap has no match behind it

    def add_block(state: F.Column, block: F.Column) -> F.Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("out")), add)
        return F.struct(inner["at"].alias("at"), F.array_append(state["out"], inner["out"]).alias("out"))

    def walk(all_parts: F.Column) -> F.Column:
        # Appending copies a list.  In blocks of about the root of their number, many matches cost little more than few.
        size = F.ceil(F.sqrt(F.size(all_parts) + 1)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.slice(all_parts, k * size + 1, size))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_MATCH}>>").alias("out"))
        return F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["out"]))

    found = F.get(F.transform(F.array(parts), walk), F.lit(0))  # a lambda's argument is worked out once
    return F.when(text.rlike(hint), found).otherwise(none)


def _rule(text: F.Column, kind: str) -> F.Column:
    """The rule's findings of a kind with value and pattern; a match that breaks the rule's limits is dropped."""

    def holds(match: F.Column) -> F.Column:
        digits = F.regexp_replace(match["value"], "[^0-9]", "")
        if kind == "ip":
            return match["value"].rlike(rf"^{_UP_TO_255}(\.{_UP_TO_255}){{3}}$")
        if kind == "card":
            return _luhn(digits)
        return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)

    def named(match: F.Column) -> F.Column:
        return F.struct(match["start"].alias("start"), match["end"].alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value"), _pattern(match).alias("pattern"))

    return F.transform(F.filter(_matches(text, _PATTERNS[kind], _HINTS[kind]), holds), named)


def _luhn(digits: F.Column) -> F.Column:
    """Whether the check digit of a number is right: from the end, every second digit counts twice."""
    backwards = F.reverse(digits)

    def add(total: F.Column, k: F.Column) -> F.Column:
        digit = F.substring(backwards, k, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(k % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _pattern(match: F.Column) -> F.Column:
    """The two words before a match in lower case; empty where there are fewer."""
    return F.lower(F.regexp_extract(match["before"], r"(\S+\s+\S+)\s*$", 1))


def _identifiers(text: F.Column) -> F.Column:
    """Strings of at least six characters with a digit or @, without signs at their end, and their patterns."""

    def trimmed(match: F.Column) -> F.Column:
        value = F.regexp_replace(match["value"], r"[^\p{L}\p{N}]+$", "")
        return F.struct(match["start"].alias("start"), (match["start"] + F.length(value)).alias("end"), value.alias("value"), _pattern(match).alias("pattern"))

    return F.filter(F.transform(_matches(text, _IDENTIFIER, "[0-9@]"), trimmed), lambda m: (F.length(m["value"]) >= 6) & (m["pattern"] != ""))


def _apart(found: DataFrame) -> DataFrame:
    """The strings of ``others`` that no seed overlaps, a row each: the seeds before and behind each are found in one walk over its document."""
    plain = found.where("size(seeds) = 0").select("id", "key", F.explode("others").alias("o")).select("id", "key", "o.*")
    mixed = found.where("size(seeds) > 0")
    spans = [mixed.select("id", "key", F.explode(c).alias("o"), F.lit(c == "seeds").alias("seed")).select("id", "key", "seed", "o.start", "o.end", "o.value", "o.pattern") for c in ("seeds", "others")]
    by_document = Window.partitionBy("id", "key")
    before = by_document.orderBy("start", F.desc("seed")).rowsBetween(Window.unboundedPreceding, -1)
    behind = by_document.orderBy(F.desc("start"), "seed").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.max(F.when(F.col("seed"), F.col("end"))).over(before)
    starts = F.min(F.when(F.col("seed"), F.col("start"))).over(behind)
    spans = spans[0].unionByName(spans[1]).withColumns({"last_end": ends, "next_start": starts})
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", F.col("end")) >= F.col("end"))
    return plain.unionByName(spans.where(~F.col("seed") & free).select(plain.columns))


def _learn(found: DataFrame, rounds: int, precision: float, support: int) -> DataFrame:
    """What trusted patterns introduce beside the seeds: id, key and added, an array of spans."""
    seeds = found.select(F.explode("seeds").alias("s")).select("s.kind", "s.value", "s.pattern").where("pattern <> ''")
    others = stored(_apart(found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "seeds", "others")))
    mentions = stored(seeds.select("pattern", "value").union(others.select("pattern", "value")).distinct())
    introduced = mentions.groupBy("pattern").agg(F.count("*").alias("all"))
    known = stored(seeds.select("value", "kind").distinct())
    for _ in range(rounds):
        scored = mentions.join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("n")).where(F.col("n") >= support)
        trusted = scored.join(introduced, "pattern").where(F.col("n") >= precision * F.col("all"))
        new = mentions.join(trusted, "pattern").join(known, "value", "left_anti")
        best = new.groupBy("value").agg(F.max_by("kind", F.struct("n", "kind")).alias("kind"))
        known = stored(known.union(best.select("value", "kind")))
    learned = others.join(known, "value").groupBy("id", "key", "start", "end").agg(F.min("kind").alias("kind"))
    spans = learned.groupBy("id", "key").agg(F.collect_set(F.struct("start", "end", "kind")).alias("added"))
    return small_side(stored(spans), 100_000)
