"""Keyed-table writes, change capture and table history.

A change log holds one record per change of one key: key columns, ``write_ts``,
``seq`` (orders changes with equal ``write_ts``), ``OldImage`` and
``NewImage``.  An insert has no old image, an update both, a delete no new
image.  Records may be delivered twice (same ``seq``) or late; every operator
here orders versions by ``(write_ts, seq)`` and never by storage order.

Latest-version questions are answered with ``max_by`` / ``min_by`` grouped by
key: the aggregate is computed partially on each map task (one candidate per
key and task crosses the shuffle), is idempotent under redelivered copies and
needs no sort of a key's whole history.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.dates import as_instant, wall_clock_literal
from keyfold.operators.asof import neighbours
from keyfold.schemas import ITEM_ROW

VERSION = "_version"


def version_order(ts: str = "write_ts", seq: str = "seq") -> Column:
    """The order of a key's versions: ``struct(write_ts, seq)``."""
    return F.struct(F.col(ts).alias("write_ts"), F.col(seq).alias("seq"))


def dedupe_changes(log: DataFrame) -> DataFrame:
    """Each change once: rows with equal ``seq`` are identical copies of one change.

    Because copies are whole-row identical, a row-level ``distinct`` removes
    them; it runs as a hash aggregate with map-side combining, where keeping
    the first row per ``seq`` would need a sort-based aggregate.
    """
    return log.distinct()


def _until(log: DataFrame, at: _dt.datetime | str | None) -> DataFrame:
    at = as_instant(at)
    if at is None:
        return log
    return log.where(F.col("write_ts") <= wall_clock_literal(at))


def last_versions(
    log: DataFrame, keys: Sequence[str], at: _dt.datetime | str | None = None
) -> DataFrame:
    """Per key, the NewImage of its last change at or before ``at`` (NULL for a delete)."""
    return (
        _until(log, at)
        .groupBy(*keys)
        .agg(F.max_by(F.col("NewImage"), version_order()).alias("image"))
    )


def state_as_of(
    log: DataFrame,
    keys: Sequence[str],
    at: _dt.datetime | str | None = None,
    base: DataFrame | None = None,
    base_keys: Sequence[str] | None = None,
) -> DataFrame:
    """The table at instant ``at``: last version per key, deleted keys gone.

    ``base`` is a snapshot taken before every log record (flat rows); its rows
    sort before any change of their key.  Copies, storage order and lateness do
    not matter.  Deletes are dropped only after the last version is chosen.
    """
    versions = _until(log, at).select(
        *[F.col(k) for k in keys], version_order().alias(VERSION), F.col("NewImage").alias("image")
    )
    if base is not None:
        base_keys = list(base_keys or keys)
        image = F.struct(*[F.col(c) for c in base.columns])
        start = F.struct(
            F.lit(None).cast("timestamp_ntz").alias("write_ts"), F.lit(None).cast("bigint").alias("seq")
        )
        versions = versions.unionByName(
            base.select(
                *[F.col(b).alias(k) for b, k in zip(base_keys, keys)],
                start.alias(VERSION),
                image.cast(log.schema["NewImage"].dataType).alias("image"),
            )
        )
    latest = versions.groupBy(*keys).agg(F.max_by("image", VERSION).alias("image"))
    return latest.where(F.col("image").isNotNull()).select("image.*")


def net_changes(
    changes: DataFrame,
    keys: Sequence[str],
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
) -> DataFrame:
    """One record per key changed in ``[start, end)``: first old image, last new image.

    Keys created and deleted inside the window (both images NULL) give none.
    """
    window = changes
    if start is not None:
        window = window.where(F.col("write_ts") >= wall_clock_literal(start))
    if end is not None:
        window = window.where(F.col("write_ts") < wall_clock_literal(end))
    netted = window.groupBy(*keys).agg(
        F.min_by("OldImage", version_order()).alias("OldImage"),
        F.max_by("NewImage", version_order()).alias("NewImage"),
    )
    return netted.where(F.col("OldImage").isNotNull() | F.col("NewImage").isNotNull())


def compact_change_log(log: DataFrame, keys: Sequence[str], cutoff) -> DataFrame:
    """Replace each key's history up to ``cutoff`` by one insert of its state then.

    Keys whose last change by the cut-off is a delete keep no early record.
    Later records are kept, each ``seq`` once.  For every instant at or after
    the cut-off, the state rebuilt from the result equals that of the input.
    """
    cut = wall_clock_literal(cutoff)
    early = log.where(F.col("write_ts") <= cut)
    last = early.groupBy(*keys).agg(
        F.max_by(F.struct("write_ts", "seq", "NewImage"), version_order()).alias("last")
    )
    folded = last.where(F.col("last.NewImage").isNotNull()).select(
        *keys,
        F.col("last.write_ts").alias("write_ts"),
        F.col("last.seq").alias("seq"),
        F.lit(None).cast(log.schema["OldImage"].dataType).alias("OldImage"),
        F.col("last.NewImage").alias("NewImage"),
    )
    later = dedupe_changes(log.where(F.col("write_ts") > cut))
    return folded.unionByName(later.select(*folded.columns))


# -- writes against a keyed table (set-at-a-time) ----------------------------------


def put_rows(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows, or replace the whole row of an existing key."""
    return table.join(rows.select(*keys).distinct(), list(keys), "left_anti").unionByName(rows)


def update_rows(
    table: DataFrame, patch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` from the patch (NULL included) and keep the rest; missing keys are created."""
    t, p = table.alias("t"), patch.alias("p")
    cond = [F.col(f"t.{k}") == F.col(f"p.{k}") for k in keys]
    joined = t.join(p, cond, "full_outer")
    in_patch = F.coalesce(*[F.col(f"p.{k}").isNotNull() for k in keys])
    out = []
    for c in table.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"p.{c}")).alias(c))
        elif c in columns:
            out.append(F.when(in_patch, F.col(f"p.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def delete_rows(table: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows by key; a missing key is a no-op."""
    return table.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")


# -- catalog write requests --------------------------------------------------------


def item_image(id_col: str = "item_id") -> Column:
    """The catalog row a PUT or UPDATE leaves: the request's whole attribute set."""
    return F.struct(
        F.col(id_col).alias("itemId"),
        F.col("category").alias("category"),
        F.col("name").alias("name"),
        F.col("price").cast("decimal(10,2)").alias("price"),
    )


def apply_item_writes(writes: DataFrame) -> DataFrame:
    """The Item table after applying every write per item in ``(write_ts, seq)`` order.

    PUT and UPDATE both set every non-key attribute, so an item's final row is
    decided by its last write alone: a DELETE removes it, anything else leaves
    that write's attributes.
    """
    last = writes.groupBy("item_id").agg(
        F.max_by(F.struct(F.col("op").alias("op"), item_image().alias("row")), version_order()).alias(
            "last"
        )
    )
    return last.where(F.col("last.op") != F.lit("DELETE")).select("last.row.*")


def capture_item_changes(writes: DataFrame) -> DataFrame:
    """Change records with the item's image before and after each write.

    Before an item's first write it is absent if that write is a PUT, otherwise
    present with only its id.  The old image of any later write is the new
    image its predecessor left (NULL after a delete), so the previous write's
    new image gives it.  A DELETE of an absent item yields no record.  The
    predecessor lookup is skew-tolerant (see :func:`keyfold.operators.asof.neighbours`).
    """
    once = dedupe_changes(writes)
    new_image = F.when(F.col("op") == F.lit("DELETE"), F.lit(None).cast(ITEM_ROW)).otherwise(
        item_image()
    )
    staged = once.select("item_id", "write_ts", "seq", "op", new_image.alias("NewImage"))
    with_prev = neighbours(staged, "item_id", "write_ts", ["seq"], F.col("NewImage"))
    id_only = F.struct(
        F.col("item_id").alias("itemId"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("decimal(10,2)").alias("price"),
    )
    old_image = (
        F.when(F.col("has_prev"), F.col("prev_value"))
        .when(F.col("op") == F.lit("PUT"), F.lit(None).cast(ITEM_ROW))
        .otherwise(id_only)
    )
    records = with_prev.select(
        "item_id", "write_ts", "seq", "op", old_image.alias("OldImage"), "NewImage"
    )
    return records.where(~((F.col("op") == F.lit("DELETE")) & F.col("OldImage").isNull())).drop(
        "op"
    )


def validity_intervals(
    records: DataFrame, keys: Sequence[str], value_cols: Sequence[Column]
) -> DataFrame:
    """Versions as intervals: each record with a NewImage starts one.

    ``valid_to`` is the write time of the key's next record (NULL if none); a
    delete ends the version before it and starts none.  The next record is
    found per (key, day) with day-boundary hand-over, so a hot key's history
    is never sorted in one task.
    """
    key = keys[0] if len(keys) == 1 else "_key"
    staged = records if len(keys) == 1 else records.withColumn("_key", F.struct(*keys))
    nxt = neighbours(staged, key, "write_ts", ["seq"], F.col("write_ts"))
    return nxt.where(F.col("NewImage").isNotNull()).select(
        *keys,
        "seq",
        *value_cols,
        F.col("write_ts").alias("valid_from"),
        F.col("next_value").alias("valid_to"),
    )
