"""Table history over time: size per day, export windows and replays of exports.

Sizes over time are computed from transitions, never by rebuilding the table
once per day or per run: each key contributes +1 to the kind it enters and -1
to the kind it leaves at the moment its state changes, and a running sum per
kind over the (small) set of days or runs gives the size at each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.dates import day_of, midnight_of
from keyfold.operators.changes import dedupe_changes, version_order

INCREMENTAL = "INCREMENTAL_EXPORT"
FULL = "FULL_EXPORT"
MAX_WINDOW_SECONDS = 24 * 3600


def _transitions(states: DataFrame, keys: list[str], step: str) -> DataFrame:
    """+1/-1 per (step, kind) from one row per key and step with ``alive``, ``kind``."""
    by_key = Window.partitionBy(*keys).orderBy(step)
    with_prev = states.withColumn("prev_alive", F.lag("alive").over(by_key)).withColumn(
        "prev_kind", F.lag("kind").over(by_key)
    )
    enter = with_prev.where(F.col("alive")).select(step, "kind", F.lit(1).alias("delta"))
    leave = with_prev.where(F.coalesce(F.col("prev_alive"), F.lit(False))).select(
        step, F.col("prev_kind").alias("kind"), F.lit(-1).alias("delta")
    )
    return enter.unionByName(leave).groupBy(step, "kind").agg(F.sum("delta").alias("delta"))


def daily_table_size(log: DataFrame, keys: list[str]) -> DataFrame:
    """Live keys per day and entity kind at the end of every day of the log's span.

    Days run from the first to the last UTC day of ``write_ts``.  A kind's count
    holds from a day with changes until its next such day, so the days between
    are filled by expanding each interval rather than by any cross join.
    """
    per_day = log.withColumn("day", day_of("write_ts")).groupBy(*keys, "day").agg(
        F.max_by("NewImage", version_order()).alias("image")
    )
    states = per_day.select(
        *keys,
        "day",
        F.col("image").isNotNull().alias("alive"),
        F.col("image.ENTITY_TYPE").alias("kind"),
    )
    deltas = _transitions(states, keys, "day")
    by_kind = Window.partitionBy("kind").orderBy("day")
    running = deltas.withColumn(
        "live", F.sum("delta").over(by_kind.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("next_day", F.lead("day").over(by_kind))
    last_day = log.agg(F.max(day_of("write_ts"))).scalar()
    until = F.coalesce(F.date_sub("next_day", 1), last_day)
    days = running.select(
        F.explode(F.sequence("day", until)).alias("day"),
        F.col("kind").alias("entity_type"),
        F.col("live").cast("bigint").alias("live"),
    )
    return days.where(F.col("live") > 0)


def export_windows(runs: DataFrame) -> DataFrame:
    """The window each incremental export run covers, with its validity.

    It ends at the run and starts at UTC midnight of the run's day, or at the
    table's earliest restorable time if that is later (NULL is ignored).  Runs
    of one day overlap and the hours after a day's last run are in no window;
    both are kept as they are.  Valid windows are non-empty and at most 24 hours.
    """
    start = F.greatest(midnight_of("run_ts"), F.col("earliest_restorable"))
    # Wall-clock difference; no session time zone (or its daylight saving) enters.
    span = F.timestamp_diff("MICROSECOND", F.col("window_start"), F.col("window_end"))
    return (
        runs.where(F.col("export_type") == INCREMENTAL)
        .select(
            "table_name",
            "run_ts",
            start.alias("window_start"),
            F.col("run_ts").alias("window_end"),
        )
        .withColumn(
            "valid",
            (F.col("window_start") < F.col("window_end"))
            & (span <= F.lit(MAX_WINDOW_SECONDS * 1_000_000)),
        )
    )


def valid_windows(runs: DataFrame, table_name: str) -> DataFrame:
    """Valid incremental windows of one table, with the UTC day they lie in.

    A valid window starts at or after midnight of its run's day and ends at the
    run, so all of it lies in that day; joins to changes use the day as an
    equi-key and the bounds as a filter.
    """
    return (
        export_windows(runs)
        .where((F.col("table_name") == table_name) & F.col("valid"))
        .withColumn("window_day", day_of("window_start"))
    )


def changes_in_windows(log: DataFrame, windows: DataFrame) -> DataFrame:
    """Every (window, change) pair with ``window_start <= write_ts < window_end``."""
    changes = log.withColumn("window_day", day_of("write_ts"))
    cond = (
        (changes["window_day"] == windows["window_day"])
        & (changes["write_ts"] >= windows["window_start"])
        & (changes["write_ts"] < windows["window_end"])
    )
    return changes.join(windows.drop("table_name", "valid"), cond, "inner").drop(
        windows["window_day"]
    )


def incremental_export_records(log: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per valid run and key changed in its window: first old image, last new image."""
    paired = changes_in_windows(log, valid_windows(runs, "CustomerOrder"))
    netted = paired.groupBy("run_ts", "window_start", *keys).agg(
        F.min_by("OldImage", version_order()).alias("OldImage"),
        F.max_by("NewImage", version_order()).alias("NewImage"),
    )
    return netted.where(F.col("OldImage").isNotNull() | F.col("NewImage").isNotNull())


def unexported_changes(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per UTC day, the number of changes that lie in no valid export window."""
    windows = valid_windows(runs, "CustomerOrder")
    changes = dedupe_changes(log.select("seq", "write_ts")).withColumn("window_day", day_of("write_ts"))
    cond = (
        (changes["window_day"] == windows["window_day"])
        & (changes["write_ts"] >= windows["window_start"])
        & (changes["write_ts"] < windows["window_end"])
    )
    missed = changes.join(windows, cond, "left_anti")
    return missed.groupBy(changes["window_day"].alias("day")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def state_after_each_export(records: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Table size by kind after applying each run's netted records in run order.

    ``records`` are the output of :func:`incremental_export_records`; the final
    running sum is over runs, which number a few per day whatever the data size.
    """
    states = records.select(
        *keys,
        "run_ts",
        F.col("NewImage").isNotNull().alias("alive"),
        F.col("NewImage.ENTITY_TYPE").alias("kind"),
    )
    deltas = _transitions(states, keys, "run_ts")
    per_run = deltas.groupBy("run_ts").agg(
        F.sum(F.when(F.col("kind") == "CUSTOMER", F.col("delta")).otherwise(0)).alias("d_c"),
        F.sum(F.when(F.col("kind") == "ORDER", F.col("delta")).otherwise(0)).alias("d_o"),
        F.sum(F.when(F.col("kind") == "ORDER_ITEM", F.col("delta")).otherwise(0)).alias("d_l"),
    )
    all_runs = valid_windows(runs, "CustomerOrder").select("run_ts").distinct()
    timeline = all_runs.join(per_run, "run_ts", "left").na.fill(0, ["d_c", "d_o", "d_l"])
    upto = Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(
        "run_ts",
        F.sum("d_c").over(upto).cast("bigint").alias("customers"),
        F.sum("d_o").over(upto).cast("bigint").alias("orders"),
        F.sum("d_l").over(upto).cast("bigint").alias("lines"),
    )
