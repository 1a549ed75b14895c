"""Streaming aggregations of listening activity: by hour, and by gap-based session ("spell").

The tables are partitioned by week, and a micro-batch reads and rewrites only the partitions that
it can affect.
"""

from bisect import bisect, bisect_left
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.times import HOUR_MS, MINUTE_MS, utc_time, utc_week
from starloom.music.plays import filter_plays
from starloom.operators.joins import lookup, prefilter_by_batch_keys
from starloom.operators.rows import filter_not_null, union_all
from starloom.streaming.runner import MicroBatch, Schedule, for_each_log_batch
from starloom.tables.loads import add_to_totals, unseen
from starloom.tables.spec import TableSpec
from starloom.tables.table import Table
from starloom.tables.warehouse import Warehouse
from starloom.workspace import cached, materialize

_LONGEST_SPELL = "longest_spell_days"
_HOUR = {"hour_start": "timestamp_ntz", "level": "string"}

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    {
        **_HOUR,
        "plays": "bigint",
        "listeners": "bigint",
        "total_length": "double",
        "week": "date",
    },
    key=tuple(_HOUR),
    nullable_key=True,
    partition_by=("week",),
)
HOURLY_LISTENERS = TableSpec(
    "hourly_listeners",
    {**_HOUR, "user_id": "bigint", "week": "date"},
    key=(*_HOUR, "user_id"),
    nullable_key=True,
    partition_by=("week",),
)
SPELLS = TableSpec(
    "listening_spells",
    {
        "user_id": "bigint",
        "first_play": "timestamp_ntz",
        "last_play": "timestamp_ntz",
        "plays": "bigint",
        "end_week": "date",
    },
    key=("user_id", "first_play"),
    partition_by=("end_week",),
)


def count_hourly_plays(
    events: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Maintain play counts, exact distinct listener counts and listening time per hour and level.

    A second table tracks which users have already been counted in each hour.
    """
    totals = warehouse.table(HOURLY_PLAYS)
    seen_listeners = warehouse.table(HOURLY_LISTENERS)

    def prepare_plays(events: DataFrame) -> DataFrame:
        hour = utc_time("ts", HOUR_MS).alias("hour_start")
        week = utc_week("ts").alias("week")
        return filter_plays(events, "ts").select(
            hour, "level", "user_id", week, "length"
        )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(seen_listeners):
            return
        user_totals = batch.rows.groupBy(*HOURLY_LISTENERS.columns).agg(
            F.count("*").alias("plays"), F.sum("length").alias("total_length")
        )
        with cached(user_totals):
            listeners = filter_not_null(user_totals, "user_id").drop(
                "plays", "total_length"
            )
            new_listeners = materialize(unseen(seen_listeners, listeners), "newcomers")
            # Write totals first: until the listeners are stored, a replay finds the same new ones.
            if batch.is_new_to(totals):
                deltas = union_all(
                    [user_totals, new_listeners.withColumn("listeners", F.lit(1))]
                )
                add_to_totals(totals, deltas, marks=batch.marks)
            seen_listeners.append(new_listeners, marks=batch.marks)
        seen_listeners.compact_if_scattered()

    return for_each_log_batch(events, prepare_plays, warehouse, schedule, process_batch)


def track_spells(
    events: DataFrame, warehouse: Warehouse, schedule: Schedule, pause_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each user's plays, ending a session after a gap of more than ``pause_minutes``.

    Open sessions are stored too, and a late play may merge two stored sessions into one.
    """
    table = warehouse.table(SPELLS)
    pause_ms = pause_minutes * MINUTE_MS

    def prepare_plays(events: DataFrame) -> DataFrame:
        return filter_plays(events, "user_id", "ts").select("user_id", "ts")

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            intervals = materialize(_stretches(batch.rows, pause_ms), "stretches")
            _merge_intervals_into_table(table, intervals, pause_minutes, batch)
        table.compact_if_scattered()

    return for_each_log_batch(events, prepare_plays, warehouse, schedule, process_batch)


def _merge_intervals_into_table(
    table: Table, intervals: DataFrame, pause_minutes: int, batch: MicroBatch
) -> None:
    """Merge intervals into the table, rewriting only partitions that hold a superseded session."""
    users = intervals.select("user_id").distinct()
    stored_sessions = prefilter_by_batch_keys(
        table.read(_candidate_weeks(table, intervals, pause_minutes)),
        users,
        ["user_id"],
    )
    candidates = lookup(stored_sessions, users, ["user_id"], "semi")
    merged = materialize(
        _merge_nearby_intervals(union_all([candidates, intervals]), pause_minutes),
        "spells",
    )

    superseded = merged.select("user_id", F.inline("absorbed"))
    affected_weeks = table.touched_by(superseded)
    max_session_days = (
        merged.agg(F.max(F.date_diff("last_play", "first_play"))).first()[0] or 0
    )
    markers = {
        **batch.marks,
        _LONGEST_SPELL: max(max_session_days, table.mark(_LONGEST_SPELL, 0)),
    }
    unchanged = lookup(
        table.read(affected_weeks), superseded.select(*SPELLS.key), SPELLS.key, "anti"
    )
    table.replace(
        union_all([unchanged, merged]), partitions=affected_weeks, marks=markers
    )


def _candidate_weeks(
    table: Table, intervals: DataFrame, pause_minutes: int
) -> set[str]:
    """Return the week partitions that may hold a session within the session gap of an interval."""
    days = sorted(
        day for (day,) in intervals.selectExpr("date(first_play)").distinct().collect()
    )
    # The margin covers the session gap plus an interval, which is at most one gap long.
    margin = timedelta(days=2 * pause_minutes // (24 * 60) + 1)
    max_session_length = timedelta(days=table.mark(_LONGEST_SPELL, 0))

    def is_candidate(week: date) -> bool:
        start = week - max_session_length - margin
        end = week + timedelta(days=6) + margin
        return bisect_left(days, start) < bisect(days, end)

    return {
        name
        for name in table.partitions()
        if is_candidate(date.fromisoformat(name.split("=")[1]))
    }


def _stretches(plays: DataFrame, pause_ms: int) -> DataFrame:
    """Pre-aggregate plays into one interval per user and time bucket of ``pause_ms``.

    Plays in the same bucket always share a session, so they are reduced before the shuffle. That
    bounds a user's row count by the time range rather than by their number of plays.
    """
    return (
        plays.groupBy("user_id", F.floor(F.col("ts") / pause_ms).alias("slot"))
        .agg(
            utc_time(F.min("ts")).alias("first_play"),
            utc_time(F.max("ts")).alias("last_play"),
            F.count("*").alias("plays"),
        )
        .drop("slot")
    )


def _merge_nearby_intervals(intervals: DataFrame, pause_minutes: int) -> DataFrame:
    """Merge each user's new intervals and stored sessions that are at most ``pause_minutes`` apart.

    Return only sessions with a new interval. ``absorbed`` lists the stored sessions each replaces.
    """
    stored_session = F.when(F.isnotnull("end_week"), F.struct("first_play", "end_week"))
    user_window = Window.partitionBy("user_id").orderBy("first_play", "last_play")
    previous_end = F.max("last_play").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_gap = F.expr(f"INTERVAL {pause_minutes} MINUTES")
    return (
        intervals.withColumn(
            "after_pause", F.col("first_play") > previous_end + session_gap
        )
        .withColumn("spell", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.sum("plays").alias("plays"),
            F.collect_list(stored_session).alias("absorbed"),
            F.expr("any(end_week IS NULL) AS is_new"),
        )
        .filter("is_new")
        .withColumn("end_week", F.trunc("last_play", "week"))
    )
