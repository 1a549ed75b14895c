"""Popularity rankings and play aggregates: overall, by week, by location and by hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import utc_time, utc_week
from starloom.music.matching import RECORDING_KEY, deduplicate_catalog
from starloom.music.plays import SONG_KEY, filter_plays
from starloom.operators.joins import lookup, salted_lookup
from starloom.operators.ranking import first_per_key, top_per_key
from starloom.workspace import materialize


def top_songs(events: DataFrame, catalog: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most-played catalogue songs, with play and distinct listener counts.

    Each play is attributed to its lowest matching song id. Plays are counted first, which needs
    only a small shuffle; distinct listeners are then counted only for the top songs.
    """
    plays = filter_plays(events, *RECORDING_KEY)
    song_ids = deduplicate_catalog(catalog).drop("artist_id")
    rank_order = [F.desc("plays"), "song_id"]
    chart = materialize(
        lookup(plays.groupBy(*RECORDING_KEY).count(), song_ids, RECORDING_KEY, "inner")
        .groupBy("song_id")
        .agg(F.sum("count").alias("plays"))
        .orderBy(*rank_order)
        .limit(top_n)
        .withColumn("chart_position", F.row_number().over(Window.orderBy(*rank_order))),
        "chart",
    )

    # Materialize the top recordings so that Spark knows their size and can broadcast them.
    top_recordings = materialize(
        song_ids.join(chart, "song_id", "semi"), "charted-recordings"
    )
    listener_counts = (
        salted_lookup(plays, top_recordings, RECORDING_KEY, "inner")
        .groupBy("song_id")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    catalog_records = catalog.select("song_id", "title", "artist_name", "record_no")
    song_names = first_per_key(
        catalog_records.join(chart, "song_id", "semi"), ["song_id"], ["record_no"]
    )
    return (
        chart.join(song_names, "song_id")
        .join(listener_counts, "song_id")
        .select(
            "song_id", "chart_position", "title", "artist_name", "plays", "listeners"
        )
    )


def build_weekly_chart(events: DataFrame, top_n: int = 40) -> DataFrame:
    """Return each week's top songs by distinct listeners, with their previous week's position."""
    weekly_counts = (
        filter_plays(events, "ts", *SONG_KEY)
        .groupBy(utc_week("ts").alias("week_start"), *SONG_KEY)
        .agg(
            F.count_distinct("user_id").alias("listeners"), F.count("*").alias("plays")
        )
    )
    rank_order = [F.desc("listeners"), F.desc("plays"), *SONG_KEY]
    chart = top_per_key(
        weekly_counts, ["week_start"], rank_order, top_n, "chart_position"
    )
    previous_week_window = (
        Window.partitionBy(*SONG_KEY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return chart.select(
        "week_start",
        "chart_position",
        *SONG_KEY,
        "listeners",
        "plays",
        F.max("chart_position").over(previous_week_window).alias("previous_position"),
    )


def rank_artists_by_location(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's most-played artists. ``lift`` is local share over overall share."""
    play_counts = materialize(
        filter_plays(events, "location", "artist")
        .groupBy("location", "artist")
        .agg(F.count("*").alias("plays")),
        "local-plays",
    )
    chart = top_per_key(
        play_counts, ["location"], [F.desc("plays"), "artist"], top_n, "chart_position"
    )
    for key in ("location", "artist"):
        totals = play_counts.groupBy(key).agg(F.sum("plays").alias(f"{key}_plays"))
        chart = lookup(chart, totals, [key], "inner")
    local_share = F.col("plays") / F.col("location_plays")
    overall_share = F.col("artist_plays") / play_counts.agg(F.sum("plays")).scalar()
    return chart.select(
        "location",
        "chart_position",
        "artist",
        "plays",
        local_share.alias("share"),
        (local_share / overall_share).alias("lift"),
    )


def build_time_cube(events: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and listening time by level, weekday (Sunday is 1) and hour.

    Includes every subtotal. ``rolled_up`` is the grouping id bitmask (level = 4, weekday = 2,
    hour = 1), which distinguishes a subtotal from a null level.
    """
    start_time = utc_time("ts")
    # The cube expands each row into eight, so pre-aggregate to one row per listener and cell.
    per_listener = (
        filter_plays(events, "ts")
        .groupBy(
            "level",
            F.dayofweek(start_time).alias("weekday"),
            F.hour(start_time).alias("hour"),
            "user_id",
        )
        .agg(F.count("*").alias("plays"), F.sum("length").alias("length"))
    )
    return (
        per_listener.cube("level", "weekday", "hour")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.expr("coalesce(sum(length), 0D) AS total_length"),
        )
        .select(
            "rolled_up",
            "level",
            "weekday",
            "hour",
            "plays",
            "listeners",
            "total_length",
        )
    )
