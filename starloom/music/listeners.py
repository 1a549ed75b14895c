"""Reports on listener activity, subscriptions and retention.

Shared accounts can heavily skew plays by user. Windows partitioned by user therefore run only after
plays are aggregated to days or weeks, or else go through ``starloom.operators.ordered``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import HOUR_MS, utc_date, utc_time, utc_week
from starloom.music.plays import SONG_KEY, filter_plays, cast_user_id
from starloom.operators.joins import salted_lookup
from starloom.operators.ordered import ordered_groups
from starloom.operators.rows import filter_not_null
from starloom.workspace import materialize

UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"


def summarize_listeners(events: DataFrame) -> DataFrame:
    """Return each listener's activity, distinct song count, top artist and longest daily streak."""
    plays = filter_plays(events, "user_id", "ts")
    play_stats = plays.groupBy("user_id").agg(
        F.count("*").alias("plays"),
        F.count_distinct("session_id").alias("sessions"),
        utc_time(F.min("ts")).alias("first_play"),
        utc_time(F.max("ts")).alias("last_play"),
    )
    return (
        play_stats.join(_summarize_preferences(plays), "user_id", "left")
        .join(_compute_streaks(plays), "user_id")
        .fillna({"songs": 0})
        .select(
            "user_id",
            "plays",
            "sessions",
            "songs",
            "first_play",
            "last_play",
            "active_days",
            "longest_streak",
            "top_artist",
        )
    )


def _summarize_preferences(plays: DataFrame) -> DataFrame:
    artist_col, song_col = SONG_KEY
    return (
        filter_not_null(plays, artist_col)
        .groupBy("user_id", artist_col)
        .agg(F.count("*").alias("plays"), F.count_distinct(song_col).alias("songs"))
        .groupBy("user_id")
        .agg(
            F.sum("songs").alias("songs"),
            F.min_by(artist_col, F.struct(F.negative("plays"), artist_col)).alias(
                "top_artist"
            ),
        )
    )


def _compute_streaks(plays: DataFrame) -> DataFrame:
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    return (
        _get_listening_days(plays)
        .withColumn("run", F.date_sub("day", row_number))
        .groupBy("user_id", "run")
        .count()
        .groupBy("user_id")
        .agg(
            F.expr("int(sum(count)) AS active_days"),
            F.expr("int(max(count)) AS longest_streak"),
        )
    )


def _get_listening_days(plays: DataFrame) -> DataFrame:
    return plays.select("user_id", utc_date("ts").alias("day")).distinct()


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, in event time.

    A period is valid from its first play until the first play of the next period. The current
    period has a null ``valid_to``.
    """
    plays = filter_plays(events, "user_id", "ts", "level").select(
        "user_id", "ts", "record_no", "level"
    )
    plays_with_period = (
        ordered_groups(plays, ["user_id"], ["ts", "record_no"])
        .with_previous(previous_level="level")
        .with_running_total("period_no", F.expr("IF(level <=> previous_level, 0, 1)"))
        .rows()
    )
    # Emit each play twice: for its own period, and as a candidate end time for the previous one.
    period_rows = plays_with_period.selectExpr(
        "user_id",
        "stack(2, int(period_no), level, ts, NULL, int(period_no - 1), NULL, NULL, ts)"
        " AS (period_no, level, ts, later_ts)",
    )
    return (
        period_rows.filter("period_no > 0")
        .groupBy("user_id", "period_no")
        .agg(
            F.max("level").alias("level"),
            utc_time(F.min("ts")).alias("valid_from"),
            utc_time(F.min("later_ts")).alias("valid_to"),
            F.count("ts").alias("plays"),
        )
    )


def count_active_listeners(
    events: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Count distinct listeners for each day with plays, and for rolling windows ending on that day.

    Each listening day is expanded to the dates before the user's next one. A user then appears at
    most once per date, via their latest listening day, so sums can replace distinct counts.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    expanded_days = (
        _get_listening_days(filter_plays(events, "user_id", "ts"))
        .withColumn(
            "covers",
            F.least(F.datediff(next_active_day, "day"), F.lit(max(window_days))),
        )
        .groupBy("day", "covers")
        .count()
        .selectExpr("day", "count", "explode(sequence(0, covers - 1)) AS days_since")
    )
    count_exprs = (
        F.expr(f"sum(IF(days_since < {days}, count, 0)) AS listeners_{days}d")
        for days in (1, *window_days)
    )
    daily_counts = expanded_days.groupBy(
        F.date_add("day", "days_since").alias("play_date")
    ).agg(*count_exprs)
    return daily_counts.filter("listeners_1d > 0")


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts, defined by the week of their first play."""
    user_weeks = filter_plays(events, "user_id", "ts").select(
        "user_id", utc_week("ts").alias("week")
    )
    cohort_counts = (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) / 7) AS weeks_later")
        )
        .agg(F.count("*").alias("listeners"))
    )
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("listeners").over(Window.partitionBy("cohort_week"))
    return cohort_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.expr("listeners / cohort_size")
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count the users reaching each upgrade funnel step, by week of their first free play.

    The steps are viewing the upgrade page, submitting an upgrade and playing as a paid user. Each
    is the user's earliest matching event at or after the previous step, in any session.
    """
    # A user reaches the last step if and only if their latest paid play is at or after submission.
    users = (
        filter_plays(events, "user_id", "ts")
        .groupBy("user_id")
        .agg(
            F.expr("min(ts) FILTER (WHERE level = 'free') AS entered"),
            F.expr("max(ts) FILTER (WHERE level = 'paid') AS last_paid"),
        )
    )
    users = materialize(filter_not_null(users, "entered"), "funnel-entries")
    page_views = cast_user_id(events).select("user_id", "page", "ts")
    for page, previous_step, step in (
        (UPGRADE_PAGE, "entered", "viewed"),
        (SUBMIT_UPGRADE_PAGE, "viewed", "submitted"),
    ):
        step_times = (
            salted_lookup(
                page_views.filter(F.col("page") == page), users, ["user_id"], "inner"
            )
            .filter(f"ts >= {previous_step}")
            .groupBy("user_id")
            .agg(F.min("ts").alias(step))
        )
        users = users.join(step_times, "user_id", "left")
    return users.groupBy(utc_week("entered").alias("entry_week")).agg(
        F.count("*").alias("entered"),
        F.count("viewed").alias("viewed"),
        F.count("submitted").alias("submitted"),
        F.expr("count_if(last_paid >= submitted) AS played_paid"),
        F.expr(f"avg(submitted - entered) / {HOUR_MS} AS mean_hours_to_submit"),
    )
