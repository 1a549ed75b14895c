"""Predict the probability that a free user submits an upgrade within the next period.

The model is trained on the features of users who were on the free tier one period ago, labelled by
whether they have upgraded since. It then scores the users currently on the free tier.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import DAY_MS
from starloom.music.listeners import SUBMIT_UPGRADE_PAGE, UPGRADE_PAGE
from starloom.music.plays import cast_user_id
from starloom.operators.rows import filter_not_null
from starloom.workspace import materialize

# Counts cover one period and rates cover the user's full history, so features stay comparable
# regardless of how much history the log holds.
_FEATURES = {
    "activity": "ln(1 + recent_events)",
    "visits": "ln(1 + recent_sessions)",
    "interest": "ln(1 + recent_views)",
    "interest_rate": "sqrt(views / (free_events + 20))",
    "absence": "ln(1 + least(idle_days, period_days))",
}
_REG_PARAM = 0.02


def predict_upgrade_probabilities(
    events: DataFrame, as_of_ms: int, period_days: int = 31
) -> DataFrame:
    """Predict each free user's upgrade ``probability`` at ``as_of_ms``, using only earlier events."""
    history = filter_not_null(cast_user_id(events), "user_id").filter(
        F.col("ts") < as_of_ms
    )
    training_data = _build_free_user_features(
        history, as_of_ms - period_days * DAY_MS, period_days
    )
    training_data = materialize(training_data, "upgrade-examples")
    scoring_data = _build_free_user_features(history, as_of_ms, period_days)

    num_examples, num_upgraded = training_data.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_upgraded in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (num_upgraded + 1) / (num_examples + 2)
        return scoring_data.select("user_id", F.lit(base_rate).alias("probability"))

    training_vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training_data)
    model = LogisticRegression(regParam=_REG_PARAM).fit(training_vectors)
    # Score with a column expression to skip vector assembly and stay within whole-stage codegen.
    weights = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return scoring_data.select(
        "user_id", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _build_free_user_features(
    history: DataFrame, as_of_ms: int, period_days: int
) -> DataFrame:
    """Build features for free users as of ``as_of_ms``, labelled by whether they upgrade later."""
    is_past = f"ts < {as_of_ms}"
    is_recent = f"{is_past} AND ts >= {as_of_ms - period_days * DAY_MS}"
    is_upgrade_submit = f"page <=> '{SUBMIT_UPGRADE_PAGE}'"
    is_upgrade_view = f"page = '{UPGRADE_PAGE}'"
    stays_free = f"level <=> 'free' AND NOT {is_upgrade_submit}"
    user_stats = history.groupBy("user_id").agg(
        F.expr(
            f"max_by({stays_free}, struct(ts, record_no)) FILTER (WHERE {is_past}) AS is_free"
        ),
        F.expr(f"count_if({is_recent}) AS recent_events"),
        F.expr(f"count_if({is_recent} AND item_in_session = 0) AS recent_sessions"),
        F.expr(f"count_if({is_recent} AND {is_upgrade_view}) AS recent_views"),
        F.expr(f"count_if({is_past} AND {is_upgrade_view}) AS views"),
        F.expr(f"count_if({is_past} AND level = 'free') AS free_events"),
        F.expr(
            f"({as_of_ms} - max(ts) FILTER (WHERE {is_past})) / {DAY_MS} AS idle_days"
        ),
        F.expr(f"double(any(NOT {is_past} AND {is_upgrade_submit})) AS label"),
        F.lit(period_days).alias("period_days"),
    )
    feature_exprs = (f"{formula} AS {name}" for name, formula in _FEATURES.items())
    return user_stats.filter("is_free").selectExpr("user_id", "label", *feature_exprs)
