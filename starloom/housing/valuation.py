"""Hierarchical model that predicts prices from sale date, property attributes and location.

Log price is the global mean plus three effects, each fitted to the residuals of the previous
ones. Each effect uses a hierarchy of increasingly fine-grained groups. A group's estimate is its
mean shrunk towards the estimate at the parent level, so a sparse or unseen postcode falls back
to its town, and so on.

The model is one table of the groups at all levels, which grows with the number of locations, so
prediction takes a single join. Only the global mean is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.housing.repeat_sales import PROPERTY_KEY
from starloom.housing.sales import get_standard_sales
from starloom.operators.joins import salted_lookup
from starloom.operators.rows import repeat_rows, union_all
from starloom.sources.schemas import SALE_ID
from starloom.workspace import materialize


@dataclass(frozen=True)
class HierarchyLevel:
    """A level's grouping columns and its parent estimate's weight, as a pseudo-count of sales."""

    columns: tuple[str, ...]
    prior_sales: int


Hierarchy = tuple[HierarchyLevel, ...]

HIERARCHIES: tuple[Hierarchy, ...] = (
    (HierarchyLevel(("year",), 1),),
    (
        HierarchyLevel(("property_type",), 5),
        HierarchyLevel(("property_type", "old_new", "duration"), 10),
    ),
    (
        HierarchyLevel(("district",), 2),
        HierarchyLevel(("district", "town_city"), 5),
        HierarchyLevel(("district", "postcode"), 3),
        HierarchyLevel(PROPERTY_KEY, 1),
    ),
)

ATTRIBUTES = (
    "property_type",
    "old_new",
    "duration",
    "district",
    "town_city",
    *PROPERTY_KEY,
)


@dataclass(frozen=True)
class PriceModel:
    """Mean log price, plus per-group sale counts and residual sums for each fitted hierarchy."""

    mean: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, sales: DataFrame) -> "PriceModel":
        """Fit the model to sales with a positive ``price``, a ``year`` and the ``ATTRIBUTES``."""
        grouped_sales = sales.groupBy("year", *ATTRIBUTES).agg(
            F.expr("count(*) AS _alike"), F.expr("sum(ln(price)) AS _log_prices")
        )
        grouped_sales = materialize(grouped_sales, "alike-sales")
        model = cls(
            grouped_sales.selectExpr(
                "coalesce(sum(_log_prices) / sum(_alike), 0D)"
            ).first()[0]
        )
        for hierarchy in HIERARCHIES:
            group_stats = (
                model._with_log_price(grouped_sales)
                .withColumn("_group", F.explode(_hash_group_keys(hierarchy)))
                .groupBy("_group")
                .agg(
                    F.expr("sum(_alike) AS _sales"),
                    F.expr("sum(_log_prices - _alike * _log_price) AS _rest"),
                )
            )
            model = cls(
                model.mean, (*model.effects, materialize(group_stats, "price-effect"))
            )
        return model

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price``. The actual sale price is not used as a feature."""
        distinct_sales = sales.groupBy(*sales.columns).agg(F.expr("count(*) AS _alike"))
        predictions = repeat_rows(
            self._with_log_price(distinct_sales), "_alike", "_copy"
        )
        return predictions.select(
            *sales.columns, F.exp("_log_price").alias("predicted_price")
        )

    def _with_log_price(self, distinct_sales: DataFrame) -> DataFrame:
        if not self.effects:
            return distinct_sales.withColumn("_log_price", F.lit(self.mean))
        hierarchies = HIERARCHIES[: len(self.effects)]
        levels = [level for hierarchy in hierarchies for level in hierarchy]
        exploded = distinct_sales.select(
            "*", F.posexplode(_hash_group_keys(levels)).alias("_rung", "_group")
        )

        def get_level_stat(level: HierarchyLevel, name: str) -> Column:
            return F.coalesce(
                F.max(F.when(F.col("_rung") == levels.index(level), F.col(name))),
                F.lit(0),
            )

        log_price = F.lit(self.mean)
        for hierarchy in hierarchies:
            effect = F.lit(0.0)
            for level in hierarchy:
                weight = get_level_stat(level, "_sales") + level.prior_sales
                effect = (
                    get_level_stat(level, "_rest") + level.prior_sales * effect
                ) / weight
            log_price += effect
        joined = salted_lookup(exploded, union_all(self.effects), ["_group"])
        return joined.groupBy(*distinct_sales.columns).agg(
            log_price.alias("_log_price")
        )


def _hash_group_keys(levels: Sequence[HierarchyLevel]) -> Column:
    """Return an array with one group key per level, hashed from its column names and values."""
    json_keys = (
        F.to_json(F.struct(*level.columns), {"ignoreNullFields": "false"})
        for level in levels
    )
    return F.array(*map(F.xxhash64, json_keys))


def predict_holdout_prices(price_paid: DataFrame) -> DataFrame:
    """Predict prices for sales on every fifth day of the month, training on all other days."""
    sales = materialize(get_standard_sales(price_paid, *ATTRIBUTES), "sales")
    is_holdout = F.dayofmonth("date") % 5 == 0
    model = PriceModel.fit(sales.filter(~is_holdout))
    return model.predict(sales.filter(is_holdout)).select(
        SALE_ID, "price", "predicted_price"
    )
