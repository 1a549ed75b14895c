"""Repeat-sale pairs and the repeat-sales price index."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.housing.sales import get_standard_sales
from starloom.operators.ordered import ordered_groups
from starloom.sources.schemas import SALE_ID

PROPERTY_KEY = ("postcode", "street", "paon", "saon")

_INDEX_SCHEMA = "county string, year int, pair_count bigint, price_index double"


def build_sale_pairs(price_paid: DataFrame) -> DataFrame:
    """Pair each resale with the previous sale, annualising growth if held for at least a year."""
    return (
        _find_resales(price_paid)
        .withColumn("days_held", F.datediff("date", "previous_date"))
        .selectExpr(
            SALE_ID,
            "postcode",
            "date",
            "price",
            "previous_identifier",
            "previous_price",
            "days_held",
            "IF(days_held >= 365, pow(price / previous_price, 365.25D / days_held), NULL)"
            " AS yearly_factor",
        )
    )


def compute_price_index(price_paid: DataFrame) -> DataFrame:
    """Compute each county's annual repeat-sales index, with its first year as the base (100).

    Uses the Bailey, Muth and Nourse (1963) regression. Spark aggregates resales into sufficient
    statistics, one row per county and year pair, so the linear system each task solves scales
    with the number of years rather than the number of sales. Years not connected to the base
    year by a chain of resales have no index value.
    """
    year_pair_stats = (
        _find_resales(price_paid, "county")
        .withColumn("bought", F.year("previous_date"))
        .where("county IS NOT NULL AND bought != year")
        .groupBy("county", "bought", F.col("year").alias("sold"))
        .agg(
            F.count("*").alias("pairs"),
            F.expr("sum(ln(price / previous_price)) AS growth"),
        )
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_county_index(county_pdf: pd.DataFrame) -> pd.DataFrame:
        years, year_idx = np.unique(
            county_pdf[["bought", "sold"]].to_numpy(), return_inverse=True
        )
        bought_idx, sold_idx = year_idx.reshape(-1, 2).T
        pair_counts = np.zeros((len(years), len(years)))
        pair_counts[bought_idx, sold_idx] = pair_counts[sold_idx, bought_idx] = (
            county_pdf["pairs"]
        )
        log_growth = np.zeros(len(years))
        np.add.at(log_growth, sold_idx, county_pdf["growth"].to_numpy())
        np.subtract.at(log_growth, bought_idx, county_pdf["growth"].to_numpy())

        connected = years == years[0]
        while (
            reachable := connected | pair_counts[connected].any(axis=0)
        ).sum() > connected.sum():
            connected = reachable
        free_idx = np.flatnonzero(connected)[1:]
        normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
        log_index = np.where(connected, 0.0, np.nan)
        log_index[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)], log_growth[free_idx]
        )
        return pd.DataFrame(
            {
                "county": county_pdf["county"].iloc[0],
                "year": years,
                "pair_count": pair_counts.sum(axis=0).astype("int64"),
                "price_index": 100 * np.exp(log_index),
            }
        )

    return year_pair_stats.groupBy("county").applyInPandas(
        fit_county_index, _INDEX_SCHEMA
    )


def _find_resales(price_paid: DataFrame, *columns: str) -> DataFrame:
    """Return resales with the identifier, price and date of the property's previous sale."""
    sales = (
        get_standard_sales(price_paid, *PROPERTY_KEY, *columns)
        .where("postcode != '' AND paon != ''")
        .fillna("", ["street", "saon"])
    )
    history = ordered_groups(sales, PROPERTY_KEY, ["date", SALE_ID]).with_previous(
        previous_identifier=SALE_ID, previous_price="price", previous_date="date"
    )
    return history.rows().where("previous_date IS NOT NULL")
