"""Tests for housing queries with no SQL equivalent, and edge cases for those that have one."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.housing import (
    comparables,
    maps,
    queries,
    repeat_sales,
    reports,
    segments,
    valuation,
)
from starloom.sources.datasets import read_dataset
from starloom.sources.schemas import SALE_ID
from tests.builders import make_dataset, postcode, sale
from tests.comparison import assert_rows_equal, fetch_sql_rows


def test_price_index_matches_least_squares_on_unaggregated_pairs(spark, awkward_dir):
    pairs_by_county = defaultdict(list)
    for county, *pair in fetch_sql_rows(
        awkward_dir,
        """SELECT county, lag(year) OVER home AS bought, year, ln(price / lag(price) OVER home)
           FROM standard_sales WHERE postcode_key <> '' AND paon <> ''
           WINDOW home AS (PARTITION BY postcode_key, coalesce(street, ''), paon, coalesce(saon, '')
                           ORDER BY date, transaction_unique_identifier)
           QUALIFY county IS NOT NULL AND bought <> year""",
    ):
        pairs_by_county[county].append(pair)

    expected = []
    for county, resales in pairs_by_county.items():
        counts = Counter(year for resale in resales for year in resale[:2])
        base_year, *later_years = sorted(counts)
        design_matrix = [
            [(y == sold) - (y == bought) for y in later_years]
            for bought, sold, _ in resales
        ]
        coefs = np.linalg.lstsq(
            np.array(design_matrix), [log_return for *_, log_return in resales]
        )[0]
        index = {
            base_year: 100.0,
            **dict(zip(later_years, (100 * np.exp(coefs)).tolist(), strict=True)),
        }
        connected_years = {base_year}
        for _ in counts:
            connected_years.update(
                *(years for *years, _ in resales if connected_years & set(years))
            )
        expected += [
            (county, y, counts[y], index[y] if y in connected_years else None)
            for y in counts
        ]

    assert any(row[3] is None for row in expected)
    assert_rows_equal(queries.repeat_sales_index(spark, awkward_dir), expected)


def test_price_index_is_unaffected_by_property_mix(spark):
    history = [
        ("1", 2000, 100),
        ("1", 2001, 110),
        ("2", 2001, 5000),
        ("2", 2002, 10_000),
    ]
    sales = [
        sale(
            f"{paon}-{year}",
            paon=paon,
            date_of_transfer=f"{year}-06-01",
            price=str(price),
        )
        for paon, year, price in history
    ]
    index_df = repeat_sales.compute_price_index(
        make_dataset(spark, "price_paid", sales)
    ).drop("county")
    assert_rows_equal(index_df, [(2000, 1, 100.0), (2001, 2, 110.0), (2002, 1, 220.0)])


def test_comparables_match_brute_force_search(spark):
    rng = random.Random(11)
    # A 100-metre spacing yields many pairs exactly 500 metres apart and across tile boundaries.
    locations = list(itertools.product(range(600, 1500, 100), [1, 301, 401, 501, 502]))
    days = [date(2000, 1, 1) + timedelta(n) for n in (0, 1, 2, 200, 365, 366, 367, 730)]
    options = (locations + locations[:1] * 20, days, ["F", "T", None])
    sales = [tuple(map(rng.choice, options)) for _ in range(400)]
    expected = []
    for sale_number, (location, day, property_type) in enumerate(sales, 1):
        prices = [
            price
            for price, (other_location, other_day, other_type) in enumerate(sales, 1)
            if property_type
            and property_type == other_type
            and math.dist(location, other_location) <= 500
            if 1 <= (day - other_day).days <= 365
        ]
        expected.append(
            (sale_number, len(prices), statistics.fmean(prices) if prices else None)
        )

    records = [
        sale(
            str(n),
            price=str(n),
            postcode=str(location),
            date_of_transfer=str(day),
            property_type=property_type,
        )
        for n, (location, day, property_type) in enumerate(sales, 1)
    ]
    grid = [
        postcode(postcode=str((x, y)), eastings=str(x), northings=str(y))
        for x, y in locations
    ]
    actual_df = comparables.compute_comparable_prices(
        make_dataset(spark, "price_paid", records),
        make_dataset(spark, "postcode_grid", grid),
    )
    assert_rows_equal(actual_df.drop(SALE_ID), expected)


def test_percentiles_are_observed_prices_within_rank_tolerance(spark, large_dir):
    sql = "SELECT year, property_type, list(price) FROM standard_sales GROUP BY ALL"
    prices_by_group = {
        row[:2]: np.array(row[2]) for row in fetch_sql_rows(large_dir, sql)
    }
    actual = queries.approx_price_percentiles(spark, large_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(prices_by_group.keys())
    for row in actual:
        prices = prices_by_group[row[:2]]
        tolerance = 0.001 * len(prices) + 1
        assert row.sale_count == len(prices)
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = (prices < value).sum() + 1
            max_rank = (prices <= value).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


NON_STANDARD_SALES = [
    sale("additional", ppd_category_type="B"),
    sale("deleted", record_status="D"),
    sale("free", price="0"),
    sale("undated", date_of_transfer="2001-02-30"),
]


def test_percentiles_and_sample_handle_small_groups_and_null_keys(spark):
    sales = [
        sale(str(n), price=str(n), district=None, property_type=None)
        for n in range(1, 11)
    ]
    sales += [sales[0], sale("alone", price=" 7 "), *NON_STANDARD_SALES]
    sales_df = make_dataset(spark, "price_paid", sales)
    assert_rows_equal(
        reports.estimate_price_percentiles(sales_df),
        [(2001, None, 10, 1, 5, 9, 10), (2001, "T", 1, 7, 7, 7, 7)],
    )
    sample_df = maps.sample_sales_by_district(sales_df, per_district=4).select(
        "district", "postcode", "weight"
    )
    assert_rows_equal(
        sample_df, [*[(None, "AB1 2CD", 2.5)] * 4, ("NORTH", "AB1 2CD", 1.0)]
    )


def test_price_model_falls_back_for_unseen_and_null_attributes(spark):
    districts = enumerate([("CHEAP", "100"), ("DEAR", "10000")] * 30)
    train_sales = [
        sale(str(n), district=name, postcode=name, price=price)
        for n, (name, price) in districts
    ]
    holdout_sale = partial(sale, date_of_transfer="2001-03-05")
    unknown_attrs = dict.fromkeys(valuation.ATTRIBUTES) | {
        "date_of_transfer": "1950-01-10"
    }
    test_sales = [
        holdout_sale("new street", district="DEAR", postcode="NEW"),
        holdout_sale("blank", **unknown_attrs),
    ]

    sales_df = make_dataset(
        spark, "price_paid", train_sales + test_sales + NON_STANDARD_SALES
    )
    predictions_df = valuation.predict_holdout_prices(sales_df)
    assert dict(predictions_df.drop("price").collect()) == {
        "{new street}": pytest.approx(10_000, rel=0.05),
        "{blank}": pytest.approx(1000),
    }


def test_stratified_sample_is_unbiased_with_expected_sizes_and_weights(
    spark, large_dir
):
    sql = """SELECT transaction_unique_identifier, district, postcode, date, price,
                          date < median(date) OVER (PARTITION BY district) FROM standard_sales"""
    is_before_median = {row[:5]: row[5] for row in fetch_sql_rows(large_dir, sql)}
    district_sizes = Counter(row[1] for row in is_before_median)
    sample = queries.map_sale_sample(spark, large_dir).collect()

    assert len({row[:5] for row in sample} & is_before_median.keys()) == len(sample)
    assert Counter(row.district for row in sample) == {
        d: min(n, 100) for d, n in district_sizes.items()
    }
    assert all(
        row.weight == max(district_sizes[row.district] / 100, 1) for row in sample
    )
    before_median_flags = [
        is_before_median[row[:5]] for row in sample if row.weight > 1
    ]
    assert statistics.fmean(before_median_flags) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(before_median_flags))
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    sales_df = read_dataset(spark, awkward_dir, "price_paid")
    sample = set(maps.sample_sales_by_district(sales_df, 5, seed=1).collect())
    assert (
        set(maps.sample_sales_by_district(sales_df.repartition(5), 5, seed=1).collect())
        == sample
    )
    assert set(maps.sample_sales_by_district(sales_df, 5, seed=2).collect()) != sample


def test_price_model_halves_error_of_yearly_mean_baseline(spark, sample_dir):
    baseline = fetch_sql_rows(
        sample_dir,
        """SELECT transaction_unique_identifier, price,
                  exp(avg(ln(price)) FILTER (day(date) % 5 > 0) OVER (PARTITION BY year))
           FROM standard_sales QUALIFY day(date) % 5 = 0""",
    )
    predictions = queries.sale_price_model(spark, sample_dir).collect()

    def mean_absolute_log_error(rows) -> float:
        return statistics.fmean(
            abs(math.log(predicted / price)) for _, price, predicted in rows
        )

    assert sorted(row[:2] for row in predictions) == sorted(row[:2] for row in baseline)
    assert mean_absolute_log_error(predictions) <= 0.5 * mean_absolute_log_error(
        baseline
    )


def test_holdout_prices_do_not_leak_into_predictions(spark, awkward_dir):
    sales_df = read_dataset(spark, awkward_dir, "price_paid")
    expected = valuation.predict_holdout_prices(sales_df).drop("price").collect()
    assert all(0 < row.predicted_price < math.inf for row in expected)

    is_holdout = F.col(SALE_ID).isin([sale_id for sale_id, _ in expected])
    modified_df = sales_df.withColumn(
        "price", F.when(is_holdout, "1").otherwise(F.col("price"))
    )
    assert_rows_equal(
        valuation.predict_holdout_prices(modified_df).drop("price"), expected
    )


def compute_within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_segment_sse_is_close_to_best_kmeans_restart(spark, awkward_dir):
    actual_df = queries.district_market_segments(spark, awkward_dir)
    sql = """SELECT district, avg(ln(price)), avg(coalesce(property_type = 'F', false)::INT),
                          avg(is_new::INT)
                   FROM standard_sales WHERE district IS NOT NULL
                   GROUP BY ALL HAVING count(*) >= 20"""
    assert_rows_equal(actual_df.drop("segment"), fetch_sql_rows(awkward_dir, sql))

    rows = np.array([row[1:] for row in actual_df.collect()])
    points = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
    rng, best_sse = np.random.default_rng(0), math.inf
    for _ in range(300):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_sse = min(best_sse, compute_within_cluster_sse(points, labels))
    assert set(rows[:, 3]) == set(range(5))
    assert compute_within_cluster_sse(points, rows[:, 3]) <= 1.25 * best_sse


@pytest.mark.parametrize(
    ("prices", "kinds"), [([7], 1), ([7, 7, 9], 2), ([100, 101, 102, 103, 9], 5)]
)
def test_small_input_yields_one_segment_per_distinct_feature_vector(
    spark, prices, kinds
):
    sales = [
        sale(str(n), district=str(n), price=str(price))
        for n, price in enumerate(prices)
    ]
    actual = segments.cluster_districts(
        make_dataset(spark, "price_paid", sales), min_sales=1
    ).collect()
    assert len(actual) == len(prices) and len({row.segment for row in actual}) == kinds
