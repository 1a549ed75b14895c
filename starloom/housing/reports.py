"""Price statistics by location, period and property type, based on standard sales only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.property import country_name, is_new_build, property_type_name
from starloom.housing.postcodes import normalize_postcode_entries
from starloom.housing.sales import (
    join_sales_by_postcode,
    get_standard_records,
    get_standard_sales,
)
from starloom.operators.joins import salted_lookup
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.ranking import first_per_key, nulls_last, top_per_key
from starloom.operators.rows import filter_not_null
from starloom.sources.schemas import SALE_ID
from starloom.workspace import materialize

_QUARTILES = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}
_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_annual_report(price_paid: DataFrame, postcode_grid: DataFrame) -> DataFrame:
    """Aggregate annual sales by country, district and property type, with subtotals.

    ``depth`` is the number of these columns a row is grouped by, which distinguishes subtotals
    from actual nulls. Sales with an unmatched postcode get a null country and district.
    """
    area_cols = ("admin_district_code", "country_code")
    postcode_entries = normalize_postcode_entries(postcode_grid).select(
        "postcode", *area_cols
    )
    postcode_lookup = first_per_key(
        postcode_entries, ["postcode"], nulls_last(*area_cols)
    ).select(
        "postcode",
        country_name("country_code").alias("country"),
        F.col("admin_district_code").alias("district_code"),
    )
    rollup_cols = ["country", "district_code", "property_type"]
    base_totals = (
        join_sales_by_postcode(price_paid, postcode_lookup, "property_type", how="left")
        .groupBy("year", *rollup_cols)
        .agg(F.count("*").alias("sales"), F.sum("price").alias("total"))
    )
    grouping_sets = [
        ["year", *rollup_cols[:depth]] for depth in range(len(rollup_cols) + 1)
    ]
    return (
        base_totals.groupingSets(grouping_sets, "year", *rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("sales").alias("sale_count"),
            F.sum("total").alias("total_price"),
            F.expr("sum(total) / sum(sales) AS avg_price"),
        )
        .select("year", "depth", *rollup_cols, "sale_count", "total_price", "avg_price")
    )


def compute_district_quartiles(price_paid: DataFrame) -> DataFrame:
    """Compute exact median and quartile prices per district and year."""
    sales = get_standard_sales(price_paid, "district")
    quartiles = exact_quantiles(sales, ["district", "year"], "price", _QUARTILES)
    return quartiles.withColumnRenamed("row_count", "sale_count")


def estimate_price_percentiles(
    price_paid: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate price percentiles per year and property type using bounded-size sketches.

    Each estimate is an observed price within ``relative_error`` * group size of the target rank.
    """
    estimates = F.percentile_approx(
        "price", list(_PERCENTILES.values()), round(1 / relative_error)
    )
    return (
        get_standard_sales(price_paid, "property_type")
        .groupBy("year", "property_type")
        .agg(
            F.count("*").alias("sale_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_PERCENTILES)),
        )
    )


def compute_monthly_trend(price_paid: DataFrame) -> DataFrame:
    """Compute gap-filled monthly prices per county, with a 12-month rolling mean and its YoY ratio."""
    monthly_totals = (
        filter_not_null(get_standard_sales(price_paid, "county"), "county")
        .groupBy("county", F.trunc("date", "month").alias("sold_in"))
        .agg(F.count("*").alias("sales"), F.sum("price").alias("total"))
    )
    # Fill gaps by exploding each month with sales into itself and any empty months that follow.
    next_sale_month = F.lead("sold_in").over(
        Window.partitionBy("county").orderBy("sold_in")
    )
    gap_filled = (
        monthly_totals.withColumn(
            "until", F.coalesce(F.add_months(next_sale_month, -1), "sold_in")
        )
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, sold_in)))) AS later"
        )
        .selectExpr(
            "county",
            "add_months(sold_in, later) AS month_start",
            "IF(later = 0, sales, 0) AS sale_count",
            "IF(later = 0, total, 0) AS total",
        )
    )
    county_window = Window.partitionBy("county").orderBy("month_start")
    rolling_window = county_window.rowsBetween(-11, 0)
    rolling_count = F.sum("sale_count").over(rolling_window)
    rolling_stats = gap_filled.select(
        "county",
        "month_start",
        "sale_count",
        F.try_divide("total", "sale_count").alias("avg_price"),
        rolling_count.alias("rolling_count"),
        F.try_divide(F.sum("total").over(rolling_window), rolling_count).alias(
            "rolling_avg_price"
        ),
    )
    prior_year_avg = F.lag("rolling_avg_price", 12).over(county_window)
    return rolling_stats.withColumn(
        "yearly_ratio", F.col("rolling_avg_price") / prior_year_avg
    )


def compute_new_build_premium(price_paid: DataFrame) -> DataFrame:
    """Compare mean new-build and established prices for each county, year and type with both."""
    return (
        get_standard_sales(price_paid, "county", "property_type", "old_new")
        .withColumns(
            {
                "type": property_type_name("property_type"),
                "new": is_new_build("old_new"),
            }
        )
        .filter("type IS NOT NULL")
        .groupBy("county", "year", "type")
        .agg(
            F.expr("count_if(new) AS new_count"),
            F.expr("count_if(NOT new) AS established_count"),
            F.expr("avg(price) FILTER (WHERE new) AS new_avg_price"),
            F.expr("avg(price) FILTER (WHERE NOT new) AS established_avg_price"),
        )
        .filter("new_count > 0 AND established_count > 0")
        .withColumn("price_ratio", F.expr("new_avg_price / established_avg_price"))
    )


def get_top_sales_by_price(price_paid: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` sales by price per district and year, breaking ties by earliest date."""
    sales = get_standard_sales(price_paid, "district", "property_type")
    order_by = [F.desc("price"), "date", SALE_ID]
    return top_per_key(
        sales, ["district", "year"], order_by, top_n, "price_position"
    ).select(
        "district", "year", "price_position", SALE_ID, "price", "date", "property_type"
    )


def find_price_outliers(
    price_paid: DataFrame, factor: float = 5.0, min_sales: int = 5
) -> DataFrame:
    """Find prices over ``factor`` times above or below their district, type and year median."""
    group_cols = ["district", "property_type", "year"]
    sales = get_standard_sales(price_paid, "district", "property_type")
    medians = exact_quantiles(sales, group_cols, "price", {"median_price": 0.5})
    medians = materialize(medians.filter(F.col("row_count") >= min_sales), "medians")

    price = F.col("price").cast("double")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    # Deduplicate after filtering to the few outliers to avoid a second shuffle of all sales.
    return (
        salted_lookup(
            get_standard_records(price_paid),
            medians,
            group_cols,
            "inner",
            nulls_match=True,
        )
        .select(SALE_ID, "price", "median_price", direction.alias("direction"))
        .filter("direction IS NOT NULL")
        .distinct()
    )
