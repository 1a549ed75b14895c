"""Housing market segmentation with k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.property import is_new_build
from starloom.housing.sales import get_standard_sales
from starloom.operators.rows import filter_not_null
from starloom.workspace import materialize, run_concurrently

FEATURES = ("mean_log_price", "flat_share", "new_share")

# A standard deviation below this threshold is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def cluster_districts(
    price_paid: DataFrame, num_clusters: int = 5, min_sales: int = 20, num_runs: int = 8
) -> DataFrame:
    """Cluster districts by price level and by their shares of flats and new builds.

    Features are standardised first. K-means can converge to a poor local optimum, so it runs
    with several seeds and the model with the lowest training cost is used.
    """
    districts = materialize(
        filter_not_null(
            get_standard_sales(price_paid, "district", "property_type", "old_new"),
            "district",
        )
        .groupBy("district")
        .agg(
            F.count("*").alias("sales"),
            F.avg(F.ln("price")).alias("mean_log_price"),
            F.avg(F.col("property_type").eqNullSafe("F").cast("int")).alias(
                "flat_share"
            ),
            F.avg(is_new_build("old_new").cast("int")).alias("new_share"),
        )
        .filter(F.col("sales") >= min_sales)
        .drop("sales"),
        "districts",
    )
    feature_stats = districts.select(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    )
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats.first(), strict=True)
        if stddev and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return districts.withColumn("segment", F.lit(0))

    training_data = districts.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=50,
            predictionCol="segment",
        )
        for seed in range(num_runs)
    )
    models = run_concurrently(
        training_data.sparkSession,
        *(partial(kmeans.fit, training_data) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")
