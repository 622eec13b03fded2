"""Store traffic models: expected daily orders and store segmentation."""

import itertools

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import STORE_KEYS, count_daily_store_orders
from tillbook.operators.frames import sums, cast_to_schema
from tillbook.operators.raking import fit_margins
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

WEEKDAYS = range(7)
# k-means converges to a local optimum, so keep the best of several initialisations.
KMEANS_STARTS = 3
# Runs that leave a segment empty are discarded. The job fails if there is no valid run after this many attempts.
MAX_KMEANS_TRIES = 30
# k-means initialisation samples per partition, so the partition count must not depend on the Spark cluster.
PROFILE_PARTITIONS = 4


def store_day_baseline(
    spark: SparkSession,
    source_dir: str,
    tolerance: float = 1e-12,
    max_sweeps: int = 20_000,
) -> DataFrame:
    """Fit the expected orders of each store day as a store factor times a country-wide day factor.

    A simple daily average would shift whenever a store opens or closes. Iterative proportional fitting
    instead rescales until expected and actual order totals match for every store and every day. Orders are read
    once and aggregated to store days, which the fit partitions alternately by store and by date. The job fails if
    the fit does not converge to ``tolerance`` within ``max_sweeps``.
    """
    margins = [STORE_KEYS, ("country", "business_date")]
    fitted_df = fit_margins(
        count_daily_store_orders(Sources(spark, source_dir)),
        margins,
        "orders",
        tolerance,
        max_sweeps,
    )
    return cast_to_schema(
        fitted_df.selectExpr("*", "orders / expected AS performance"),
        "country string, store string, business_date date, orders bigint, expected double, performance double",
    )


def store_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    segments: int = 4,
) -> DataFrame:
    """Cluster stores across all countries by their share of orders on each weekday, starting with Monday.

    The centroids are written to a table. ``distance`` is the Euclidean distance from a store to its segment's centroid.
    """
    share_exprs = ", ".join(
        f"sum(if(weekday(business_date) = {day}, orders, 0)) / sum(orders)"
        for day in WEEKDAYS
    )
    profiles_df = (
        count_daily_store_orders(Sources(spark, source_dir))
        .groupBy(*STORE_KEYS)
        .agg(*sums("orders"), F.expr(f"array({share_exprs}) AS profile"))
    )
    profiles_df = checkpoint(
        profiles_df.repartition(PROFILE_PARTITIONS, *STORE_KEYS).sortWithinPartitions(
            *STORE_KEYS
        )
    )
    clustered_df = _cluster_profiles(profiles_df, segments)
    mean_exprs = ", ".join(
        f"double(avg(CAST(profile[{day}] AS DECIMAL(19, 18))))" for day in WEEKDAYS
    )
    centroids_df = write_table(
        clustered_df.groupBy("segment").agg(
            F.expr("count(*) AS stores"), F.expr(f"array({mean_exprs}) AS centre")
        ),
        f"{resolve_output_folder(spark, output_dir)}/store_segment_centres",
    )
    squared_distance = " + ".join(
        f"pow(profile[{day}] - centre[{day}], 2)" for day in WEEKDAYS
    )
    return cast_to_schema(
        clustered_df.join(centroids_df, "segment").withColumn(
            "distance", F.expr(f"sqrt({squared_distance})")
        ),
        "country string, store string, orders bigint, profile array<double>, segment int, distance double",
    )


def _cluster_profiles(profiles_df: DataFrame, segments: int) -> DataFrame:
    """Add ``segment`` using k-means. No segment is empty, and ``segments`` is capped at the distinct profile count."""
    segments = min(segments, profiles_df.select("profile").distinct().count())
    if segments < 2:
        return profiles_df.withColumn("segment", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    models = (
        KMeans(
            k=segments, seed=seed, tol=0.0, maxIter=1000, predictionCol="segment"
        ).fit(features_df)
        for seed in range(MAX_KMEANS_TRIES)
    )
    valid_models = (
        model
        for model in models
        if np.count_nonzero(model.summary.clusterSizes) == segments
    )
    if not (candidates := list(itertools.islice(valid_models, KMEANS_STARTS))):
        raise ArithmeticError(f"no start filled all {segments} segments; ask for fewer")
    best_model = min(candidates, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(features_df).drop("features")
