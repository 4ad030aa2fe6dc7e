"""Cluster payers by payment frequency, mean amount and missing-payment rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import normalize_key_column
from tallyline.plans.scratch import materialize

FEATURE_COLUMNS = ("frequency", "size", "trouble")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_EPSILON = 1e-9


def build_payer_profiles(staged: DataFrame) -> DataFrame:
    """Aggregate each payer's positive payments: count, mean amount and share reported missing."""
    n_rows = F.count("*")
    return (
        staged.where(F.isnotnull("tax_id") & (F.col("amount") > 0))
        .groupBy(normalize_key_column("tax_id"))
        .agg(
            n_rows.alias("n_rows"),
            (F.sum("amount").cast("double") / n_rows).alias("mean_amount"),
            (F.count_if("reported") / n_rows).alias("reported_share"),
        )
    )


def segment_payers(staged: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return payer profiles with standardized `FEATURE_COLUMNS` and a k-means `segment`."""
    raw = (F.log("n_rows"), F.log("mean_amount"), F.col("reported_share"))
    profiles = materialize(
        build_payer_profiles(staged).withColumns(dict(zip(FEATURE_COLUMNS, raw)))
    )

    def feature_stats(name: str) -> Column:
        stddev = F.stddev_pop(name)
        return F.struct(
            F.avg(name), F.when(stddev > _CONSTANT_FEATURE_EPSILON, stddev)
        ).alias(name)

    stats = profiles.agg(*map(feature_stats, FEATURE_COLUMNS)).first().asDict()
    scaled = profiles.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in stats.items()
        }
    )
    if not any(stddev for _, stddev in stats.values()):
        return scaled.withColumn("segment", F.lit(0))
    vectors = scaled.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the payer count and centroid of each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("n_payers"),
        *(F.avg(name).alias(name) for name in FEATURE_COLUMNS)
    )
