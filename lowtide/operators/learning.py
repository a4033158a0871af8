"""Deterministic training of small MLlib models.

Linear models are returned as column expressions, so scoring stays within whole-stage codegen at any scale.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.session import checkpointed

# Partial sums are merged in arbitrary order. Rounding coefficients to this many significant digits hides the floating-point noise.
_ROUNDING_DIGITS = 6
_RIDGE_PENALTY = 1e-6
_SEED = 7
# K-means converges once no centroid moves by more than this many standard deviations.
_CENTRE_TOLERANCE = 0.005
_POINTS_PER_PARTITION = 500_000


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the bounds so that outliers cannot dominate a fit. Null maps to ``low`` and NaN to ``high``."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the probability that the boolean label is true, or 0.5 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return F.lit(0.5)
    model = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
        _to_training_data(train_df, features, label)
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], label: str, fallback: Column
) -> Column:
    """Fit a least-squares regression in one pass and return its prediction, or ``fallback`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return fallback
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        _to_training_data(train_df, features, label)
    )
    return _linear_predictor(model.intercept, model.coefficients, features)


def area_under_roc(predictions: DataFrame, score: str, label: str) -> float | None:
    """Return the ROC AUC over rows with a non-null boolean label, or None unless both classes are present."""
    labelled = predictions.filter(F.col(label).isNotNull()).select(
        score, F.col(label).cast("double").alias("label")
    )
    if not labelled.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score, numBins=0).evaluate(
        labelled
    )


def with_clusters(
    df: DataFrame, key: str, features: Sequence[str], n_clusters: int
) -> DataFrame:
    """Add ``cluster_no`` using k-means on the standardized features. Clusters are numbered by their centroid's first feature."""
    df = checkpointed(df)
    stat_exprs = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in features
    )
    n_rows, *feature_stats = df.agg(F.count("*"), *stat_exprs).first()
    if n_rows == 0:
        return df.withColumn("cluster_no", F.lit(0))

    z_scores = {
        f"{name}_z": (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(features, feature_stats)
    }
    # Initial centroid sampling depends on partitioning and row order, so make both deterministic.
    sorted_df = df.repartition(
        math.ceil(n_rows / _POINTS_PER_PARTITION) + 1, key
    ).sortWithinPartitions(key)
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    points = assembler.transform(sorted_df.withColumns(z_scores))
    model = KMeans(k=n_clusters, seed=_SEED, maxIter=200, tol=_CENTRE_TOLERANCE).fit(
        points
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *df.columns, F.get(cluster_ranks, F.col("prediction")).alias("cluster_no")
    )


def _to_training_data(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled.select("features", F.col(label).cast("double").alias("label"))


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    def round_significant(value: float) -> float:
        return float(f"{value:.{_ROUNDING_DIGITS}g}")

    return sum(
        (
            F.col(name) * round_significant(weight)
            for name, weight in zip(features, weights)
        ),
        F.lit(round_significant(intercept)),
    )
