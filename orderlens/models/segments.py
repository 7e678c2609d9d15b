"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from orderlens.functions.money import sum_or_zero
from orderlens.functions.times import REPORTING_YEAR, Period, timestamp_literal
from orderlens.operators.orders import customer_orders
from orderlens.sources.scratch import materialize, staged

_RFM_COLUMNS = ("recency_days", "order_count", "order_value")
_ATTEMPTS = 8


def _compute_rfm(items: DataFrame, period: Period) -> DataFrame:
    return (
        customer_orders(items, period)
        .groupBy("id_cliente")
        .agg(
            datediff(timestamp_literal(period.end), F.max("last_time")).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            sum_or_zero("order_value").alias("order_value"),
        )
    )


def _standardize_features(customers: DataFrame) -> Column:
    """Return an array column of z-scores for the log-transformed RFM metrics."""
    log_metrics = [
        log1p(greatest(col(c).cast("double"), lit(0.0))) for c in _RFM_COLUMNS
    ]
    stats = customers.agg(*(array(avg(x), stddev_pop(x)) for x in log_metrics)).first()
    return array(
        *(
            (x - mean) / std if std else lit(0.0)
            for x, (mean, std) in zip(log_metrics, stats)
        )
    )


def _fit_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialization steps if a cluster is empty."""
    for attempt in range(_ATTEMPTS):
        model = KMeans(
            k=n_clusters,
            weightCol="count",
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=50,
            tol=0.005,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"k-means left one of {n_clusters} segments empty in {_ATTEMPTS} attempts"
    )


def segment_customers(
    items: DataFrame, period: Period = REPORTING_YEAR, n_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment`` for a period, from 0 for lowest spend."""
    customers = materialize(_compute_rfm(items, period))
    standardized = customers.withColumn("point", _standardize_features(customers))
    features = array_to_vector(col("point"))
    with staged(standardized.groupBy("point").count()) as points:
        n_clusters = min(n_segments, points.count())
        if n_clusters < 2:
            return customers.withColumn("segment", lit(0))
        model = _fit_kmeans(points.withColumn("features", features), n_clusters)
    centroid_spend = [
        centroid[_RFM_COLUMNS.index("order_value")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = lit(
        sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    )
    segment = (array_position(clusters_by_spend, col("prediction")) - 1).cast("int")
    predictions = model.transform(standardized.withColumn("features", features))
    return predictions.select(*customers.columns, segment.alias("segment"))
