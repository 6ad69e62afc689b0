"""Customer segmentation by ordering behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, log1p, stddev_pop

from tallyhouse.session import in_parallel

_MEASURES = ("recency_days", "document_count", "revenue")


def cluster_customers(activity: DataFrame, k: int = 5, num_runs: int = 3) -> DataFrame:
    """Add a k-means ``cluster_id`` to the output of ``customer_activity``.

    The measures are heavy-tailed, so they are log-transformed and scaled to unit variance. A poor initialization can
    waste a cluster on a single outlier, so the model with the lowest training cost out of ``num_runs`` is used.
    """
    log_measures = [log1p(measure) for measure in _MEASURES]
    stddevs = activity.agg(*map(stddev_pop, log_measures)).first()
    scaled = [
        column / stddev
        for column, stddev in zip(log_measures, stddevs)
        if stddev and stddev > 1e-12
    ]
    if not scaled:
        return activity.withColumn("cluster_id", lit(0))
    points = activity.withColumn("features", array_to_vector(array(*scaled)))

    def fit_model(seed: int) -> KMeansModel:
        # Each initialization step finds a new distinct point, so k steps seed all clusters even with many duplicates.
        k_means = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            tol=0.02,
            maxIter=50,
            predictionCol="cluster_id",
        )
        return k_means.fit(points)

    models = in_parallel(activity.sparkSession, fit_model, range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
