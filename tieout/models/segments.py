"""Segment accounts into peer groups so that each can be compared with similar accounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import all_not_null
from tieout.scaling.actions import run_concurrently
from tieout.sources.scratch import materialize

_STDDEV_EPSILON = 1e-12


def account_segments(
    transactions: DataFrame, n_segments: int = 5, n_starts: int = 3
) -> DataFrame:
    """Return each account's activity metrics and ``segment``, numbered from least to most active.

    Accounts are clustered with k-means on transaction count, mean absolute amount and share of
    outflows, each standardised so that the three features have equal weight. Of ``n_starts``
    runs, the model with the lowest training cost is used.
    """
    n_txns = F.count("*")
    accounts = materialize(
        transactions.filter(all_not_null("account_id", "amount"))
        .groupBy("account_id")
        .agg(
            n_txns.alias("n_txns"),
            (F.sum(F.abs("amount")).cast("double") / n_txns).alias("mean_size"),
            (F.count_if(F.col("amount") < 0) / n_txns).alias("outflow_share"),
        )
    )
    features = [F.log("n_txns"), F.log1p("mean_size"), F.col("outflow_share")]
    feature_stats = accounts.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats.first())
        if stddev is not None and stddev > _STDDEV_EPSILON
    ]
    if not scaled_features:
        return accounts.withColumn("segment", F.lit(0))

    features_df = accounts.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = run_concurrently(
        features_df.sparkSession,
        lambda seed: KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(
            features_df
        ),
        range(n_starts),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(features_df).select(
        *accounts.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )
