"""Unsupervised clustering of encounters, to separate brief passes from routine work alongside."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from searoom.functions.clock import seconds_between
from searoom.learning.scoring import SEED, weighted_examples
from searoom.operators.encounters import episodes
from searoom.operators.proximity import PAIR_KEY
from searoom.sources.scratch import cached, materialize

FEATURES = ["log_duration", "min_distance", "mean_sog"]


def episode_features(candidates: DataFrame) -> DataFrame:
    """Compute duration, distance and speed features per episode from candidates with ``sog``."""
    speed_cols = {
        "sog_total": zeroifnull("sog_1") + zeroifnull("sog_2"),
        "n_speeds": isnotnull("sog_1").cast("int") + isnotnull("sog_2").cast("int"),
    }
    return episodes(candidates.withColumns(speed_cols), totals=list(speed_cols)).select(
        *PAIR_KEY,
        "started_at",
        log1p(seconds_between("started_at", "ended_at")).alias("log_duration"),
        "min_distance",
        zeroifnull(try_divide("sog_total", "n_speeds")).alias("mean_sog"),
    )


def cluster_episodes(candidates: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return ``episode_features`` with a ``cluster`` from k-means on the standardised features."""
    examples = materialize(episode_features(candidates), "episodes")
    if examples.isEmpty():
        return examples.withColumn("cluster", lit(0))
    stddevs = struct(*[stddev_pop(name).alias(name) for name in FEATURES])
    # Centring does not affect distances, so scaling by the standard deviation is sufficient.
    scales = [
        1 / stddev if stddev else 0.0 for stddev in examples.agg(stddevs).first()[0]
    ]
    vector = array(*[col(name) * scale for name, scale in zip(FEATURES, scales)])
    scaled = examples.withColumn(
        "features", array_to_vector(vector.cast("array<float>"))
    )
    # The default solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(k=n_clusters, solver="row", tol=0.01, weightCol="weight", seed=SEED)
    with cached(weighted_examples(scaled, ["features"])) as train_df:
        model = kmeans.fit(train_df)
    return model.transform(scaled).select(
        *examples.columns, col("prediction").alias("cluster")
    )
