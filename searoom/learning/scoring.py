"""Train a classifier and score held-out examples."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from searoom.sources.scratch import cached, materialize

# Features are never negative, so trees can isolate missing values by splitting on this sentinel.
MISSING_VALUE = -1.0
DEFAULT_SCORE = 0.5
SEED = 7


def weighted_examples(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct examples in a deterministic order, with their counts as ``weight``.

    Spark ML estimators draw random numbers per partition and row. Fixing the partitioning and sort
    order makes the model reproducible regardless of how the input was stored.
    """
    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    weighted = examples.groupBy(*columns).agg(count("*").alias("weight"))
    return weighted.repartition(n_partitions, *columns).sortWithinPartitions(*columns)


def score_held_out(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    train_filter: Column,
) -> DataFrame:
    """Fit a random forest on labelled examples matching ``train_filter``, and score all others.

    ``label_col`` is a boolean column, null where unknown. The result replaces the feature columns
    with a ``score`` in [0, 1]. If the training set lacks a class, all rows get ``DEFAULT_SCORE``.
    """
    imputed = {
        name: coalesce(name, lit(MISSING_VALUE)).cast("float") for name in feature_cols
    }
    examples = materialize(examples.withColumns(imputed), "examples")
    is_training = train_filter & isnotnull(label_col)
    labelled = examples.filter(is_training).withColumn(
        "label", col(label_col).cast("double")
    )
    held_out = examples.filter(~is_training)
    output_cols = [name for name in examples.columns if name not in feature_cols]

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    with cached(
        assembler.transform(weighted_examples(labelled, [*feature_cols, "label"]))
    ) as train_df:
        if train_df.select("label").distinct().count() < 2:
            return held_out.select(*output_cols, lit(DEFAULT_SCORE).alias("score"))
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=5, weightCol="weight", seed=SEED
        )
        model = classifier.fit(train_df)
    scored = model.transform(assembler.transform(held_out))
    return scored.select(
        *output_cols, vector_to_array(col("probability"))[1].alias("score")
    )
