"""Binary classifier over categorical feature tokens, shared by the learning jobs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    lit,
    try_divide,
)

from tunewright.sources.outputs import Output

FEATURE_SLOTS = 1 << 14
SCORE_STEPS = 10_000


def tokens(**features: Column) -> Column:
    """Build an array of ``name=value`` feature tokens. Null is treated as its own category."""
    return array(
        *[
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def bucketize_ratio(ratio: Column) -> Column:
    """Bucket a ratio in [0, 1] into quarters, from 0 (below 0.25) to 4 (exactly 1)."""
    return floor(ratio * 4)


def train(examples: DataFrame, label: str) -> LogisticRegressionModel:
    """Fit a logistic regression on the ``tokens`` of rows with a non-null boolean ``label``.

    Duplicate examples are aggregated into weights, so the optimizer only iterates over distinct
    rows. One empty example per class is added so the model can be fitted without labeled data.
    """
    labeled = examples.filter(col(label).isNotNull()).select(
        "tokens", col(label).cast("double")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array(), col("id") * 1.0
    )
    weighted = (
        labeled.union(prior).toDF("tokens", "label").groupBy("tokens", "label").count()
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.02, maxIter=30, tol=1e-4
    )
    return estimator.fit(_hash_features(weighted))


def load_or_train_model(
    out: Output, examples: DataFrame, label: str, model_dir: str | None
) -> LogisticRegressionModel:
    """Load the model from ``model_dir`` if given, or train and publish a new ``model`` version."""
    if model_dir:
        return LogisticRegressionModel.load(model_dir)
    model = train(examples, label)
    out.publish(out.next_version("model"), model.save)
    return model


def with_probability(
    model: LogisticRegressionModel, rows: DataFrame, name: str
) -> DataFrame:
    """Score ``rows``, replacing ``tokens`` with the positive-class probability column ``name``."""
    passthrough_cols = [column for column in rows.columns if column != "tokens"]
    scored = model.transform(_hash_features(rows))
    return scored.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias(name)
    )


def quality(scored: DataFrame, probability_col: str, label: str) -> DataFrame:
    """Summarize the labeled rows in one row: count, positive rate, mean probability and ROC AUC.

    AUC is computed from a histogram with ``SCORE_STEPS`` steps, so only the bins need sorting.
    """
    histogram = (
        scored.filter(col(label).isNotNull())
        .groupBy(F.round(col(probability_col) * SCORE_STEPS).alias("step"))
        .agg(
            count_if(label).alias("yes"),
            count_if(~col(label)).alias("no"),
            F.sum(probability_col).alias("expected"),
        )
    )
    neg_below = F.sum("no").over(Window.orderBy("step")) - col("no") / 2
    pos, neg = F.sum("yes"), F.sum("no")
    return histogram.withColumn("no_below", neg_below).agg(
        coalesce(pos + neg, lit(0)).alias("labelled_rows"),
        try_divide(pos, pos + neg).alias("positive_share"),
        try_divide(F.sum("expected"), pos + neg).alias("mean_probability"),
        try_divide(F.sum(col("yes") * col("no_below")), pos * 1.0 * neg).alias(
            "roc_area"
        ),
    )


def _hash_features(rows: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_SLOTS
    )
    return hasher.transform(rows)
