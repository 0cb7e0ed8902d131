"""Binary classification of rows from sets of string features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    exp,
    lit,
    split,
    unwrap_udt,
)

from wardlake.storage.scratch import materialize

TRAIN = "train"

# Feature hashing keeps the model size independent of the vocabulary and handles unseen features.
_NUM_FEATURES = 1 << 14
_MAX_ITERATIONS = 20


def score_rows(
    examples: DataFrame, label_col: str, score_col: str, l2_penalty: float
) -> DataFrame:
    """Fit an L2-regularized logistic regression and replace ``features`` with ``score_col``.

    The model is trained only on rows whose ``split`` is 'train'. Unless both classes are present,
    no model is fitted and every score is the training base rate, or 0 without training rows.
    """
    examples = materialize(examples)
    is_training = col("split") == TRAIN
    target = col(label_col).cast("double")
    train_count, base_rate = (
        examples.filter(is_training).agg(count("*"), avg(target)).first()
    )
    if base_rate in (None, 0, 1):
        return examples.withColumn(score_col, lit(base_rate or 0.0)).drop("features")

    vectors = HashingTF(
        inputCol="features", outputCol="vector", numFeatures=_NUM_FEATURES, binary=True
    ).transform(examples)
    model = LogisticRegression(
        featuresCol="vector",
        # MLlib regularizes the mean loss; divide by the row count so more data outweighs the prior.
        regParam=l2_penalty / train_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(vectors.filter(is_training).select("vector", target.alias("label")))
    return vectors.withColumn(score_col, _predict_probability(model, "vector")).drop(
        "features", "vector"
    )


def _predict_probability(
    model: LogisticRegressionModel, binary_vector_col: str
) -> Column:
    """Return the model's predicted probability as a column expression.

    ``model.transform`` would send the training summary to the executors, and with it the session,
    which Spark 4.1 can't serialize once an audit has observed metrics in it.
    """
    weights_csv = ",".join(map(repr, model.coefficients.toArray().tolist()))
    weights = split(lit(weights_csv), ",").cast("array<double>")
    indices = unwrap_udt(binary_vector_col).indices
    margin = aggregate(
        indices, lit(model.intercept), lambda acc, index: acc + weights[index]
    )
    return 1 / (1 + exp(-margin))
