"""Train, save and apply a probabilistic binary classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlens.models.features import FEATURES
from orderlens.operators.cleaning import drop_null_keys
from orderlens.sources.scratch import staged

# Feature hashing keeps the model size fixed, however many misspelt states and methods the data has.
_HASH_BUCKETS = 4096

# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
_REGULARIZATION_STRENGTH = 4.0


def _aggregate_examples(examples: DataFrame, label_col: str) -> DataFrame:
    """Count the labelled examples for each combination of features and label."""
    labelled = drop_null_keys(examples, label_col).withColumn(
        "label", col(label_col).cast("double")
    )
    # One example per class with null features acts as a prior if either or both classes are absent.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    group_cols = [*FEATURES, "label"]
    counts = (
        labelled.unionByName(prior, allowMissingColumns=True)
        .groupBy(*group_cols)
        .count()
    )
    # Sort so that floating-point rounding, and hence the fit, does not depend on input row order.
    return counts.sortWithinPartitions(*group_cols)


def train(examples: DataFrame, label_col: str, model_path: str) -> None:
    """Fit a logistic regression to the examples with a non-null label, and save it to a new path.

    Features have low cardinality, so identical examples are aggregated into weighted rows. The fit
    is the same, but the data scanned per iteration stops growing with the number of orders.
    """
    with staged(_aggregate_examples(examples, label_col)) as weighted_examples:
        example_count = weighted_examples.agg(F.sum("count")).first()[0]
        hasher = FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION_STRENGTH / example_count,
            standardization=False,
            tol=1e-4,
        )
        Pipeline(stages=[hasher, regression]).fit(weighted_examples).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a saved model to each example."""
    predictions = PipelineModel.load(model_path).transform(examples)
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )
