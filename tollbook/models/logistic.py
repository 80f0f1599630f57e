"""Logistic regression on categorical feature tags, shared by the classifiers."""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.models.softmax import (
    fit_softmax,
    build_feature_layers,
    compute_probabilities,
)
from tollbook.workspace import checkpoint

NUM_HASH_FEATURES = 1 << 16
MAX_ITERATIONS = 300
TOLERANCE = 1e-4
# Up to this many distinct examples, an iteration costs little more than job startup, so MLlib's many are affordable.
FEW_EXAMPLES = 200_000


def make_tag(name: str, value: Column) -> Column:
    """Build a ``name=value`` tag. A null value produces the tag ``name=``."""
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))


def log2_bucket(count: Column) -> Column:
    """Bucket a count by powers of two: 0, 1, 2-3, 4-7 and so on. Negative counts map to -1."""
    return F.when(count > 0, F.floor(F.log2(count)) + 1).otherwise(
        F.signum(count).cast("long")
    )


def _slots() -> Column:
    return F.unwrap_udt("features")["indices"].alias("slots")


def _build_model_from_weights(
    spark: SparkSession, weights: np.ndarray
) -> LogisticRegressionModel:
    """Build a model by fitting with both bounds set to ``weights``, since MLlib has no public model constructor."""
    num_classes = len(weights)
    num_features = weights.shape[1] - 1
    coefficients = DenseMatrix(num_classes, num_features, weights[:, :-1].ravel("F"))
    intercepts = DenseVector(weights[:, -1])
    estimator = LogisticRegression(
        family="multinomial",
        maxIter=0,
        lowerBoundsOnCoefficients=coefficients,
        upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercepts,
        upperBoundsOnIntercepts=intercepts,
    )
    # Features need non-zero variance to keep their weights, and small values to keep the loss finite.
    features = array_to_vector(
        F.array_repeat(F.col("id") / num_features, num_features)
    ).alias("features")
    return estimator.fit(
        spark.range(num_classes, numPartitions=1).select(
            features, F.col("id").alias("label")
        )
    )


def fit_tag_model(
    train_df: DataFrame,
    classes: int,
    penalty: float = 0.0005,
    slots: int = NUM_HASH_FEATURES,
) -> PipelineModel:
    """Train a classifier that predicts ``label`` (0 to ``classes - 1``) from the ``tags`` array.

    Tags are hashed into ``slots`` features, and the L2 penalty limits the weight of rare tags.
    Duplicate rows are aggregated into one weighted row. Adding one tagless example per class keeps all
    probabilities above zero. Above ``FEW_EXAMPLES`` distinct rows, :func:`fit_softmax` minimises the same loss.
    """
    train_df = train_df.select("tags", F.col("label").cast("double"))
    encoder = HashingTF(
        numFeatures=slots, binary=True, inputCol="tags", outputCol="features"
    )
    priors_df = train_df.sparkSession.range(classes, numPartitions=1).select(
        F.array().cast("array<string>").alias("tags"),
        F.col("id").cast("double").alias("label"),
    )
    weighted_df = checkpoint(
        encoder.transform(train_df.unionByName(priors_df))
        .groupBy("features", "label")
        .count()
    )
    if weighted_df.count() <= FEW_EXAMPLES:
        estimator = LogisticRegression(
            weightCol="count",
            regParam=penalty,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        model = estimator.fit(weighted_df)
        iterations = model.summary.totalIterations
    else:
        # With two classes, each gets half the binomial weight. That halves the L2 term, so double the penalty.
        softmax_penalty = 2 * penalty if classes == 2 else penalty
        sparse_df = weighted_df.select(_slots(), "label", "count")
        weights, iterations = fit_softmax(
            sparse_df, classes, slots, softmax_penalty, TOLERANCE, MAX_ITERATIONS
        )
        model = _build_model_from_weights(train_df.sparkSession, weights)
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"the classifier did not converge in {MAX_ITERATIONS} iterations",
            RuntimeWarning,
        )
    return PipelineModel([encoder, model])


def predict_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace the ``tags`` column with ``probabilities``, an array with one entry per class."""
    encoder, classifier = model.stages
    # Score in NumPy: when many features are unused, MLlib stores sparse weights and scans all of them for every row.
    weights = np.column_stack(
        [classifier.coefficientMatrix.toArray(), classifier.interceptVector.toArray()]
    )
    relative_weights = np.ascontiguousarray(
        weights if len(weights) == 1 else weights[1:] - weights[0]
    )

    @F.arrow_udf("array<double>")
    def predict_udf(slots: pa.Array) -> pa.Array:
        row_order, layers = build_feature_layers(slots, relative_weights.shape[1] - 1)
        probabilities = compute_probabilities(relative_weights, layers).T[
            np.argsort(row_order)
        ]
        return pa.FixedSizeListArray.from_arrays(
            probabilities.ravel(), len(relative_weights) + 1
        ).cast(pa.list_(pa.float64()))

    return encoder.transform(df).select(
        *df.drop("tags").columns, predict_udf(_slots()).alias("probabilities")
    )
