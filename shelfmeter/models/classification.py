"""Train and evaluate logistic regression models on numeric and categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import local_frame
from shelfmeter.workspace import staging_folder

_HASHED_CATEGORIES = 4096


def fit_classifier(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> PipelineModel:
    """Fit a logistic regression pipeline that predicts the boolean `label_col`.

    `numeric_cols` must be non-null. `categorical_cols` may contain nulls, or unseen values at inference time.
    The result does not depend on the order or partitioning of the examples. One featureless example per class
    is added, so fitting succeeds even if a class is missing or the input is empty.
    """
    feature_cols = [
        *(F.col(name).cast("double") for name in numeric_cols),
        *categorical_cols,
    ]
    training = examples.select(
        F.col(label_col).cast("double").alias("label"), *feature_cols
    )
    empty_features = [0.0] * len(numeric_cols) + [None] * len(categorical_cols)
    dummy_examples = local_frame(
        examples.sparkSession,
        [[0.0, *empty_features], [1.0, *empty_features]],
        training.schema,
    )
    stages = [
        FeatureHasher(
            inputCols=list(categorical_cols),
            categoricalCols=list(categorical_cols),
            numFeatures=_HASHED_CATEGORIES,
            outputCol="categories",
        ),
        VectorAssembler(inputCols=[*numeric_cols, "categories"], outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(training.union(dummy_examples))
    # Save and reload the model to drop its training summary. The summary references the SparkSession, which
    # cannot be serialized into tasks once any of its jobs has used observed metrics.
    with staging_folder(examples.sparkSession) as staging_dir:
        model.save(f"{staging_dir}/model")
        return PipelineModel.load(f"{staging_dir}/model")


def predicted_probability() -> Column:
    """Return the positive-class probability from a classifier's output."""
    return vector_to_array("probability")[1]


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Compute the ROC AUC, with ties counting as half. Return None unless both classes are present."""
    scored = df.select(
        F.col(label_col).cast("double").alias("label"),
        F.col(score_col).cast("double").alias("score"),
    )
    if scored.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored
    )
