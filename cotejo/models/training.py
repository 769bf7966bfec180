"""Helpers for fitting Spark ML classifiers, with fallbacks for empty or single-class training data.

Training DataFrames must have ``features``, ``label`` and ``weight`` columns.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, pmod

from cotejo.sinks.scratch import materialize


def held_out(key_col: str, modulus: int = 5) -> Column:
    """Return whether a row is held out of training for model evaluation."""
    return pmod(key_col, lit(modulus)) == 0


def collapse_to_weighted_examples(examples: DataFrame, *feature_cols: str) -> DataFrame:
    """Collapse duplicate examples into one row with a ``weight``, so fitting scans fewer rows."""
    return materialize(
        examples.groupBy(*feature_cols, "label").agg(count("*").alias("weight"))
    )


def build_logistic_regression(penalty: float) -> LogisticRegression:
    """Build a weighted logistic regression for features of similar scale.

    Standardisation is disabled so that rare features are regularised as strongly as common ones.
    """
    return LogisticRegression(
        regParam=penalty,
        standardization=False,
        maxIter=40,
        tol=1e-4,
        weightCol="weight",
    )


def predict_label(
    train_df: DataFrame, target_df: DataFrame, classifier: Estimator, output_col: str
) -> DataFrame:
    """Fit on string labels and add predictions to ``target_df``, null if ``train_df`` is empty."""
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    labels = list(indexer_model.labels)
    if len(labels) < 2:
        return target_df.withColumn(
            output_col, lit(labels[0] if labels else None).cast("string")
        )
    model = (
        classifier.setLabelCol("class")
        .setWeightCol("weight")
        .fit(indexer_model.transform(train_df))
    )
    predicted_label = get(lit(labels), col("prediction").cast("int"))
    return model.transform(target_df).select(
        *target_df.columns, predicted_label.alias(output_col)
    )


def predict_probability(
    train_df: DataFrame,
    target_df: DataFrame,
    penalty: float,
    untrained: Column | None = None,
) -> DataFrame:
    """Fit on 0/1 labels and add the positive-class probability to ``target_df`` as ``score``.

    If either class is missing from ``train_df``, the score falls back to ``untrained`` when given
    and to the Laplace-smoothed base rate otherwise.
    """
    class_weights = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_weights) < 2:
        base_rate = (class_weights.get(1, 0) + 1) / (sum(class_weights.values()) + 2)
        return target_df.withColumn(
            "score", lit(base_rate) if untrained is None else untrained
        )
    model = build_logistic_regression(penalty).fit(train_df)
    score = F.round(vector_to_array("probability")[1], 6)
    return model.transform(target_df).select(*target_df.columns, score.alias("score"))
