"""Text classification for routing rows to output streams, trained on labelled examples."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyflow.operators.sizing import with_task_group

# Words are hashed into a fixed number of features, so the model does not grow with the vocabulary.
FEATURES = 1 << 17

# Limit the model size: it has one weight per label and feature, and every task holds it in memory.
_MAX_WEIGHTS = 1 << 24

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def _with_text(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_text", coalesce(text_col, lit("")))


def train_router(
    labelled_df: DataFrame, text_col: str, label_col: str, features: int = FEATURES
) -> PipelineModel | None:
    """Train a naive Bayes model to predict `label_col` from the terms in `text_col`. Return None if no row has a label.

    Complement naive Bayes (Rennie et al., ICML 2003) is robust to class imbalance.
    Training is a single scan with two-stage aggregation, and prediction needs no shuffle.
    """
    training_df = _with_text(labelled_df.filter(col(label_col).isNotNull()), text_col)
    num_labels = training_df.select(label_col).distinct().count()
    if not num_labels:
        return None
    if num_labels * features > _MAX_WEIGHTS:
        raise ValueError(
            f"{num_labels} labels leave room for {_MAX_WEIGHTS // num_labels} features, not {features}"
        )
    indexer = StringIndexer(inputCol=label_col, outputCol="_label").fit(training_df)
    feature_stages = [
        RegexTokenizer(
            inputCol="_text", outputCol="_terms", pattern=_TERM_SEPARATOR_PATTERN
        ),
        HashingTF(
            inputCol="_terms", outputCol="_features", numFeatures=features, binary=True
        ),
    ]
    features_df = (
        PipelineModel([indexer, *feature_stages])
        .transform(training_df)
        .select("_label", "_features")
    )
    # Complement naive Bayes uses no class priors, so fitting on summed vectors is equivalent to fitting on each example.
    sums_df = (
        with_task_group(features_df)
        .groupBy("_label", "team")
        .agg(Summarizer.sum(col("_features")).alias("_features"))
    )
    classifier = NaiveBayes(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_index",
        rawPredictionCol="",
        probabilityCol="",
        modelType="complement",
    )
    label_converter = IndexToString(
        inputCol="_index", outputCol="_predicted", labels=list(indexer.labels)
    )
    return PipelineModel([*feature_stages, classifier.fit(sums_df), label_converter])


def predict(
    df: DataFrame, text_col: str, model: PipelineModel | None, output_col: str
) -> DataFrame:
    """Add the predicted label for `text_col` as `output_col`, which is null if `model` is None."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("string"))
    return model.transform(_with_text(df, text_col)).select(
        *df.columns, col("_predicted").alias(output_col)
    )
