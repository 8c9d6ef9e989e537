"""A text sentiment classifier learned from human labels, with Spark ML.

Features come from the text alone: the four scores of the lexicon job (compound, positive,
negative and neutral shares). A multinomial logistic regression learns where human annotators
draw the lines between positive, neutral and negative. With the few hundred labelled posts a
feed typically has, these dense features generalise better than hashed word counts, which
need far more examples per word. Training is distributed by Spark ML; applying the model is a
per-row transformation with no shuffle beyond the lexicon scoring job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from feedpulse.operators.sentiment import SCORE_COLUMNS


@dataclass(frozen=True)
class SentimentClassifier:
    """A fitted feature and regression pipeline plus the label names of its class indices."""

    labels: list[str]
    model: PipelineModel


def build_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    """Lexicon-score features and a multinomial logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=SCORE_COLUMNS, outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label_index",
                family="multinomial",
                regParam=reg_param,
                maxIter=max_iter,
            ),
        ]
    )


def train(labelled: DataFrame) -> SentimentClassifier:
    """Fit on rows with the lexicon score columns and ``label``."""
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(labelled)
    model = build_pipeline().fit(indexer.transform(labelled))
    return SentimentClassifier(list(indexer.labels), model)


def predict(trained: SentimentClassifier, df: DataFrame) -> DataFrame:
    """Add ``predicted`` (positive, neutral or negative) to rows with the lexicon score columns."""
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=trained.labels)
    return to_label.transform(trained.model.transform(df))
