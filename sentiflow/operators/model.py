"""The sentiment classifier: a five-stage MLlib pipeline, its presets, scoring and persistence.

Stages: tokenize -> remove stop words -> hashed TF -> IDF -> multinomial logistic regression.
All of them run on the JVM; scoring is a chain of narrow projections with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import takewhile

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.features import NUM_FEATURES, hashing_tf, stop_words_remover, tokenizer


@dataclass(frozen=True)
class ModelSettings:
    """Hyper-parameters of the pipeline."""

    num_features: int = NUM_FEATURES
    reg_param: float = 1.0
    elastic_net_param: float = 0.0
    max_iter: int = 20
    tol: float = 1e-6


# Unpenalized baseline and the tuned winner (10,000 buckets, L2 strength 1.0).
BASELINE = ModelSettings(reg_param=0.0, elastic_net_param=0.0)
TUNED_WINNER = ModelSettings(reg_param=1.0, elastic_net_param=0.0)


def logistic_regression(settings: ModelSettings, label_col: str = "label",
                        prediction_col: str = "prediction") -> LogisticRegression:
    """Three-class logistic regression with intercept and standardization.

    ``family='multinomial'`` keeps three outputs even when a small sample lacks a class.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        predictionCol=prediction_col,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net_param,
        tol=settings.tol,
        fitIntercept=True,
        standardization=True,
        family="multinomial",
    )


def feature_stages(settings: ModelSettings, text_col: str = "reviewText"):
    return [
        tokenizer(text_col, "words"),
        stop_words_remover("words", "filtered"),
        hashing_tf("filtered", "rawFeatures", settings.num_features),
        IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0),
    ]


def build_pipeline(settings: ModelSettings = TUNED_WINNER, label_col: str = "label",
                   prediction_col: str = "prediction", text_col: str = "reviewText") -> Pipeline:
    return Pipeline(stages=[*feature_stages(settings, text_col),
                            logistic_regression(settings, label_col, prediction_col)])


def fit(train: DataFrame, settings: ModelSettings = TUNED_WINNER, label_col: str = "label",
        prediction_col: str = "prediction") -> PipelineModel:
    """Fit the whole chain (IDF included) on ``train``, which must have text and label."""
    return fit_pipeline(build_pipeline(settings, label_col, prediction_col), train, label_col)


def fit_pipeline(pipeline: Pipeline, train: DataFrame, label_col: str = "label") -> PipelineModel:
    """Fit a pipeline whose first stages only prepare text, up to the column ``rawFeatures``.

    Weighting words and fitting the classifier read the rows three times; the text is prepared for the first only.
    """
    ready = list(takewhile(lambda stage: isinstance(stage, Transformer), pipeline.getStages()))
    rows = PipelineModel(ready).transform(train).select("rawFeatures", label_col).persist()
    try:
        fitted = Pipeline(stages=pipeline.getStages()[len(ready):]).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel([*ready, *fitted.stages])


_STAGE_OUTPUTS = ["words", "filtered", "rawFeatures", "features", "rawPrediction", "probability"]


def score(model: PipelineModel, df: DataFrame, prediction_col: str = "prediction",
          probabilities: bool = True, text_col: str = "reviewText") -> DataFrame:
    """Score rows with non-null text: adds per-class probabilities and the predicted class.

    Rows with null text are left out rather than failing the tokenizer.  The most probable
    class wins, ties to the lower class.
    """
    scored = model.transform(df.where(F.col(text_col).isNotNull()))
    if probabilities:
        # ``get`` gives null for a class the model never saw, rather than failing.
        p = vector_to_array("probability")
        scored = (
            scored.withColumn("prob_negative", F.get(p, 0))
            .withColumn("prob_neutral", F.get(p, 1))
            .withColumn("prob_positive", F.get(p, 2))
        )
    return scored.drop(*[c for c in _STAGE_OUTPUTS if c in scored.columns])


def prediction_column(model: PipelineModel) -> str:
    return model.stages[-1].getOrDefault("predictionCol")


def save(model: PipelineModel, path: str) -> None:
    """Persist the fitted pipeline to a new folder (an existing one is an error, not replaced)."""
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
