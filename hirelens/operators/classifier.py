"""Predicting a missing occupation from the ad's text with Spark ML.

Features are hashed word counts of the title, rescaled by IDF; the model is
a multinomial logistic regression.  Titles name the job far more reliably
than descriptions, whose shared boilerplate mostly adds noise.  Training, scoring and hashing all run distributed; the model
is saved so later runs can score without training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.coalesce(F.col("title"), F.lit("")))


def build_pipeline(num_features: int = 1 << 14, max_iter: int = 30, reg: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="occupation", outputCol="label", handleInvalid="error"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_SPLIT, toLowercase=True, minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, family="multinomial"),
        ]
    )


def labelled_rows(ads: DataFrame) -> DataFrame:
    """Rows with a known occupation and a title: the training population."""
    return _text(ads.where(F.col("job_id").isNotNull() & F.col("title").isNotNull() & F.col("occupation").isNotNull()))


def fit(ads: DataFrame, **params) -> PipelineModel:
    return build_pipeline(**params).fit(labelled_rows(ads))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_occupation``, one of the labels seen in training."""
    labels = model.stages[0].labels
    scored = model.transform(_text(rows).withColumn("occupation", F.lit(labels[0])))
    return IndexToString(inputCol="prediction", outputCol="predicted_occupation", labels=labels).transform(scored)


def holdout_accuracy(ads: DataFrame, holdout: F.Column, **params) -> float:
    """Accuracy on labelled rows where ``holdout`` holds, training on the others."""
    labelled = labelled_rows(ads)
    model = build_pipeline(**params).fit(labelled.where(~holdout))
    test = labelled.where(holdout)
    labels = model.stages[0].labels
    seen = test.where(F.col("occupation").isin(labels))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_occupation", labels=labels).transform(model.transform(seen))
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_occupation") == F.col("occupation")).alias("hit")).first()
    total = test.count()
    return 0.0 if total == 0 else stats["hit"] / total


@dataclass
class OccupationPredictions:
    predictions: DataFrame
    holdout_accuracy: float
    model_path: str


def predict_missing_occupations(ads: DataFrame, model_path: str, holdout: F.Column | None = None) -> OccupationPredictions:
    """Train on all labelled ads, save the model, and predict ads with a title but no occupation.

    One prediction per distinct job_id; when an id has several such rows, the
    row with the smallest title is scored.  With ``holdout`` given, the
    accuracy of a model trained without those rows is measured on them first.
    """
    accuracy = holdout_accuracy(ads, holdout) if holdout is not None else float("nan")
    model = fit(ads)
    model.write().overwrite().save(model_path)
    missing = ads.where(F.col("job_id").isNotNull() & F.col("title").isNotNull() & F.col("occupation").isNull())
    one_per_ad = missing.groupBy("job_id").agg(F.min("title").alias("title"))
    predictions = predict(PipelineModel.load(model_path), one_per_ad).select("job_id", "predicted_occupation")
    return OccupationPredictions(predictions, accuracy, model_path)


def occupation_mismatches(ads: DataFrame, folds: int = 2) -> DataFrame:
    """Labelled ads whose occupation disagrees with the one their title predicts.

    Predictions are cross-fitted: ads are split into ``folds`` parts by a hash
    of ``job_id`` and each part is scored by a model trained on the others, so
    no ad is judged by a model that saw its own label.  Returns ``(job_id,
    title, occupation, predicted_occupation, confidence)`` for the rows where
    prediction and label differ; ``confidence`` is the predicted class's
    probability, for ranking which labels to review first.
    """
    labelled = labelled_rows(ads).withColumn("_fold", F.pmod(F.xxhash64("job_id"), F.lit(folds)))
    parts = []
    for fold in range(folds):
        model = build_pipeline().fit(labelled.where(F.col("_fold") != fold))
        labels = model.stages[0].labels
        held_out = labelled.where((F.col("_fold") == fold) & F.col("occupation").isin(labels))
        scored = IndexToString(inputCol="prediction", outputCol="predicted_occupation", labels=labels).transform(
            model.transform(held_out)
        )
        parts.append(
            scored.select(
                "job_id",
                "title",
                "occupation",
                "predicted_occupation",
                F.array_max(vector_to_array("probability")).alias("confidence"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("predicted_occupation") != F.col("occupation"))
