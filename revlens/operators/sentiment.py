"""A review-text sentiment model trained from the stored labels.

Reviews carry a sentiment label from an upstream scorer.  This operator
learns to predict that label from the review text alone with Spark ML
(word and word-pair hashing features, TF-IDF, multinomial logistic
regression), holds out a random share of review ids that is never used for
fitting, reports the held-out accuracy and labels every review with text.
Training and scoring are distributed; only model coefficients reach the
driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, \
    VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import has_text
from revlens.schemas import SENTIMENT_LABELS

log = logging.getLogger(__name__)

HOLDOUT_PERCENT = 30
HOLDOUT_SEED = 20240101
NUM_FEATURES = 1 << 15


@dataclass
class SentimentResult:
    predictions: DataFrame
    held_out_accuracy: float | None
    model: PipelineModel
    model_path: str | None


def holdout_flag(review_id, percent: int = HOLDOUT_PERCENT, seed: int = HOLDOUT_SEED):
    """Pseudo-random, label-blind hold-out by hashing the review id."""
    return F.pmod(F.xxhash64(F.lit(seed), review_id), F.lit(100)) < percent


def _pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="review_text", outputCol="words", pattern=r"\s+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf1 = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=NUM_FEATURES)
    tf2 = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=NUM_FEATURES)
    both = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    label = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=60, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[tok, pairs, tf1, tf2, both, idf, label, lr])


def review_sentiment_model(reviews: DataFrame, model_path: str | None = None) -> SentimentResult:
    texts = reviews.where(F.col("review_id").isNotNull() & has_text(F.col("review_text")))
    labelled = texts.where(F.col("sentiment").isin(*SENTIMENT_LABELS)).select(
        "review_id", "review_text", "sentiment").withColumn("held_out", holdout_flag(F.col("review_id")))
    train = labelled.where(~F.col("held_out"))
    model = _pipeline().fit(train)
    labels = model.stages[-2].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)

    test = to_label.transform(model.transform(labelled.where(F.col("held_out"))))
    acc_row = test.agg(F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("acc")).first()
    accuracy = acc_row.acc if acc_row else None
    log.info("sentiment model held-out accuracy: %s", accuracy)
    if model_path:
        model.write().save(model_path)

    distinct = texts.select("review_id", "review_text").distinct().withColumn(
        "held_out", holdout_flag(F.col("review_id")))
    scored = to_label.transform(model.transform(distinct.withColumn("sentiment", F.lit(labels[0]))))
    preds = scored.select("review_id", "review_text", "predicted", "held_out")
    return SentimentResult(preds, accuracy, model, model_path)
