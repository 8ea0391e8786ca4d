"""The sentiment model is judged on reviews it never saw during fitting."""

import os
import tempfile

from pyspark.sql import functions as F

from revlens.operators import sentiment
from revlens.schemas import SENTIMENT_LABELS
from revlens.sources.tables import Tables


def test_held_out_accuracy_and_shape(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    reviews = Tables(spark, root).reviews
    model_dir = os.path.join(tempfile.mkdtemp(prefix="revlens-model-"), "model")
    res = sentiment.review_sentiment_model(reviews, model_dir)
    assert res.held_out_accuracy is not None and res.held_out_accuracy >= 0.8
    assert os.path.isdir(model_dir)
    preds = res.predictions
    assert preds.where(~F.col("predicted").isin(*SENTIMENT_LABELS)).count() == 0
    assert preds.groupBy("review_id", "review_text").count().where("count > 1").count() == 0
    labelled = reviews.where(F.col("sentiment").isin(*SENTIMENT_LABELS) & F.col("review_text").rlike(r"\S")
                             & F.col("review_id").isNotNull())
    ids = labelled.select("review_id").distinct().withColumn("h", sentiment.holdout_flag(F.col("review_id")))
    frac = ids.where("h").count() / ids.count()
    assert frac >= 0.2
    # Recompute accuracy independently from the returned predictions.
    joined = labelled.join(preds.where("held_out"), ["review_id", "review_text"])
    acc = joined.agg(F.avg((F.col("predicted") == F.col("sentiment")).cast("double"))).first()[0]
    assert acc >= 0.8
