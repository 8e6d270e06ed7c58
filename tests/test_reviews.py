"""The learned link classifier, judged by held-out accuracy on the review tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobsieve.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_link_classifier_held_out_accuracy(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    predicted = jobs.vacancy_link_classifier(spark, folder)
    labels = spark.read.parquet(f"{folder}/review_labels.parquet")
    held = labels.filter(F.col("is_vacancy").isNotNull() & (F.col("review_id") % 5 == 0))
    joined = held.join(predicted, "review_id", "left")
    stats = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted").alias("n_predicted"),
        F.avg((F.col("predicted") == F.col("is_vacancy")).cast("double")).alias("accuracy"),
        F.min("probability").alias("p_min"),
        F.max("probability").alias("p_max"),
    ).first()
    assert predicted.count() == stats.n == stats.n_predicted
    assert stats.accuracy >= 0.86, stats.accuracy
    assert 0.0 <= stats.p_min <= stats.p_max <= 1.0
