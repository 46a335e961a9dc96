"""Rating models judged on held-out titles, and title clusters."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marquee.plans import learning
from marquee.sources.catalog import load_catalog


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    cat = load_catalog(spark, f"{data_dir}/sf0.1")
    return cat, learning.rating_examples(cat.titles, cat.ratings)


def test_held_out_set(examples):
    _, ex = examples
    held = ex.where(F.col("heldOut")).select("tconst").collect()
    assert held and all(int(r.tconst[2:]) % 5 == 0 for r in held)
    assert ex.where(~F.col("heldOut")).where(
        F.expr("cast(substr(tconst, 3) as bigint) % 5 = 0")).count() == 0


def test_regression_beats_mean(examples):
    cat, ex = examples
    test = ex.where(F.col("heldOut")).select("tconst", "label")
    mean = ex.where(~F.col("heldOut")).agg(F.avg("label")).first()[0]
    pred = learning.rating_regression(cat.titles, cat.ratings).join(test, "tconst")
    r = pred.agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg((F.col("predictedRating") - F.col("label")) ** 2)).alias("rmse"),
                 F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("base")).first()
    assert r.n == test.count() and r.n >= 1000
    assert r.rmse <= 0.95 * r.base


def test_classifier_auc(examples):
    cat, ex = examples
    test = ex.where(F.col("heldOut")).select(
        "tconst", (F.col("averageRating") >= 8.0).cast("double").alias("y"))
    scored = learning.high_rating_classifier(cat.titles, cat.ratings).join(test, "tconst")
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(scored)
    assert auc >= 0.62


def test_clusters_cover_every_title(spark, small):
    cat = load_catalog(spark, small)
    clusters = learning.title_clusters(cat.titles, k=6)
    assert clusters.count() == cat.titles.count()
    ids = {r.clusterId for r in clusters.select("clusterId").distinct().collect()}
    assert ids <= set(range(6)) and len(ids) > 1
