"""Learning from catalog attributes: rating regression, high-rating classifier, clusters.

Features come from title attributes only: the title type (one-hot), the genre
elements (multi-hot), the runtime read as a lenient integer, the start year and
the adult flag, with indicator columns for missing values.  Models are Spark ML
pipelines, trained with distributed tree or gradient aggregations; nothing is
collected to the driver.  Held-out titles are those whose tconst digits, read as a
number, are divisible by 5.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.functions.numeric import is_number, lenient_int
from marquee.sources.catalog import load_catalog

FEATURES = "features"


def title_attributes(titles: DataFrame) -> DataFrame:
    """Model inputs per title: type, distinct genre elements, runtime, year and adult flag."""
    minutes = lenient_int("runtimeMinutes")
    return titles.select(
        "tconst",
        F.coalesce(F.col("titleType"), F.lit("(none)")).alias("typeKey"),
        F.coalesce(F.array_distinct(split_list("genres")), F.array().cast("array<string>"))
         .alias("genreList"),
        F.coalesce(minutes, F.lit(0)).cast("double").alias("runtime"),
        minutes.isNull().cast("double").alias("runtimeMissing"),
        F.coalesce(F.col("startYear"), F.lit(0)).cast("double").alias("year"),
        F.col("startYear").isNull().cast("double").alias("yearMissing"),
        F.coalesce(F.col("isAdult") == 1, F.lit(False)).cast("double").alias("adult"))


def feature_stages(examples: DataFrame) -> list:
    """Pipeline stages that turn :func:`title_attributes` into a ``features`` vector.

    The vocabulary has room for every genre of ``examples``.
    """
    genres = examples.select(F.explode("genreList").alias("genre")).agg(F.count_distinct("genre")).first()[0]
    return [
        StringIndexer(inputCol="typeKey", outputCol="typeIndex", handleInvalid="keep"),
        OneHotEncoder(inputCols=["typeIndex"], outputCols=["typeVector"], handleInvalid="keep"),
        CountVectorizer(inputCol="genreList", outputCol="genreVector", binary=True, minDF=1.0,
                        vocabSize=max(1, genres)),
        VectorAssembler(inputCols=["typeVector", "genreVector", "runtime", "runtimeMissing", "year",
                                   "yearMissing", "adult"], outputCol=FEATURES),
    ]


def rating_examples(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles with a usable rating (1 to 10), their attributes and a held-out flag."""
    usable = ratings.where(is_number("averageRating") &
                           F.col("averageRating").between(1.0, 10.0)).select("tconst", "averageRating")
    digits = F.regexp_extract("tconst", r"^tt([0-9]+)$", 1).try_cast("decimal(38,0)")
    return (title_attributes(titles).join(usable, "tconst", "inner")
            .withColumn("label", F.col("averageRating").cast("double"))
            .withColumn("heldOut", F.coalesce(digits % 5 == 0, F.lit(False))))


def fit_rating_regression(train: DataFrame, max_iter: int = 20, max_depth: int = 4) -> PipelineModel:
    model = GBTRegressor(featuresCol=FEATURES, labelCol="label", maxIter=max_iter,
                         maxDepth=max_depth, seed=7)
    return Pipeline(stages=feature_stages(train) + [model]).fit(train)


def rating_regression(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predicted average rating of every held-out title, from a model fitted on the rest."""
    examples = rating_examples(titles, ratings)
    model = fit_rating_regression(examples.where(~F.col("heldOut")))
    return (model.transform(examples.where(F.col("heldOut")))
                 .select("tconst", F.col("prediction").alias("predictedRating")))


def high_rating_classifier(titles: DataFrame, ratings: DataFrame, threshold: float = 8.0,
                           max_iter: int = 20, max_depth: int = 4) -> DataFrame:
    """Probability that each held-out title is rated ``threshold`` or more."""
    examples = rating_examples(titles, ratings).withColumn(
        "label", (F.col("averageRating") >= F.lit(threshold).cast("float")).cast("double"))
    classifier = GBTClassifier(featuresCol=FEATURES, labelCol="label", maxIter=max_iter,
                               maxDepth=max_depth, seed=7)
    train = examples.where(~F.col("heldOut"))
    model = Pipeline(stages=feature_stages(train) + [classifier]).fit(train)
    return (model.transform(examples.where(F.col("heldOut")))
                 .select("tconst", vector_to_array("probability")[1].alias("probability")))


def title_clusters(titles: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Every title with a cluster of similar attributes (type, genres, runtime, year).

    Numeric attributes are standardised so no single one dominates the distance;
    k-means (k-means|| initialisation) runs as distributed aggregations.
    """
    scaled = FEATURES + "Scaled"
    attrs = title_attributes(titles)
    stages = feature_stages(attrs) + [
        StandardScaler(inputCol=FEATURES, outputCol=scaled, withMean=False, withStd=True),
        KMeans(featuresCol=scaled, predictionCol="clusterId", k=k, seed=seed)]
    model = Pipeline(stages=stages).fit(attrs)
    return (model.transform(attrs)
                 .join(titles.select("tconst", "titleType", "startYear"), "tconst")
                 .select("tconst", "titleType", "startYear", F.col("clusterId").cast("int")))


# ---------------------------------------------------------------------------

def rating_regression_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return rating_regression(c.titles, c.ratings)


def high_rating_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    c = load_catalog(spark, root)
    return high_rating_classifier(c.titles, c.ratings)


def title_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return title_clusters(load_catalog(spark, root).titles)
