"""Learned estimates with Spark ML.

Both models are Spark ML pipelines, so feature extraction, training and
scoring run distributed.  Held-out sets are chosen by a hash of the url key,
so the split is random with respect to the data but the same on every run
and every partitioning; all reviews or listings of one restaurant fall on
the same side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, functions as F

from dinestar.functions import clean_tokens, norm, rating_text, read_cost, read_count, read_number, url_key


def held_out(key: F.Column, percent: int = 20, seed: int = 17) -> F.Column:
    """True for about ``percent``% of keys, chosen by a seeded hash."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(100)) < percent


@dataclass
class Evaluation:
    holdout_mae: float
    baseline_mae: float
    train_rows: int
    holdout_rows: int


def _mae(df: DataFrame, prediction: str, label: str) -> float:
    return df.agg(F.avg(F.abs(F.col(prediction) - F.col(label)))).first()[0] or 0.0


# ------------------------------------------------------------ listing ratings

def restaurant_features(raw: DataFrame) -> DataFrame:
    """One row per url key: the mean rating of its rated rows (the label,
    NULL when unrated) and features from the other listing columns."""
    yes = lambda c: F.when(norm(c) == "yes", 1.0).otherwise(0.0)
    rows = raw.select(
        url_key("url").alias("url_key"),
        read_number(rating_text("rate")).alias("rating"),
        F.log1p(F.coalesce(read_count(F.regexp_replace("votes", ",", "")), F.lit(0)).cast("double")).alias("log_votes"),
        read_cost("approx_cost", strip_commas=True).cast("double").alias("cost"),
        yes("online_order").alias("online"), yes("book_table").alias("booking"),
        F.size(F.coalesce(clean_tokens("dish_liked"), F.array())).cast("double").alias("dishes"),
        F.concat(
            F.transform(F.coalesce(clean_tokens("cuisines"), F.array()), lambda t: F.concat(F.lit("cuisine:"), t)),
            F.transform(F.coalesce(clean_tokens("rest_type"), F.array()), lambda t: F.concat(F.lit("kind:"), t)),
            F.array(F.concat(F.lit("type:"), F.coalesce(norm("listed_in_type"), F.lit("")))),
            F.array(F.concat(F.lit("city:"), F.coalesce(norm("listed_in_city"), F.lit("")))),
            F.array(F.concat(F.lit("area:"), F.coalesce(norm("location"), F.lit("")))),
            F.array(F.concat(F.lit("name:"), F.coalesce(norm("name"), F.lit("")))),
            F.transform(F.coalesce(clean_tokens("dish_liked"), F.array()), lambda t: F.concat(F.lit("dish:"), t)),
        ).alias("tags"))
    tags = (rows.select("url_key", F.explode("tags").alias("tag")).distinct()  # so that a much-listed restaurant stays small
            .groupBy(F.col("url_key").alias("tagged")).agg(F.collect_list("tag").alias("tags")))
    return rows.groupBy("url_key").agg(
        F.avg("rating").alias("label"),
        F.max("log_votes").alias("log_votes"), F.avg("log_votes").alias("mean_log_votes"),
        F.coalesce(F.avg("cost"), F.lit(-1.0)).alias("cost"),
        F.max("online").alias("online"), F.max("booking").alias("booking"),
        F.max("dishes").alias("dishes"), F.count(F.lit(1)).cast("double").alias("listing_rows")
    ).join(tags, F.col("url_key").eqNullSafe(F.col("tagged"))).drop("tagged")


#: Tags are hashed to so many features: none is left out, and a restaurant's
#: size in a tree's memory is fixed however many tags there are.
TAG_FEATURES = 1 << 12
#: Restaurants of one training partition.  Trees keep all features of each, 16 KB,
#: and read them again for every level, so more restaurants are more tasks.
TRAINED_TOGETHER = 1 << 13


def rating_pipeline() -> Pipeline:
    tags = HashingTF(inputCol="tags", outputCol="tag_vec", numFeatures=TAG_FEATURES, binary=True)
    assemble = VectorAssembler(inputCols=["log_votes", "mean_log_votes", "cost", "online", "booking",
                                          "dishes", "listing_rows", "tag_vec"], outputCol="features")
    model = GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=3, stepSize=0.1, seed=7)
    return Pipeline(stages=[tags, assemble, model])


def train_rating_model(features: DataFrame) -> tuple[PipelineModel, Evaluation]:
    """Train on 80% of rated restaurants and evaluate on the rest."""
    rated = features.where(F.col("label").isNotNull())
    train = rated.where(~held_out(F.col("url_key")))
    test = rated.where(held_out(F.col("url_key")))
    train_rows = train.count()
    model = rating_pipeline().fit(train.repartition(max(1, math.ceil(train_rows / TRAINED_TOGETHER)), "url_key"))
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("baseline", F.lit(mean))
    return model, Evaluation(_mae(scored, "prediction", "label"), _mae(scored, "baseline", "label"),
                             train_rows, test.count())


def predict_unrated(model: PipelineModel, features: DataFrame) -> DataFrame:
    unrated = features.where(F.col("label").isNull())
    return model.transform(unrated).select(
        "url_key", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))).alias("predicted_rating"))


# ------------------------------------------------------------ review stars

def stars_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z']+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=0)
    model = LinearRegression(featuresCol="features", labelCol="stars", regParam=0.05, elasticNetParam=0.0,
                             maxIter=50)
    return Pipeline(stages=[words, tf, idf, model])


def half_stars(c: F.Column) -> F.Column:
    """Round to the nearest half star and clip to 1..5."""
    return F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.round(c * 2) / 2))


def train_stars_model(reviews: DataFrame) -> tuple[PipelineModel, DataFrame, Evaluation]:
    """Train on reviews of 80% of restaurants; score the held-out reviews."""
    keyed = reviews.where(F.col("stars").isNotNull() & F.col("text").isNotNull()).withColumn(
        "_holdout", held_out(url_key("url")))
    train = keyed.where(~F.col("_holdout"))
    test = keyed.where(F.col("_holdout"))
    model = stars_pipeline().fit(train)
    mean = train.agg(F.avg("stars")).first()[0]
    scored = model.transform(test).select(
        "url", "review_no", "stars", half_stars(F.col("prediction")).alias("predicted_stars"),
        F.lit(mean).alias("baseline"))
    return model, scored, Evaluation(_mae(scored, "predicted_stars", "stars"), _mae(scored, "baseline", "stars"),
                                     train.count(), test.count())
