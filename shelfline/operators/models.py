"""Models over the current catalogue, built with Spark MLlib pipelines.

Rows are split into training and held-out sets by a hash of the listing key, so the split is
stable across runs and independent of partitioning. Feature extraction (tag vectors, scaling) and
fitting run as distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.reviews import SPARSE_SUMMARY
from shelfline.operators.listings import KEY

# Share of listings (by key hash) held out from training.
HOLDOUT_SHARE = 0.2


def holdout_flag(share: float = HOLDOUT_SHARE) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(10_000)) < int(share * 10_000)


def _list_vectors(columns: list[str]) -> list[CountVectorizer]:
    return [CountVectorizer(inputCol=c, outputCol=f"{c}_vec", binary=True, vocabSize=2**31 - 1, minDF=1.0)
            for c in columns]


def _numeric(latest: DataFrame) -> DataFrame:
    price = F.col("original_price")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < F.lit(float("inf"))) & (price >= 0)
    return latest.select(
        *KEY, "popular_tags", "genre", "game_details", "languages", "all_review_summary",
        F.when(finite, price).alias("price"),
        F.when(finite, F.log1p(price)).otherwise(F.lit(0.0)).alias("log_price"),
        F.when(finite, 0.0).otherwise(1.0).alias("price_unknown"),
        F.col("is_free").cast("double").alias("free"),
        F.coalesce(F.col("all_review_positive_pct").cast("double") / 100.0, F.lit(0.0)).alias("positive"),
        F.col("all_review_positive_pct").isNull().cast("double").alias("positive_unknown"),
        F.log1p(F.coalesce(F.col("all_review_count"), F.lit(0)).cast("double")).alias("log_reviews"))


def listing_segments(latest: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means segments of listings by price, review standing and tags."""
    data = _numeric(latest)
    pipeline = Pipeline(stages=[
        *_list_vectors(["popular_tags"]),
        VectorAssembler(inputCols=["log_price", "price_unknown", "free", "positive", "positive_unknown",
                                   "log_reviews", "popular_tags_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(data)
    return model.transform(data).select(*KEY, F.col("segment").cast("int"), "price", "positive", "log_reviews")


def fair_price(latest: DataFrame) -> DataFrame:
    """Fair original price from tags, genres, details and languages; residuals flag outliers.

    Fitted on log(1 + price) of priced listings outside the held-out share; every priced listing
    gets a prediction, its residual and whether it lies beyond three residual deviations.
    """
    data = _numeric(latest).where(F.col("price").isNotNull()).withColumn("held_out", holdout_flag())
    lists = ["popular_tags", "genre", "game_details", "languages"]
    pipeline = Pipeline(stages=[
        *_list_vectors(lists),
        VectorAssembler(inputCols=[f"{c}_vec" for c in lists], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="log_fair",
                         regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data).withColumn("residual", F.col("log_price") - F.col("log_fair"))
    spread = scored.where(~F.col("held_out")).select(F.stddev("residual")).scalar()
    return scored.select(*KEY, F.col("price").alias("original_price"),
                         F.expm1("log_fair").alias("fair_price"), "residual",
                         (F.abs("residual") > F.lit(3.0) * spread).alias("is_outlier"), "held_out")


def review_summary_predictions(latest: DataFrame) -> DataFrame:
    """Predicted review summary for every listing, trained on listings with a scored summary.

    Listings with a scored summary outside the held-out share train a multinomial logistic
    regression; ``predicted_summary`` is given for all listings and ``needs_prediction`` marks
    those without enough reviews (no summary, or the sparse summary).
    """
    data = _numeric(latest).withColumn("held_out", holdout_flag())
    scored = F.col("all_review_summary").isNotNull() & (F.col("all_review_summary") != SPARSE_SUMMARY)
    lists = ["popular_tags", "genre", "languages"]
    indexer = StringIndexer(inputCol="all_review_summary", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        *_list_vectors(lists),
        VectorAssembler(inputCols=[*[f"{c}_vec" for c in lists], "log_price", "price_unknown", "free"],
                        outputCol="features"),
        indexer,
        LogisticRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                           regParam=0.05, maxIter=50, family="multinomial"),
    ])
    training = data.where(scored & ~F.col("held_out"))
    model = pipeline.fit(training)
    labels = model.stages[len(lists) + 1].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_summary", labels=labels)
    out = to_text.transform(model.transform(data.withColumn(
        "all_review_summary", F.when(scored, F.col("all_review_summary")))))
    return out.select(*KEY, F.col("all_review_summary").alias("known_summary"), "predicted_summary",
                      (~scored).alias("needs_prediction"), "held_out")
