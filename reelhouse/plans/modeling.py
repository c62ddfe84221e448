"""Learned reports: predicted ratings, browsing clusters and vote forecasts.

All three are distributed Spark jobs: feature columns are built with built-in
expressions, models are Spark ML estimators trained on executors, and the vote
forecast is a per-title least-squares fit computed by a partial aggregation, so a
title with very many snapshots is no harder than one with two.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import lenient_int

FEATURE_COLUMNS = ("title_type", "genres", "start_year", "decade", "runtime_minutes", "is_adult")


def _numeric_features(df: DataFrame) -> DataFrame:
    """Catalogue fields as model inputs; unknown values get their own indicator."""
    return df.select(
        "*",
        F.coalesce(F.col("title_type"), F.lit("(unknown)")).alias("f_type"),
        F.coalesce(F.col("start_year").cast("double"), F.lit(0.0)).alias("f_year"),
        F.col("start_year").isNull().cast("double").alias("f_year_missing"),
        F.coalesce(F.col("decade").cast("double"), F.lit(0.0)).alias("f_decade"),
        F.coalesce(F.log1p(F.greatest(F.col("runtime_minutes"), F.lit(0)).cast("double")), F.lit(0.0)).alias(
            "f_runtime"
        ),
        F.col("runtime_minutes").isNull().cast("double").alias("f_runtime_missing"),
        F.coalesce(F.col("is_adult").cast("double"), F.lit(0.5)).alias("f_adult"),
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("f_genres"),
        F.size(F.coalesce(F.col("genres"), F.array())).cast("double").alias("f_genre_count"),
    )


def _feature_stages() -> list:
    return [
        StringIndexer(inputCol="f_type", outputCol="f_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="f_type_idx", outputCol="f_type_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="f_genres", outputCol="f_genre_vec", binary=True, vocabSize=2**31 - 1),
        VectorAssembler(
            inputCols=[
                "f_type_vec", "f_genre_vec", "f_year", "f_year_missing", "f_decade", "f_runtime",
                "f_runtime_missing", "f_adult", "f_genre_count",
            ],
            outputCol="features",
            handleInvalid="keep",
        ),
    ]


def is_holdout_id(tconst: Column) -> Column:
    """Titles whose id ends in 0 or 1 are held out of training."""
    return F.substring(tconst, -1, 1).isin("0", "1")


def predict_missing_ratings(lake_titles: DataFrame, max_iter: int = 60, max_depth: int = 3,
                            seed: int = 7, min_instances: int = 50, step_size: float = 0.1) -> DataFrame:
    """A rating in 1..10 for every title, learned from its catalogue fields only.

    Labels are valid ratings (1..10, not NaN) of rated titles; titles whose id ends
    in 0 or 1 are held out of training for an honest quality check.  Shallow
    boosted trees with a minimum leaf size generalize better than deep ones here:
    the catalogue fields explain only a small part of a rating.
    """
    rating = F.col("average_rating").cast("double")
    labelled = F.col("has_rating") & ~F.isnan("average_rating") & rating.between(1.0, 10.0)
    fields = lake_titles.select(
        "tconst", *FEATURE_COLUMNS,
        F.when(labelled, rating).alias("label"),
        F.coalesce(labelled, F.lit(False)).alias("__labelled"),
    )
    # every stage reads the titles at least once, so they are built once and kept
    data = _numeric_features(fields.checkpoint()).withColumn("is_holdout", F.col("__labelled") & is_holdout_id(F.col("tconst")))
    train = data.where(F.col("__labelled") & ~F.col("is_holdout"))
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                       seed=seed, subsamplingRate=0.8, minInstancesPerNode=min_instances, stepSize=step_size)
    model = Pipeline(stages=[*_feature_stages(), gbt]).fit(train)
    scored = model.transform(data)
    return scored.select(
        "tconst",
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0)).alias("predicted_rating"),
        "is_holdout",
    )


def holdout_rmse(predictions: DataFrame, lake_titles: DataFrame) -> DataFrame:
    """RMSE of the predictions on the holdout, and of always predicting the training mean."""
    rating = F.col("average_rating").cast("double")
    labels = lake_titles.where(
        F.col("has_rating") & ~F.isnan("average_rating") & rating.between(1.0, 10.0)
    ).select("tconst", rating.alias("label"))
    mean = labels.where(~is_holdout_id(F.col("tconst"))).agg(F.avg("label").alias("__mean"))
    held = predictions.where("is_holdout").join(labels, "tconst").crossJoin(F.broadcast(mean))
    return held.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("label"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("__mean") - F.col("label"), 2))).alias("mean_rmse"),
        F.count(F.lit(1)).alias("holdout_titles"),
    )


def title_clusters(lake_titles: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """Cluster titles on rating, popularity, runtime, year and genres for browsing.

    The four numbers are standardized and genres form a vector of length 1, so no field
    dominates.  Unknown and absurd values count as the mean.  Output: tconst, cluster id,
    and the distance to the cluster centre.
    """
    numbers = {
        "f_rating": F.when(F.col("average_rating").between(1, 10), F.col("average_rating").cast("double")),
        "f_votes": F.when(F.col("num_votes") >= 0, F.log1p(F.col("num_votes").cast("double"))),
        "f_runtime": F.when(F.col("runtime_minutes").between(1, 6000), F.log1p(F.col("runtime_minutes").cast("double"))),
        "f_year": F.when(F.col("start_year").between(1870, 2100), F.col("start_year").cast("double")),
    }
    known = lake_titles.select("tconst", F.coalesce("genres", F.array().cast("array<string>")).alias("f_genres"), *(v.alias(c) for c, v in numbers.items()))
    known = known.checkpoint()  # each step below reads all titles
    spread = known.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.avg, F.stddev))).first()
    scaled = {c: (F.col(c) - F.lit(spread[f"avg_{c}"])) / F.lit(spread[f"stddev_{c}"]) if spread[f"stddev_{c}"] else F.lit(0.0) for c in numbers}
    base = known.withColumns({c: F.coalesce(v, F.lit(0.0)) for c, v in scaled.items()})
    stages = [
        CountVectorizer(inputCol="f_genres", outputCol="f_genre_counts", binary=True, vocabSize=2**31 - 1),
        Normalizer(inputCol="f_genre_counts", outputCol="f_genre_vec"),
        VectorAssembler(inputCols=[*numbers, "f_genre_vec"], outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(base)
    scored = model.transform(base)
    centers = model.stages[-1].clusterCenters()
    spark = lake_titles.sparkSession
    # The k centres are a fixed, small table.
    center_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )
    with_center = scored.select("tconst", F.col("cluster").cast("int"), vector_to_array("features").alias("v")).join(
        F.broadcast(center_df), "cluster"
    )
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("v", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return with_center.select("tconst", "cluster", dist.alias("distance"))


def votes_forecast(feed: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Each title's vote count ``weeks_ahead`` weeks after its last snapshot.

    A least-squares line of parsed votes against dump time (in days) per title, from
    the distinct snapshots with parsed votes; the forecast never falls below the
    last observed count.  Titles with one snapshot keep their count (slope 0).
    """
    day = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2000-01-01 00:00:00', dumped_at)") / F.lit(86_400e6)
    snaps = (
        feed.select("tconst", "dumped_at", "loaded_at", lenient_int("numVotes").alias("votes"))
        .where(F.col("votes").isNotNull())
        .distinct()
        .select("tconst", "dumped_at", "loaded_at", "votes", day.alias("x"), F.col("votes").cast("double").alias("y"))
    )
    fit = snaps.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.max(F.struct("dumped_at", "loaded_at", "votes", "x")).alias("last"),
    )
    horizon = F.col("last.x") + F.lit(7.0 * weeks_ahead)
    forecast = F.greatest(F.col("mean_y") + F.col("slope") * (horizon - F.col("mean_x")), F.col("last.votes").cast("double"))
    return fit.select(
        "tconst",
        "snapshots",
        F.col("last.dumped_at").alias("last_dumped_at"),
        F.col("last.votes").alias("last_votes"),
        F.col("slope").alias("votes_per_day"),
        F.expr(f"last.dumped_at + INTERVAL {7 * weeks_ahead} DAYS").alias("forecast_at"),
        F.round(forecast).cast("long").alias("forecast_votes"),
    )
