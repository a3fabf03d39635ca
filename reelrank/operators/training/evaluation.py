"""Model evaluation: coverage gaps, prediction error on unseen ratings, and ranking metrics."""

import math
import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank.functions.times import start_of_day
from reelrank.functions.vectors import is_zero
from reelrank.model import FactorModel, union_sides
from reelrank.operators.parsing.catalogue import with_titles
from reelrank.operators.ratings.log import (
    PAIR_KEY,
    is_like,
    aggregate_rating_cells,
    count_ratings,
    with_movie_mean,
)
from reelrank.operators.scale.sizes import store
from reelrank.operators.scoring.prediction import with_scores_per_model, with_score
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies
from reelrank.operators.training.alternating import Alternation
from reelrank.operators.training.fitting import TrainingSettings, fit
from reelrank.sources.scratch import materialize, scratch_scope

_HOLDOUT_FOLDS = 5


def rmse_agg(prediction: Column) -> Column:
    """Return an aggregate expression for the RMSE over ratings with a non-null prediction."""
    error = col("rating") - prediction
    return sqrt(avg(error * error))


def is_held_out() -> Column:
    """Return a predicate for a deterministic 20% holdout of pairs, spread across all users and movies."""
    return pmod("user_id", lit(_HOLDOUT_FOLDS)) == pmod("movie_id", lit(_HOLDOUT_FOLDS))


def find_coverage_gaps(
    model: FactorModel, ratings: DataFrame, titles: DataFrame
) -> DataFrame:
    """Find coverage gaps between the ratings, model and catalogue, one row per ``side``, ``id`` and ``gap``."""
    movies = with_titles(model.movies.withColumnRenamed("id", "movie_id"), titles)
    factor_flags = union_sides(
        model.users.withColumn("title", lit(None).cast("string")),
        movies.withColumnRenamed("movie_id", "id"),
    ).select(
        "side",
        "id",
        is_zero("features").alias("is_zero"),
        (col("title") == "").alias("is_untitled"),
    )
    gap_checks = {
        "no_vector": isnull("is_zero"),
        "no_ratings": isnull("n_ratings"),
        "zero_vector": col("is_zero"),
        "no_title": col("is_untitled"),
    }
    gaps = array_compact(
        array(*(when(condition, gap) for gap, condition in gap_checks.items()))
    )
    return factor_flags.join(count_ratings(ratings), ["side", "id"], "full").select(
        "side",
        "id",
        explode(gaps).alias("gap"),
        coalesce("n_ratings", lit(0)).alias("n_ratings"),
    )


def error_by_activity(model: FactorModel, ratings: DataFrame, since: date) -> DataFrame:
    """Compute coverage and error on ratings from ``since`` onwards, bucketed by the user's prior rating count."""
    is_test = col("rated_at") >= start_of_day(since)
    error = col("rating") - col("score")
    user_errors = (
        with_score(ratings.filter(is_test).select(*PAIR_KEY, "rating"), model)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            count("score").alias("n_scored"),
            F.sum(error * error).alias("squared_error"),
            F.sum(F.abs(error)).alias("absolute_error"),
        )
    )
    prior_counts = (
        ratings.filter(~is_test).groupBy("user_id").agg(count("*").alias("earlier"))
    )
    n_prior = col("earlier")
    band = (
        when(n_prior >= 100, "100+")
        .when(n_prior >= 10, "10-99")
        .when(n_prior >= 1, "1-9")
        .otherwise("0")
    )
    return (
        user_errors.join(prior_counts, "user_id", "left")
        .withColumn("band", explode(array(band, lit("all"))))
        .groupBy("band")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("n_scored").alias("n_scored"),
            sqrt(try_divide(F.sum("squared_error"), F.sum("n_scored"))).alias("rmse"),
            try_divide(F.sum("absolute_error"), F.sum("n_scored")).alias("mae"),
        )
    )


def evaluate_ranking(
    model: FactorModel, ratings: DataFrame, since: date, k: int = 10
) -> DataFrame:
    """Compute ranking metrics for each user's top ``k`` unseen movies as of ``since``.

    A movie is relevant if the user liked it and had not rated it before that date. Only users in the model
    with at least one relevant movie are returned.
    """
    is_before_cutoff = col("rated_at") < start_of_day(since)
    pairs = materialize(
        ratings.groupBy(*PAIR_KEY).agg(
            F.max(is_before_cutoff).alias("seen"), F.max(is_like()).alias("liked")
        )
    )
    relevant = pairs.filter("liked AND NOT seen")
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))
    eval_users = store(
        relevant_counts.join(model.users.withColumnRenamed("id", "user_id"), "user_id")
    )
    recommendations = top_movies(
        eval_users.renamed(user_id="id"), model.movies, k, skip=pairs.filter("seen")
    )

    def discounted_gain(rank: Column) -> Column:
        return 1 / log2(rank + 1)

    hits = (
        explode_ranked_lists(recommendations)
        .join(relevant, PAIR_KEY, "semi")
        .groupBy("user_id")
        .agg(
            count("*").cast("int").alias("hits"),
            (1 / F.min("rank")).alias("reciprocal_rank"),
            F.sum(discounted_gain(col("rank"))).alias("gain"),
        )
    )
    ideal_ranks = sequence(lit(1), least(lit(k), "n_relevant"))
    ideal_dcg = aggregate(
        ideal_ranks, lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    return (
        eval_users.frame.join(hits, "user_id", "left")
        .fillna(0, ["hits", "reciprocal_rank", "gain"])
        .select(
            "user_id",
            "n_relevant",
            "hits",
            (col("hits") / k).alias("precision"),
            (col("hits") / col("n_relevant")).alias("recall"),
            "reciprocal_rank",
            (col("gain") / ideal_dcg).alias("ndcg"),
        )
    )


def predict_holdout(ratings: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Fit on the training split and return ``actual``, ``baseline`` and ``prediction`` for each holdout pair.

    The baseline is the movie's mean training rating.
    """
    training = ratings.filter(~is_held_out())
    held_out = (
        ratings.filter(is_held_out())
        .groupBy(*PAIR_KEY)
        .agg(avg("rating").alias("actual"))
    )
    scored = with_score(
        with_movie_mean(held_out, training, "baseline"), fit(training, settings)
    )
    return scored.select(
        *PAIR_KEY, "actual", "baseline", col("score").alias("prediction")
    )


def evaluate_holdout(models: Sequence[FactorModel], ratings: DataFrame) -> DataFrame:
    """Return training and holdout RMSE per model, where ``place`` is the index in ``models``.

    All models must have been fitted without the holdout ratings. ``n_scored`` counts the holdout ratings they
    can score. ``baseline_rmse`` is the error of predicting those ratings with the movie's mean training rating.
    """
    flagged = ratings.select(*PAIR_KEY, "rating", is_held_out().alias("is_held_out"))
    split_metrics = (
        with_scores_per_model(
            with_movie_mean(flagged, flagged.filter("NOT is_held_out"), "mean"), models
        )
        .groupBy("place", "is_held_out")
        .agg(
            count("*").alias("n"),
            rmse_agg(col("mean")).alias("baseline"),
            rmse_agg(col("score")).alias("rmse"),
        )
    )

    def get_split_metric(held_out: bool, metric: str) -> Column:
        return F.max(when(col("is_held_out") == held_out, col(metric)))

    model_indices = ratings.sparkSession.range(
        0, len(models), numPartitions=1
    ).selectExpr("int(id) AS place")
    return (
        split_metrics.unionByName(model_indices, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            zeroifnull(get_split_metric(False, "n")).alias("n_train"),
            zeroifnull(get_split_metric(True, "n")).alias("n_scored"),
            get_split_metric(True, "baseline").alias("baseline_rmse"),
            get_split_metric(False, "rmse").alias("train_rmse"),
            get_split_metric(True, "rmse").alias("holdout_rmse"),
        )
    )


def compare_models(models: Mapping[str, FactorModel], ratings: DataFrame) -> DataFrame:
    """Count the ratings covered by each ``model`` and by all models, and compute ``rmse`` on the common subset."""
    scored = ratings.select(*PAIR_KEY, "rating")
    for name, model in models.items():
        scored = with_score(scored, model).select(
            *scored.columns, col("score").alias(name)
        )
    is_common = reduce(operator.and_, map(isnotnull, models))
    metric_structs = (
        struct(
            lit(name).alias("model"),
            count(name).alias("n_covered"),
            count_if(is_common).alias("n_common"),
            rmse_agg(when(is_common, col(name))).alias("rmse"),
        )
        for name in models
    )
    return scored.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def compute_loss_curve(ratings: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Train from factors initialised from the user ids, and return ``loss`` and ``rmse`` per ``iteration``."""
    n_ratings, sum_of_squares = ratings.agg(
        count("*"), F.sum(col("rating") * col("rating"))
    ).first()
    curve = {"iteration": [], "loss": [], "rmse": []}
    if n_ratings:
        with scratch_scope():
            als = Alternation(store(aggregate_rating_cells(ratings)))
            state = als.from_users(
                store(als.starting_users(settings.rank)), settings.objective
            )
            for iteration in range(1, settings.iterations + 1):
                if iteration > 1:
                    state = state.next()
                loss_terms = state.loss_parts()
                squared_error = max(sum_of_squares - loss_terms.explained, 0.0)
                curve["iteration"].append(iteration)
                curve["loss"].append(
                    squared_error + settings.reg * loss_terms.squared_lengths
                )
                curve["rmse"].append(math.sqrt(squared_error / n_ratings))
            state.close()
    return ratings.sparkSession.createDataFrame(
        pa.table(curve), "iteration int, loss double, rmse double"
    )
