"""Watch-next recommendations from implicit feedback: user-movie interactions, ignoring rating values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from reelrank.functions.times import start_of_day
from reelrank.operators.ratings.log import PAIR_KEY
from reelrank.operators.scoring.top_k import explode_ranked_lists, top_movies
from reelrank.operators.training.fitting import TrainingSettings, fit
from reelrank.sources.scratch import materialize

# A rated pair has six times the weight of an unrated pair.
IMPLICIT_SETTINGS = TrainingSettings(rank=5, iterations=10, reg=0.05, confidence=5.0)


def recommend_watch_next(
    ratings: DataFrame,
    as_of: date,
    settings: TrainingSettings = IMPLICIT_SETTINGS,
    k: int = 10,
) -> DataFrame:
    """Train on timestamped ratings before ``as_of`` and return each training user's top ``k`` unseen movies.

    ``hit`` is true if the user rated the movie on or after that date. Those ratings are excluded from training.
    """
    pairs = materialize(
        ratings.groupBy(*PAIR_KEY).agg(
            F.max(col("rated_at") < start_of_day(as_of)).alias("seen")
        )
    )
    train_pairs = pairs.filter("seen").select(*PAIR_KEY, lit(1.0).alias("rating"))
    model = fit(train_pairs, settings)
    test_pairs = pairs.filter("NOT seen").select(*PAIR_KEY, lit(True).alias("hit"))
    recommendations = explode_ranked_lists(
        top_movies(model.users, model.movies, k, skip=train_pairs)
    )
    return recommendations.join(test_pairs, PAIR_KEY, "left").select(
        *recommendations.columns, isnotnull("hit").alias("hit")
    )
