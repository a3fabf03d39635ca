"""Calibration of raw scores into the probability that a user likes a movie."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, least, lit, rint

from reelrank.functions.times import start_of_day
from reelrank.model import FactorModel
from reelrank.operators.ratings.log import PAIR_KEY, is_like
from reelrank.operators.scoring.prediction import with_score
from reelrank.sources.scratch import materialize

_BIN_WIDTH = 0.01

# Clip log odds to this magnitude so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing logistic calibration curve."""

    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        """Return the like probability for a score, strictly between 0 and 1."""
        log_odds = score * self.slope + self.intercept
        return 1 / (
            1 + exp(-greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds)))
        )


def fit_calibration(examples: DataFrame) -> Calibration:
    """Fit the probability of ``liked`` given ``score`` by logistic regression (Platt scaling).

    Examples are pre-aggregated into narrow score bins, so they are read once and the optimizer iterates
    over a few hundred rows. The curve is flat if scores are uninformative or negatively correlated with likes.
    """
    bin_centre = (rint(col("score") / _BIN_WIDTH) * _BIN_WIDTH).alias("score")
    bins = materialize(
        examples.groupBy(bin_centre, col("liked").cast("double").alias("label")).count()
    )
    label_counts = dict(bins.groupBy("label").sum("count").collect())
    base_rate_calibration = Calibration(
        0.0, math.log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1))
    )
    if len(label_counts) < 2:
        return base_rate_calibration
    lr_model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
        bins.withColumn("features", array_to_vector(array("score")))
    )
    slope = float(lr_model.coefficients[0])
    return (
        Calibration(slope, lr_model.intercept) if slope > 0 else base_rate_calibration
    )


def predict_like_probabilities(
    model: FactorModel, ratings: DataFrame, split_date: date
) -> DataFrame:
    """Calibrate on pairs rated before ``split_date`` and predict a ``probability`` for those rated on or after it."""
    is_later = (col("rated_at") >= start_of_day(split_date)).alias("is_later")
    pairs = ratings.groupBy(*PAIR_KEY, is_later).agg(F.max(is_like()).alias("liked"))
    scored = with_score(pairs, model).filter("knows_user AND knows_movie")
    calibration = fit_calibration(scored.filter("NOT is_later"))
    probability = calibration.probability(col("score"))
    return scored.filter("is_later").select(
        *PAIR_KEY, "score", "liked", probability.alias("probability")
    )
