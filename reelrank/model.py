"""Matrix factorization model: the dot product of a user vector and a movie vector predicts a rating."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from reelrank.errors import BadInputError
from reelrank.functions.vectors import is_finite

USER, MOVIE = "user", "movie"
SIDES = (USER, MOVIE)
FACTOR_SCHEMA = "id bigint, features array<double>"


def other_side(side: str) -> str:
    """Return ``MOVIE`` for ``USER``, and vice versa."""
    return {USER: MOVIE, MOVIE: USER}[side]


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie DataFrames with the same schema, labelling each row with its ``side``."""
    return users.select(lit(USER).alias("side"), "*").unionByName(
        movies.select(lit(MOVIE).alias("side"), "*")
    )


def infer_rank(vectors: DataFrame) -> int:
    """Return the length of ``features`` in the first row, or 1 if the DataFrame is empty."""
    sample = vectors.select(size("features")).first()
    return sample[0] if sample else 1


@contextmanager
def finite_vectors(vectors: DataFrame, side: str) -> Iterator[DataFrame]:
    """Yield one side's vectors and raise on exit if any is non-finite. The ``with`` block must write them once."""
    observation = Observation()
    yield vectors.observe(
        observation, F.min(when(~is_finite("features"), col("id"))).alias("id")
    )
    if (invalid_id := observation.get["id"]) is not None:
        raise BadInputError(
            f"the vector of {side} {invalid_id} is not finite; look for ratings far off the scale"
        )


class FactorModel:
    """User and movie factor tables of ``id`` and ``features``, each with one row per id."""

    def __init__(self, users: DataFrame, movies: DataFrame, rank: int | None = None):
        self.users = users.select("id", "features")
        self.movies = movies.select("id", "features")
        self._rank = rank

    @property
    def rank(self) -> int:
        """Number of latent factors, inferred by reading one vector if not provided."""
        if self._rank is None:
            self._rank = infer_rank(self.movies.union(self.users))
        return self._rank

    def side(self, side: str) -> DataFrame:
        """Return the user or movie factor table."""
        return {USER: self.users, MOVIE: self.movies}[side]

    def with_side(self, side: str, vectors: DataFrame) -> "FactorModel":
        """Return a copy with one side's factors replaced by ``vectors``, which must have the same rank."""
        sides = {USER: self.users, MOVIE: self.movies, side: vectors}
        return FactorModel(sides[USER], sides[MOVIE], self._rank)

    def ids(self, side: str) -> DataFrame:
        """Return one side's ids as ``user_id`` or ``movie_id``, matching the ratings schema."""
        return self.side(side).select(col("id").alias(f"{side}_id"))

    def vectors(self) -> DataFrame:
        """Return user and movie factors as one DataFrame of ``side``, ``id`` and ``features``."""
        return union_sides(self.users, self.movies)
