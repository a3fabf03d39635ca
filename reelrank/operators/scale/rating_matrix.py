"""The rating matrix, partitioned for computations that alternate between users and movies."""

from pyspark.sql import DataFrame

from reelrank.limits import BLOCK_ROWS
from reelrank.operators.scale.joins import SaltedJoin, lookup_join
from reelrank.operators.scale.sizes import Measured, task_count

_MIN_CELLS_PER_TASK = 50_000


class RatingMatrix:
    """Materialized cells (one per user and movie) and a materialized table with one row per included movie.

    If the movies can be broadcast, the cells are partitioned by user and cached, so iterations don't shuffle
    them; no user has more cells than there are included movies. Otherwise both steps of an iteration are
    salted joins. Use it as a context manager so that the cache is released.
    """

    def __init__(self, cells: Measured, movies: Measured):
        self._by_user = None
        if movies.fits_broadcast:
            spark = cells.frame.sparkSession
            n_partitions = task_count(
                spark, cells.rows, _MIN_CELLS_PER_TASK, BLOCK_ROWS.of(spark)
            )
            self._by_user = (
                lookup_join(cells.frame, movies, "movie_id", "semi")
                .repartition(n_partitions, "user_id")
                .persist()
            )
            # Query plans can only rely on a cache's partitioning once it is populated.
            self._by_user.count()
        else:
            self._salted = {
                key: SaltedJoin(cells.frame, [key]) for key in ("user_id", "movie_id")
            }

    def __enter__(self) -> "RatingMatrix":
        return self

    def __exit__(self, *_) -> None:
        if self._by_user is not None:
            self._by_user.unpersist()

    def with_movies(self, movies: DataFrame) -> DataFrame:
        """Inner-join the cells with ``movies``, which must be no larger than the table passed to the constructor."""
        if self._by_user is None:
            return self._salted["movie_id"].join(movies)
        return self._by_user.join(movies.hint("broadcast"), "movie_id")

    def with_users(self, users: DataFrame) -> DataFrame:
        """Inner-join the cells with ``users``, which must be an aggregate of a ``with_movies`` result."""
        if self._by_user is None:
            return self._salted["user_id"].join(users)
        return self._by_user.join(users.hint("shuffle_hash"), "user_id")
