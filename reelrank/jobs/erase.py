"""User erasure: remove users' ratings, factor vectors, top-k list entries and influence on movie factors."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, isnotnull, lit

from reelrank.concurrency import run_concurrently
from reelrank.errors import ReelrankError
from reelrank.model import MOVIE, FactorModel, union_sides
from reelrank.operators.ratings.log import aggregate_rating_cells, valid_ratings
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import Measured, measure_tables, store
from reelrank.operators.scoring.top_k import top_movies, top_users
from reelrank.operators.training.fitting import PRODUCTION_SETTINGS
from reelrank.operators.training.least_squares import Objective, solve_side
from reelrank.sources.files import (
    list_names,
    resolve_hadoop_path,
    read_text_file,
    staged,
    write_note,
)
from reelrank.sources.model_folder import open_model, save_model
from reelrank.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Directories of the snapshots this process started writing, by snapshot id. Only these are ever deleted.
_own_snapshots: dict[str, str] = {}


@dataclass(frozen=True)
class Snapshot:
    """All stored user data. ``lists`` has ``top_ids`` and ``refitted`` per ``side`` and ``id``."""

    ratings: DataFrame
    model: FactorModel
    lists: DataFrame


class UserStores:
    """The rating log, the model and the user and movie top-k lists, updated together atomically.

    Each snapshot has its own directory, and the latest pointer file in ``current`` identifies the active one.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        self.spark = spark
        self.path = path
        self.k = k

    def read(self) -> Snapshot:
        """Read the current snapshot."""
        snapshot_dir = f"{self.path}/editions/{self._current()}"
        ratings, top_lists = (
            self.spark.read.parquet(f"{snapshot_dir}/{table}")
            for table in ("ratings", "lists")
        )
        return Snapshot(
            ratings, open_model(self.spark, f"{snapshot_dir}/model"), top_lists
        )

    def publish(
        self, ratings: DataFrame, model: FactorModel, refitted: DataFrame | None = None
    ) -> None:
        """Write and commit a new snapshot with the model's top-k lists. ``refitted`` lists movies by ``id``."""
        snapshot_id = uuid.uuid4().hex
        snapshot_dir = _own_snapshots[snapshot_id] = (
            f"{self.path}/editions/{snapshot_id}"
        )
        run_concurrently(
            self.spark,
            lambda: ratings.write.parquet(f"{snapshot_dir}/ratings"),
            lambda: save_model(model, f"{snapshot_dir}/model"),
            lambda: _build_top_lists(model, refitted, self.k).write.parquet(
                f"{snapshot_dir}/lists"
            ),
        )
        with staged(
            self.spark, f"{self.path}/current/{len(self._notes()):06d}"
        ) as staging_path:
            write_note(self.spark, staging_path, snapshot_id)

    def discard_superseded(self) -> list[str]:
        """Delete this process's superseded and incomplete snapshots, and return the directories of any others.

        The caller must delete those, since this process can't verify their contents.
        """
        remaining_dirs = []
        for snapshot_id in sorted(
            set(list_names(self.spark, f"{self.path}/editions")) - {self._current()}
        ):
            if snapshot_id in _own_snapshots:
                file_system, hadoop_path = resolve_hadoop_path(
                    self.spark, _own_snapshots[snapshot_id]
                )
                file_system.delete(hadoop_path, True)
            else:
                remaining_dirs.append(f"{self.path}/editions/{snapshot_id}")
        return remaining_dirs

    def _notes(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/current")

    def _current(self) -> str:
        if not (pointer_files := self._notes()):
            raise ReelrankError(f"nothing has been published in {self.path}")
        return read_text_file(self.spark, f"{self.path}/current/{pointer_files[-1]}")


def erase_users(
    stores: UserStores, requests: DataFrame, reg: float = PRODUCTION_SETTINGS.reg
) -> list[str]:
    """Erase every ``user_id`` in ``requests`` from all stores, and refit the movies they have valid ratings for.

    Each affected movie is refitted on ratings from the model's remaining users, or dropped if it has none. The job
    is idempotent: an interrupted run can be retried, and rerunning a completed one writes nothing. Scratch tables
    are released at the end. Returns directories from earlier runs that still contain the users' data; see
    ``discard_superseded``.
    """
    with scratch_scope():
        erased_ids = store(requests.select("user_id").dropna().distinct())
        snapshot = stores.read()
        erased_ratings = store(
            lookup_join(snapshot.ratings, erased_ids, "user_id", "semi")
        )
        erased_vectors = lookup_join(
            snapshot.model.users, erased_ids.renamed(user_id="id"), "id", "semi"
        )
        if erased_ratings.rows or not erased_vectors.isEmpty():
            rated_movies = (
                valid_ratings(erased_ratings.frame).select("movie_id").distinct()
            )
            _publish_without_users(
                stores,
                snapshot,
                erased_ids,
                store(rated_movies.join(snapshot.model.ids(MOVIE), "movie_id")),
                reg,
            )
    if remaining_dirs := stores.discard_superseded():
        log.warning(
            "the erasure is complete once these folders of earlier runs are deleted: %s",
            ", ".join(remaining_dirs),
        )
    return remaining_dirs


def _publish_without_users(
    stores: UserStores,
    snapshot: Snapshot,
    erased_ids: Measured,
    affected_movies: Measured,
    reg: float,
) -> None:
    old_model = snapshot.model
    ratings = lookup_join(snapshot.ratings, erased_ids, "user_id", "anti")
    users = store(
        lookup_join(old_model.users, erased_ids.renamed(user_id="id"), "id", "anti")
    )
    cells = aggregate_rating_cells(
        lookup_join(valid_ratings(ratings), affected_movies, "movie_id", "semi")
    )
    refitted = solve_side(cells, MOVIE, users, Objective(old_model.rank, reg)).select(
        "id", "features"
    )
    movies = materialize(
        lookup_join(
            old_model.movies, affected_movies.renamed(movie_id="id"), "id", "anti"
        ).union(refitted)
    )
    all_refitted_ids = (
        snapshot.lists.filter("refitted").select("id").union(affected_movies.frame)
    )
    stores.publish(
        ratings, FactorModel(users.frame, movies, old_model.rank), all_refitted_ids
    )


def _build_top_lists(
    model: FactorModel, refitted: DataFrame | None, k: int
) -> DataFrame:
    users, movies = measure_tables(model.users, model.movies)
    top_lists = union_sides(
        top_movies(users, movies, k, rounded=True).selectExpr(
            "user_id AS id", "matches.movie_id AS top_ids"
        ),
        top_users(users, movies, k, rounded=True).selectExpr(
            "movie_id AS id", "matches.user_id AS top_ids"
        ),
    )
    refitted = model.movies.limit(0) if refitted is None else refitted
    refit_flags = refitted.select(
        lit(MOVIE).alias("side"), "id", lit(True).alias("refitted")
    ).distinct()
    joined = (
        model.vectors()
        .drop("features")
        .join(top_lists.hint("merge"), ["side", "id"], "left")
    )
    joined = joined.join(refit_flags.hint("merge"), ["side", "id"], "left")
    return joined.withColumns(
        {"top_ids": coalesce("top_ids", array()), "refitted": isnotnull("refitted")}
    )
