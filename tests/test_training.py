"""Trained models match reference least-squares solutions computed with NumPy."""

from dataclasses import replace

import numpy as np
import pytest

from reelrank import limits
from reelrank.errors import BadInputError, ReelrankError
from reelrank.jobs.retrain import train_resumably
from reelrank.operators.ratings.log import valid_ratings
from reelrank.operators.training.baseline import fit_biases
from reelrank.operators.training.evaluation import compute_loss_curve
from reelrank.operators.training.fitting import TrainingSettings, TrainingSet, fit
from reelrank.plans import models
from reelrank.sources.batch_table import BatchTable
from reelrank.sources.model_folder import load_model
from reelrank.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_vectors,
    read_valid_ratings,
    read_vectors,
    spark_settings,
    stopped_at,
    vectors_by_side,
)

SHORT_TRAINING_SETTINGS = TrainingSettings(rank=3, iterations=3, reg=0.1)
PARTITIONING_CONFIGS = {
    "one_block": {},
    "many_blocks": {limits.GROUP_ROWS.key: 100, limits.BLOCK_ROWS.key: 400},
    "salted_joins": {limits.GROUP_ROWS.key: 20, limits.BROADCAST_BYTES.key: 0},
}


@pytest.fixture
def ratings(spark, awkward_dir):
    return valid_ratings(Tables(spark, awkward_dir)["ratings"])


@pytest.fixture(params=PARTITIONING_CONFIGS)
def any_layout(spark, request):
    with spark_settings(spark, PARTITIONING_CONFIGS[request.param]):
        yield


@pytest.fixture
def rated(awkward_dir):
    return read_valid_ratings(awkward_dir)[["user_id", "movie_id", "rating"]]


def collect_model_vectors(model):
    return vectors_by_side(model.vectors().toPandas())


def test_user_vectors_are_optimal_for_final_movie_vectors(spark, rated, any_layout):
    user_vectors, movie_vectors = collect_model_vectors(
        fit(spark.createDataFrame(rated), SHORT_TRAINING_SETTINGS)
    )

    assert set(movie_vectors) == set(rated.movie_id)
    assert_same_vectors(
        user_vectors, brute_force.solve_ridge_vectors(rated, "user_id", movie_vectors)
    )


@pytest.mark.parametrize("layout", ["many_blocks", "salted_joins"])
def test_size_limits_do_not_change_the_model(spark, ratings, layout):
    expected_vectors = collect_model_vectors(fit(ratings, SHORT_TRAINING_SETTINGS))

    with spark_settings(spark, PARTITIONING_CONFIGS[layout]):
        for actual, expected in zip(
            collect_model_vectors(fit(ratings, SHORT_TRAINING_SETTINGS)),
            expected_vectors,
        ):
            assert_same_vectors(actual, expected)


def test_training_leaves_only_two_factor_tables_in_scratch_space(
    ratings, shared_dir, any_layout
):
    existing_tables = set(shared_dir.glob("*/table-*"))
    fit(ratings, replace(SHORT_TRAINING_SETTINGS, iterations=2))
    assert len(set(shared_dir.glob("*/table-*")) - existing_tables) == 2


def test_training_writes_to_and_resumes_from_checkpoint_dir(spark, ratings, tmp_path):
    settings = replace(SHORT_TRAINING_SETTINGS, iterations=6)

    with spark_settings(spark, PARTITIONING_CONFIGS["many_blocks"]), TrainingSet(
        ratings
    ) as training_set:
        expected_vectors = collect_model_vectors(
            training_set.fit(settings, str(tmp_path))
        )
        assert list(tmp_path.glob("movies-*/batch=5/*.parquet"))
        with pytest.MonkeyPatch.context() as patch:
            patch.delattr(TrainingSet, "_starting_movies")
            resumed_vectors = collect_model_vectors(
                training_set.fit(settings, str(tmp_path))
            )
        with stopped_at(TrainingSet, "_starting_movies"):
            training_set.fit(replace(settings, seed=1), str(tmp_path))

    for actual, expected in zip(resumed_vectors, expected_vectors):
        assert_same_vectors(actual, expected)


def test_fit_accepts_rating_beyond_float32_range_and_raises_on_overflow(spark, rated):
    def fit_with_rating(rating):
        return fit(
            spark.createDataFrame(rated.assign(rating=[rating, *rated.rating[1:]])),
            SHORT_TRAINING_SETTINGS,
        )

    assert all(
        np.isfinite(list(vectors.values())).all()
        for vectors in collect_model_vectors(fit_with_rating(1e39))
    )
    with pytest.raises(BadInputError, match="not finite"):
        fit_with_rating(1e300)


def test_training_minimises_the_implicit_loss(spark, rated, any_layout):
    confidence = 4.0
    settings = replace(
        SHORT_TRAINING_SETTINGS, rank=1, iterations=8, confidence=confidence
    )
    user_vectors, movie_vectors = collect_model_vectors(
        fit(
            spark.createDataFrame(rated.drop_duplicates(["user_id", "movie_id"])),
            settings,
        )
    )

    for vectors, fixed_vectors, id_col, tolerance in (
        (user_vectors, movie_vectors, "user_id", 1e-4),
        (movie_vectors, user_vectors, "movie_id", 0.08),
    ):
        fixed_matrix = np.array(list(fixed_vectors.values()))
        expected = {}
        for entity_id, group_pdf in rated.groupby(id_col):
            observed = np.isin(
                list(fixed_vectors), group_pdf[brute_force.OTHER_ID_COLUMN[id_col]]
            )
            weighted = fixed_matrix.T * (1 + confidence * observed)
            expected[entity_id] = np.linalg.solve(
                weighted @ fixed_matrix + settings.reg * observed.sum(),
                weighted @ observed,
            )
        assert_same_vectors(vectors, expected, tolerance)


def test_model_depends_on_seed_but_not_on_partitioning(spark, rated):
    ratings_df = spark.createDataFrame(rated)
    baseline_vectors = collect_model_vectors(fit(ratings_df, SHORT_TRAINING_SETTINGS))[
        0
    ]
    reseeded_vectors = collect_model_vectors(
        fit(ratings_df, replace(SHORT_TRAINING_SETTINGS, seed=1))
    )[0]

    assert_same_vectors(
        collect_model_vectors(fit(ratings_df.repartition(5), SHORT_TRAINING_SETTINGS))[
            0
        ],
        baseline_vectors,
        1e-6,
    )
    assert not np.allclose(reseeded_vectors[100], baseline_vectors[100])


def test_fitted_model_is_stored_in_shared_dir_not_on_executors(
    spark, rated, shared_dir
):
    model = fit(
        spark.createDataFrame(rated), replace(SHORT_TRAINING_SETTINGS, iterations=1)
    )

    for factors_df in (model.users, model.movies):
        assert factors_df.inputFiles() and all(
            str(shared_dir) in file for file in factors_df.inputFiles()
        )


@pytest.mark.parametrize("user", [1, 2**40])
def test_fit_does_not_deduplicate_repeated_ratings(spark, user):
    rows = [(user, 1, rating) for rating in (1.0, 5.0, 5.0)]
    ratings_df = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double"
    )
    user_vectors, movie_vectors = collect_model_vectors(
        fit(ratings_df, TrainingSettings(rank=1, iterations=3, reg=1e-5))
    )

    assert user_vectors[user] @ movie_vectors[1] == pytest.approx(11 / 3, abs=1e-3)


@pytest.mark.parametrize(
    "bad", [{"rank": 0}, {"iterations": 0}, {"reg": 0.0}, {"confidence": -1.0}]
)
def test_settings_must_be_positive(bad):
    with pytest.raises(ValueError, match="positive"):
        TrainingSettings(**bad)


def test_warm_start_matches_twenty_reference_als_iterations(spark, small_dir):
    result_pdf = models.resumable_warm_start_training(spark, small_dir).toPandas()

    ratings_pdf = read_valid_ratings(small_dir)
    *_, expected_vectors = brute_force.run_als(
        ratings_pdf, 5, 0.1, 20, read_vectors(small_dir, "user")
    )
    for actual, expected in zip(vectors_by_side(result_pdf), expected_vectors):
        assert_same_vectors(actual, expected)
    users_pdf = result_pdf[result_pdf.side == "user"]
    assert (
        dict(zip(users_pdf.id, users_pdf.n_ratings))
        == ratings_pdf.user_id.value_counts().to_dict()
    )


def test_interrupted_training_resumes_from_last_checkpoint(
    spark, ratings, awkward_dir, tmp_path
):
    initial_factors_df = Tables(spark, awkward_dir)["user_factors"]
    settings = TrainingSettings(iterations=5)
    paths = str(tmp_path / "state"), str(tmp_path / "model")

    with stopped_at(BatchTable, "append", lambda table, df, batch_id: batch_id == 4):
        train_resumably(ratings, initial_factors_df, *paths, settings, keep_every=2)
    assert not (tmp_path / "model").exists()
    with pytest.raises(ReelrankError, match="other ratings"):
        train_resumably(
            ratings.where("user_id != 1"), initial_factors_df, *paths, settings
        )
    # With no initial factors, the result can only be correct if training resumes from the checkpoint.
    train_resumably(
        ratings, initial_factors_df.limit(0), *paths, settings, keep_every=2
    )

    *_, expected_vectors = brute_force.run_als(
        read_valid_ratings(awkward_dir), 5, 0.1, 5, read_vectors(awkward_dir, "user")
    )
    for actual, expected in zip(
        collect_model_vectors(load_model(spark, paths[1])), expected_vectors
    ):
        assert_same_vectors(actual, expected)


def expected_training_curve(ratings_pdf, rank, reg, iterations):
    for user_vectors, movie_vectors in brute_force.run_als(
        ratings_pdf, rank, reg, iterations
    ):
        predictions = brute_force.predict_pairs(
            ratings_pdf, user_vectors, movie_vectors
        )
        penalty = reg * sum(
            user_vectors[u] @ user_vectors[u] + movie_vectors[m] @ movie_vectors[m]
            for u, m in zip(ratings_pdf.user_id, ratings_pdf.movie_id)
        )
        yield (
            (ratings_pdf.rating - predictions) ** 2
        ).sum() + penalty, brute_force.rmse(ratings_pdf.rating, predictions)


def test_loss_curve_matches_brute_force_and_never_increases(spark, small_dir):
    curve_pdf = (
        models.training_loss_curve(spark, small_dir).toPandas().sort_values("iteration")
    )

    expected = list(
        expected_training_curve(read_valid_ratings(small_dir), 10, 0.01, 10)
    )
    assert list(curve_pdf.iteration) == list(range(1, 11))
    np.testing.assert_allclose(curve_pdf[["loss", "rmse"]], expected, rtol=1e-9)
    assert curve_pdf.loss.is_monotonic_decreasing


def test_loss_curve_without_broadcasts(ratings, awkward_dir, tiny_limits):
    curve_pdf = (
        compute_loss_curve(ratings, SHORT_TRAINING_SETTINGS)
        .toPandas()
        .sort_values("iteration")
    )

    expected = list(
        expected_training_curve(
            read_valid_ratings(awkward_dir),
            SHORT_TRAINING_SETTINGS.rank,
            SHORT_TRAINING_SETTINGS.reg,
            SHORT_TRAINING_SETTINGS.iterations,
        )
    )
    np.testing.assert_allclose(curve_pdf[["loss", "rmse"]], expected, rtol=1e-9)


def assert_biases(result_pdf, ratings_pdf, iterations):
    global_mean = ratings_pdf.rating.mean()

    def compute_biases(id_col, damping, fixed_biases):
        residuals = (ratings_pdf.rating - global_mean - fixed_biases).groupby(
            ratings_pdf[id_col]
        )
        return residuals.sum() / (residuals.size() + damping)

    user_biases = ratings_pdf.groupby("user_id").size() * 0.0
    for _ in range(iterations):
        movie_biases = compute_biases(
            "movie_id", 25, ratings_pdf.user_id.map(user_biases)
        )
        user_biases = compute_biases(
            "user_id", 10, ratings_pdf.movie_id.map(movie_biases)
        )
    for side, expected in (("user", user_biases), ("movie", movie_biases)):
        side_pdf = result_pdf[result_pdf.side == side]
        assert dict(zip(side_pdf.id, side_pdf.bias)) == pytest.approx(
            expected.to_dict(), abs=1e-10
        )
        assert (
            dict(zip(side_pdf.id, side_pdf.n_ratings))
            == ratings_pdf[f"{side}_id"].value_counts().to_dict()
        )
    assert list(result_pdf.global_mean.unique()) == pytest.approx([global_mean])


def test_bias_baseline_matches_ten_reference_iterations(spark, small_dir):
    assert_biases(
        models.bias_baseline(spark, small_dir).toPandas(),
        read_valid_ratings(small_dir),
        10,
    )


def test_biases_without_broadcasts(ratings, awkward_dir, tiny_limits):
    assert_biases(
        fit_biases(ratings, iterations=3).toPandas(), read_valid_ratings(awkward_dir), 3
    )
