"""End-to-end tests for the training, recommendation and exploration jobs."""

import pandas as pd
import pytest

from reelrank.cli import main
from reelrank.errors import BadInputError
from reelrank.jobs import recommend
from reelrank.jobs.recommend import Recommender, train_and_recommend
from reelrank.model import FactorModel
from reelrank.operators.training.fitting import TrainingSettings
from reelrank.plans import files, programs, sql_parts
from reelrank.sources.model_folder import load_model, save_model
from reelrank.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_lists,
    assert_same_vectors,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    vectors_by_side,
    make_factors_df,
)

JOINED_TITLES_SQL = f"WITH {sql_parts.TITLES} FROM titles"

# Synthetic input files, each with one malformed line.
RATING_FILE = (
    "user\tmovie\n100\t200\t5\t881250949\n100\t1311\t1\t0\n7\t200\t4\t0\n7\t3\t2\t0\n"
)
CATALOGUE_FILE = "200|Blockbuster|07-Mar-1999\n3|Part One\nno id|Lost\n3|Part Two\n"


@pytest.fixture
def paths(spark, tmp_path):
    (tmp_path / "data").write_text(RATING_FILE)
    (tmp_path / "catalogue").write_text(CATALOGUE_FILE)
    user_factors = {100: [1, 0], 7: [0.5, 1]}
    movie_factors = {200: [5, 0], 3: [2, 3], 1311: [2, -1]}
    save_model(
        FactorModel(
            make_factors_df(spark, user_factors), make_factors_df(spark, movie_factors)
        ),
        str(tmp_path / "model"),
    )
    return {
        name: str(tmp_path / name)
        for name in ("data", "catalogue", "model", "new", "output", "checkpoints")
    }


@pytest.fixture
def run(paths, capsys):
    """Provide a CLI runner that fills in ``{name}`` from ``paths`` and returns the exit code and output lines."""

    def run_command(command):
        exit_code = main([arg.format(**paths) for arg in command.split()])
        captured = capsys.readouterr()
        return exit_code, (captured.err if exit_code else captured.out).splitlines()

    return run_command


def query_valid_rows(sql, data_dir):
    return run_sql(f"FROM ({sql}) WHERE status = 'ok'", data_dir).to_pandas()


def query_titles_by_id(sql, data_dir):
    return {row["movie_id"]: row["title"] for row in run_sql(sql, data_dir).to_pylist()}


def assert_model_fits_ratings(factors_pdf, ratings_pdf, rank, reg, error_share):
    user_factors, movie_factors = vectors_by_side(factors_pdf)
    for side in ("user", "movie"):
        side_pdf = factors_pdf[factors_pdf.side == side]
        assert sorted(zip(side_pdf.id, side_pdf.n_ratings)) == sorted(
            ratings_pdf[f"{side}_id"].value_counts().items()
        )
    assert set(factors_pdf.features.map(len)) == {rank}
    assert_same_vectors(
        user_factors,
        brute_force.solve_ridge_vectors(ratings_pdf, "user_id", movie_factors, reg),
        1e-3,
    )
    rmse = brute_force.rmse(
        ratings_pdf.rating,
        brute_force.predict_pairs(ratings_pdf, user_factors, movie_factors),
    )
    assert rmse < error_share * ratings_pdf.rating.std()


def test_saved_model_fits_valid_ratings(spark, small_dir, tmp_path):
    factors_pdf = programs.train_and_save_model(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    assert len(list(tmp_path.glob("checkpoints/movies-*/batch=*"))) == 3
    assert_model_fits_ratings(
        factors_pdf,
        query_valid_rows(files.PARSE_RATINGS_STRICT_SQL, small_dir),
        rank=5,
        reg=0.1,
        error_share=0.6,
    )


@pytest.mark.parametrize(
    ("query", "parse_sql", "titles_sql", "no_title"),
    [
        (
            programs.explore_and_recommend_strict,
            files.PARSE_RATINGS_STRICT_SQL,
            JOINED_TITLES_SQL,
            "",
        ),
        (
            programs.explore_and_recommend_lenient,
            files.PARSE_RATINGS_LENIENT_SQL,
            files.TITLES_LAST_WINS_SQL,
            None,
        ),
    ],
    ids=["four fields", "lenient"],
)
def test_explore_scores_all_ids_against_query_vectors(
    spark, small_dir, query, parse_sql, titles_sql, no_title
):
    result_pdf = query(spark, small_dir).toPandas()

    assert_model_fits_ratings(
        result_pdf,
        query_valid_rows(parse_sql, small_dir),
        rank=10,
        reg=0.01,
        error_share=0.5,
    )
    (user_factors, movie_factors), titles = vectors_by_side(
        result_pdf
    ), query_titles_by_id(titles_sql, small_dir)
    query_vectors = {"user": movie_factors[200], "movie": user_factors[100]}
    expected_top_k = brute_force.top_k_lists(
        {"user": query_vectors["user"]}, user_factors, 5
    )
    expected_top_k |= brute_force.top_k_lists(
        {"movie": query_vectors["movie"]}, movie_factors, 5
    )
    assert_same_lists(result_pdf.dropna(subset="rank"), "side", "id", expected_top_k)
    for row in result_pdf.itertuples():
        assert row.score == brute_force.dot(row.features, query_vectors[row.side])
        assert row.title == (
            titles.get(row.id, no_title) if row.side == "movie" else None
        )


def test_recommendations_match_saved_model_after_interrupted_run(
    spark, small_dir, paths
):
    tables = Tables(spark, small_dir)
    common_args = tables.export_lines("movie_lines"), paths["new"], paths["output"]

    with stopped_at(recommend, "write_table"):
        train_and_recommend(spark, tables.export_lines("rating_lines"), *common_args)
    recommendations_pdf = train_and_recommend(
        spark, "no training can read this", *common_args, TrainingSettings(rank=1)
    ).toPandas()

    ratings_pdf = query_valid_rows(files.PARSE_RATINGS_STRICT_SQL, small_dir)
    titles = query_titles_by_id(JOINED_TITLES_SQL, small_dir)
    user_factors, movie_factors = vectors_by_side(
        load_model(spark, paths["new"]).vectors().toPandas()
    )
    assert (set(user_factors), set(movie_factors)) == (
        set(ratings_pdf.user_id),
        set(ratings_pdf.movie_id),
    )
    assert_same_lists(
        recommendations_pdf,
        "user_id",
        "movie_id",
        brute_force.top_k_lists(user_factors, movie_factors),
    )
    assert list(recommendations_pdf.title) == [
        titles.get(movie_id, "") for movie_id in recommendations_pdf.movie_id
    ]
    assert (
        ratings_pdf.merge(recommendations_pdf, on=["user_id", "movie_id"]).rating.mean()
        >= ratings_pdf.rating.mean() + 0.5
    )


def test_train_prints_input_summary_and_uses_checkpoint_dir(
    spark, run, paths, tmp_path
):
    assert run(
        "train --data {data} --model {new} --checkpoints {checkpoints} --rank 2 --iterations 10"
    ) == (
        0,
        [
            "rating lines: 5 (1 skipped)",
            "first rating: Rating(100,200,5.0)",
            f"model saved to {paths['new']}",
        ],
    )
    assert load_model(spark, paths["new"]).rank == 2
    assert list((tmp_path / "checkpoints").glob("movies-*/batch=5/part-*"))


def test_catalogue_commands_accept_encoding_option(run, paths, tmp_path):
    (tmp_path / "catalogue").write_bytes("200|Misérables".encode("latin-1"))
    options = "--data {data} --catalogue {catalogue} --encoding ISO-8859-1 --iterations 6 --top 1"

    assert "Misérables" in run(f"explore {options}")[1][-1]
    assert run(
        "train-and-recommend --model {new} --output {output} --checkpoints {checkpoints} "
        + options
    ) == (0, [])
    assert "Misérables" in set(pd.read_parquet(paths["output"]).title)
    assert list((tmp_path / "checkpoints").glob("movies-*/batch=5"))


@pytest.mark.parametrize(
    ("command", "cause"),
    [
        ("train --data {data} --model {model}", "nothing was saved"),
        ("train --data {data} --model {new} --strict", "bad rating line"),
        ("train --data {output} --model {new}", "does not exist"),
        (
            "train-and-recommend --data {data} --catalogue {catalogue} --model {new} --output {output} --strict",
            "bad",
        ),
        ("recommend --model {new} --catalogue {catalogue} --U 100", "does not exist"),
        (
            "recommend --model {model} --catalogue {catalogue} --U 100 --strict",
            "bad catalogue line",
        ),
        (
            "recommend --model {model} --catalogue {catalogue} --M 100",
            "movie 100 is not in the model",
        ),
    ],
)
def test_failed_command_reports_cause_and_leaves_model_unchanged(
    spark, run, paths, tmp_path, command, cause
):
    original_vectors = collect_sorted_rows(load_model(spark, paths["model"]).vectors())

    exit_code, output_lines = run(command)

    assert exit_code == 1 and cause in output_lines[-1]
    assert (
        collect_sorted_rows(load_model(spark, paths["model"]).vectors())
        == original_vectors
    )
    assert not (tmp_path / "new").exists()


@pytest.mark.parametrize(
    "arguments",
    ["", "--U", "--X 1", "--U 1 --M 2", "--U one", "--U 1 --top 0", "--requests x"],
)
def test_invalid_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(f"recommend --model m --catalogue c {arguments}".split())
    assert capsys.readouterr().err.startswith("usage: reelrank")


MOVIES_FOR_USER = [
    "Recommending the following movies for user 100:",
    "user: 100, recommended movie: Blockbuster, rating: 5.000",
    "user: 100, recommended movie: Part OnePart Two, rating: 2.000",
    "user: 100, recommended movie: , rating: 2.000",
]
USERS_FOR_MOVIE = [
    "Recommending the following users for movie 3:",
    "movie: Part OnePart Two, recommended user: 7, rating: 4.000",
    "movie: Part OnePart Two, recommended user: 100, rating: 2.000",
]


def test_recommend_prints_report_for_user_or_movie(run):
    assert run("recommend --model {model} --catalogue {catalogue} --U 100") == (
        0,
        MOVIES_FOR_USER,
    )
    assert run("recommend --model {model} --catalogue {catalogue} --M 3") == (
        0,
        USERS_FOR_MOVIE,
    )


def test_report_files_are_grouped_and_ordered_by_request(
    spark, run, paths, tmp_path, tiny_limits
):
    requests = [
        (request_id, *(("--M", "3") if request_id % 2 else ("--U", "100")))
        for request_id in range(10)
    ]
    schema = "request_id bigint, recommend_type string, input_id string"
    spark.createDataFrame(requests * 2 + [(10, "--U", "8")], schema).write.parquet(
        paths["new"]
    )

    assert run(
        "recommend --model {model} --catalogue {catalogue} --requests {new} --output {output}"
    ) == (0, [])

    parts = [part.read_text() for part in sorted((tmp_path / "output").glob("part-*"))]
    assert len(parts) > 1 and all(part.startswith("Recommending") for part in parts)
    assert "".join(parts).splitlines() == (MOVIES_FOR_USER + USERS_FOR_MOVIE) * 5


def test_single_id_request_raises_on_unknown_id_only_in_strict_mode(spark, paths):
    lenient = Recommender.load(spark, paths["model"], paths["catalogue"], k=1)
    strict = Recommender(lenient.model, lenient.titles, k=1, strict=True)

    assert collect_sorted_rows(strict.movies_for(100)) == [
        (0, 1, 100, 200, "Blockbuster", 5.0)
    ]
    assert collect_sorted_rows(strict.users_for(1311)) == [(0, 1, 1311, "", 100, 2.0)]
    assert collect_sorted_rows(lenient.movies_for(8)) == []
    with pytest.raises(BadInputError, match="unknown_id"):
        strict.movies_for(8)


def test_explore_prints_report(run):
    exit_code, output_lines = run(
        "explore --data {data} --catalogue {catalogue} --iterations 3 --top 1 --movie 9"
    )

    score = output_lines[-1].rsplit(" ", 1)[1]
    assert float(score) == pytest.approx(5, abs=0.1)
    assert float(
        output_lines.pop(9).removeprefix("rating of movie 1311 by user 100: ")
    ) == pytest.approx(1, abs=0.1)
    assert exit_code == 0
    assert output_lines == [
        "rating lines: 5 (1 skipped)",
        "first line: user\tmovie",
        "first rating: Rating(100,200,5.0)",
        "distinct users: 2",
        "catalogue lines: 4 (1 skipped)",
        *CATALOGUE_FILE.splitlines()[:3],
        f"top movies for user 100: Rating(100,200,{score})",
        "top users for movie 9: not in the model",
        f"user: 100, recommended: Blockbuster, rating: {score}",
    ]


def test_lenient_explore_reports_missing_title_and_fails_in_strict_mode(run, tmp_path):
    (tmp_path / "data").write_text("100\t200\t5\n100\t1311\t1\n")
    (tmp_path / "catalogue").write_text("200|Old\n200.0|New\n")
    command = "explore --data {data} --catalogue {catalogue} --iterations 2 --lenient"

    exit_code, output_lines = run(command)
    assert exit_code == 0 and output_lines[-3] == "top movie 1311 has no title"
    assert output_lines[-2].startswith("For user: 100, we recommend: New, rating: ")
    exit_code, output_lines = run(command + " --strict")
    assert (exit_code, output_lines[-1]) == (
        1,
        "error: top movies without a title: [1311]",
    )


def test_ingest_is_idempotent(run, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / "delivery").write_text(RATING_FILE)

    for _ in range(2):
        assert run("ingest --inbox {new} --keep-in {output}") == (0, [])

    assert [
        len(pd.read_parquet(tmp_path / "output" / table))
        for table in ("ratings", "quarantine")
    ] == [4, 1]


def test_query_command_runs_query_by_name(run, paths, small_dir):
    assert run(f"query titles_last_wins --tables {small_dir} --output {{output}}") == (
        0,
        [],
    )
    assert (
        len(pd.read_parquet(paths["output"]))
        == run_sql(files.TITLES_LAST_WINS_SQL, small_dir).num_rows
    )


def test_checkpointed_stream_ingests_only_new_files_on_restart(run, tmp_path):
    input_dir = tmp_path / "new" / "rating_lines.parquet"
    input_dir.mkdir(parents=True)

    for name in ("a", "b"):
        pd.DataFrame(
            {"line_no": [1], "file_name": [name], "line": ["1\t2\t3\t4"]}
        ).to_parquet(input_dir / name)
        assert (
            run("query stream_ingest_rating_files --tables {new} --keep-in {output}")[0]
            == 0
        )

    stored_pdf = pd.read_parquet(tmp_path / "output" / "file_ingest" / "ratings")
    assert list(zip(stored_pdf.file_name, stored_pdf.batch)) == [("a", 0), ("b", 1)]


def test_keep_in_option_is_rejected_for_query_without_storage(capsys):
    with pytest.raises(SystemExit, match="2"):
        main("query similar_movies --tables t --keep-in k".split())
    assert "stores nothing" in capsys.readouterr().err
