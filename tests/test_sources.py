"""Tests that text files, model directories and tables preserve their data, even after interrupted writes."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.mllib import recommendation as mllib

from reelrank.concurrency import run_concurrently
from reelrank.errors import (
    BadInputError,
    ModelLoadError,
    PathExistsError,
    ReelrankError,
)
from reelrank.jobs.inputs import copy_to_text_folder, read_catalogue
from reelrank.model import FactorModel
from reelrank.sources import model_folder
from reelrank.sources.batch_table import BatchTable, UpsertTable
from reelrank.sources.model_folder import load_model, save_model
from reelrank.sources.model_registry import ModelRegistry
from reelrank.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpoint_root,
    materialize,
    release,
    scratch_scope,
)
from reelrank.sources.text import read_lines
from tests.support import (
    make_lines_df,
    collect_sorted_rows,
    spark_settings,
    stopped_at,
    make_factors_df,
)


@pytest.mark.parametrize("files", [1, 3])
def test_text_round_trip_preserves_content_and_order(spark, tmp_path, files):
    lines = [
        "\N{BYTE ORDER MARK}a",
        "",
        "",
        " ",
        "\t",
        '"',
        "é é 映画 🎬",
        "\N{LINE SEPARATOR}\0",
        "x" * 100_000,
    ]
    path = str(tmp_path / "lines")

    folder = copy_to_text_folder(make_lines_df(spark, lines), path, files)

    assert [row.line for row in folder.lines.orderBy("line_no").collect()] == lines
    assert (len(folder.lines.inputFiles()), folder.n_lines, folder.n_in_first_file) == (
        files,
        9,
        9 // files,
    )
    with pytest.raises(PathExistsError):
        copy_to_text_folder(make_lines_df(spark, ["other"]), path, files)
    assert read_lines(spark, path).count() == len(lines)


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"{movie_id}|Film\r\n" for movie_id in range(1, 21))
    )
    (tmp_path / "b.txt").write_text(
        "\n".join(f"{movie_id}|Film" for movie_id in range(21, 301))
    )

    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 400,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        rows = collect_sorted_rows(
            read_catalogue(spark, str(tmp_path)).select("line_no", "movie_id", "title")
        )

    assert rows == [(line_no, line_no, "Film") for line_no in range(1, 301)]


def test_latin1_file_requires_explicit_encoding(spark, tmp_path):
    path = tmp_path / "movies.txt"
    path.write_bytes("1|Misérables".encode("latin-1"))

    assert (
        read_lines(spark, str(path)).first().line
        == "1|Mis\N{REPLACEMENT CHARACTER}rables"
    )
    assert read_lines(spark, str(path), "ISO-8859-1").first().line == "1|Misérables"


def create_small_model(spark, value=0.1):
    return FactorModel(
        make_factors_df(spark, {1: [value, 2]}),
        make_factors_df(spark, {1: [3, 4], 2: [0, 0]}),
    )


def test_existing_model_survives_failed_save_and_is_backed_up_on_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "model")
    old_model = create_small_model(spark, 1)
    new_model = create_small_model(spark, 2)
    save_model(old_model, path)

    with pytest.raises(PathExistsError):
        save_model(new_model, path)
    with stopped_at(model_folder, "write_note"):
        save_model(new_model, path, overwrite=True)
    assert collect_sorted_rows(
        load_model(spark, path).vectors()
    ) == collect_sorted_rows(old_model.vectors())

    save_model(new_model, path, overwrite=True)
    (backup_dir,) = tmp_path.glob("model.previous-*")
    assert collect_sorted_rows(
        load_model(spark, path).vectors()
    ) == collect_sorted_rows(new_model.vectors())
    assert collect_sorted_rows(
        load_model(spark, str(backup_dir)).vectors()
    ) == collect_sorted_rows(old_model.vectors())


def test_load_model_reports_why_directory_is_invalid(spark, tmp_path):
    model_dir = tmp_path / "model"
    model = create_small_model(spark)
    metadata_file = model_dir / "metadata" / "part-00000"

    def assert_load_fails(cause):
        with pytest.raises(ModelLoadError, match=cause):
            load_model(spark, str(model_dir))

    assert_load_fails("does not exist")
    metadata_file.parent.mkdir(parents=True)
    assert_load_fails("metadata is missing")
    metadata_file.write_text("{")
    assert_load_fails("unreadable metadata")
    metadata_file.write_text(json.dumps({"class": "something.Else", "rank": 2}))
    assert_load_fails("no factor model")
    metadata_file.write_text(
        json.dumps({"class": model_folder.MLLIB_CLASS, "version": "1.0", "rank": 3})
    )
    assert_load_fails("data/user is missing")
    model.users.write.parquet(str(model_dir / "data/user"))
    (model_dir / "data/product").mkdir()
    assert_load_fails("data/product is missing")
    model.movies.write.mode("append").parquet(str(model_dir / "data/product"))
    assert_load_fails("has rank 3")
    metadata_file.write_text(
        json.dumps({"class": model_folder.MLLIB_CLASS, "version": "1.0", "rank": 2})
    )
    assert load_model(spark, str(model_dir)).rank == 2
    # Simulate a corrupt Parquet file.
    (model_dir / "data/product/part-damaged.parquet").write_text("not Parquet")
    assert_load_fails("can't be read")


def test_model_with_int_ids_round_trips_through_mllib(spark, tmp_path):
    reelrank_path = str(tmp_path / "ours")
    mllib_path = str(tmp_path / "theirs")
    save_model(create_small_model(spark), reelrank_path, id_type="int")

    mllib_model = mllib.MatrixFactorizationModel.load(spark.sparkContext, reelrank_path)
    mllib_model.save(spark.sparkContext, mllib_path)

    assert mllib_model.predict(1, 1) == pytest.approx(8.3)
    assert collect_sorted_rows(
        load_model(spark, mllib_path).vectors()
    ) == collect_sorted_rows(create_small_model(spark).vectors())


def test_spark_ml_model_loads_with_bigint_ids_and_double_features(spark, tmp_path):
    ratings_df = spark.createDataFrame(
        [(1, 2, 3.0)], "user int, item int, rating double"
    )
    als_model = ALS(rank=2, maxIter=1, numUserBlocks=1, numItemBlocks=1).fit(ratings_df)
    als_model.save(str(tmp_path / "als"))

    model = load_model(spark, str(tmp_path / "als"))

    assert model.movies.dtypes == [("id", "bigint"), ("features", "array<double>")]
    assert (collect_sorted_rows(model.users), collect_sorted_rows(model.movies)) == (
        collect_sorted_rows(als_model.userFactors),
        collect_sorted_rows(als_model.itemFactors),
    )


def test_registry_loads_most_recently_promoted_version(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    first_version = registry.add(create_small_model(spark, 1))
    second_version = registry.add(create_small_model(spark, 2))

    with pytest.raises(ModelLoadError, match="no model has been promoted"):
        registry.load()
    registry.promote(second_version)
    assert registry.load().users.first().features[0] == 2
    registry.promote(first_version)
    with pytest.raises(ModelLoadError, match="does not exist"):
        registry.promote(3)
    assert registry.load().users.first().features[0] == 1


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "id bigint")

    with pytest.raises(Exception, match="half way"):
        table.append(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('half way')) AS id"),
            0,
        )
    assert collect_sorted_rows(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_upsert_keeps_latest_row_per_key_without_full_rewrite(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], tidy_after=2
    )
    table.upsert(spark.range(400).selectExpr("id", "-1 AS value"))
    expected = dict.fromkeys(range(400), -1)
    for batch in range(1, 6):
        table.upsert(
            spark.range(batch, batch + 3).selectExpr("id", f"{batch} AS value")
        )
        expected |= dict.fromkeys(range(batch, batch + 3), batch)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert table.changed_in(batch).count() == 3

    rows_per_batch = [
        spark.read.parquet(f"{tmp_path}/batch={batch}").count() for batch in range(1, 6)
    ]
    assert rows_per_batch[0] == 3 and all(
        3 < n_rows < 80 for n_rows in rows_per_batch[1:]
    )
    pruned_df = table.read(lambda df: df.filter("id = 4"), around=spark.range(4, 5))
    assert collect_sorted_rows(pruned_df) == [(4, 4)]
    assert (
        len({file.split("/")[-2] for file in pruned_df.inputFiles()}) == 1
        and len(pruned_df.inputFiles()) <= 3
    )


def test_non_finite_vectors_are_rejected_on_save_and_load(spark, tmp_path):
    path = str(tmp_path / "model")
    nan_model = create_small_model(spark, float("nan"))

    with pytest.raises(BadInputError, match="user 1 is not finite"):
        save_model(nan_model, path)
    save_model(create_small_model(spark), path)
    nan_model.users.write.mode("append").parquet(f"{path}/data/user")
    with pytest.raises(ModelLoadError, match="user 1 has .nan"):
        load_model(spark, path)


def test_scope_can_retain_table_and_release_deletes_only_scratch_tables(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    external_df = spark.read.parquet(str(tmp_path / "table"))

    with scratch_scope() as retain:
        retained_df = retain(materialize(external_df))
    assert retained_df.count() == 3
    scratch_dir = Path(urlparse(retained_df.inputFiles()[0]).path).parent
    release(retained_df, external_df)

    assert external_df.count() == 3 and not scratch_dir.exists()


def test_scratch_tables_use_shared_dir_and_scope_deletes_only_its_own(
    spark, shared_dir
):
    def create_scratch_table():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path).parent

    unscoped_dir = create_scratch_table()
    with scratch_scope():
        scoped_dirs = [
            create_scratch_table(),
            *run_concurrently(spark, create_scratch_table),
        ]

    assert all(
        shared_dir in table_dir.parents for table_dir in (unscoped_dir, *scoped_dirs)
    )
    assert unscoped_dir.exists() and not any(
        table_dir.exists() for table_dir in scoped_dirs
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ReelrankError, match=CHECKPOINT_DIR_KEY):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
