"""Check the output of each pipeline stage, including on edge-case rows and empty input."""

import inspect

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reelrank.llm import queries
from reelrank.llm.corpus import read_table
from reelrank.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and "data_dir" in inspect.signature(query).parameters
]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{table}.parquet")[:0],
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, medium_dir):
    labelled = read_sample_table(medium_dir, "documents").merge(
        read_sample_table(medium_dir, "labels")
    )
    clean = labelled[
        (labelled.quality == 1) & (labelled.lang == "en") & (labelled.n_chars > 2000)
    ]
    original = clean.text.iloc[0]
    # Synthetic rows: three with no language, one deliberately corrupted, two (near-)duplicates and one very long text.
    texts = [
        None,
        "",
        "12 34",
        original.replace(" ", "### "),
        original,
        f"{original} and more",
        "\n".join(clean.text),
    ]
    ids = range(10_000, 10_000 + len(texts))
    docs_df = with_conflicting_columns(read_table(spark, medium_dir, "documents"))
    synthetic_df = make_docs_df(
        spark,
        [*texts, texts[-1], *EDGE_CASE_TEXTS],
        [*ids, ids[-1], *[None] * len(EDGE_CASE_TEXTS)],
    )
    docs_df, ids_by_stage = (
        docs_df.unionByName(synthetic_df, allowMissingColumns=True),
        {},
    )
    input_columns = docs_df.columns

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        ids_by_stage[name] = {
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        }

    assert [
        sorted(stage_ids.intersection(ids)) for stage_ids in ids_by_stage.values()
    ] == [[*ids[3:]], [*ids[4:]], [ids[6]], [ids[6]]]
    assert labelled.doc_id.isin(ids_by_stage["language_id"]).mean() > 0.99
    pass_rates = (
        labelled.doc_id.isin(ids_by_stage["quality_classifier"])
        .groupby(labelled.quality)
        .mean()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
    assert ids_by_stage["packing"] == ids_by_stage["near_duplicates"]
    assert (
        docs_df.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .filter("doc_tokens != `sum(length)`")
        .isEmpty()
    )


def test_keeps_texts_with_letters_when_all_language_labels_are_null(spark, empty_dir):
    docs_df = make_docs_df(spark, [None, "12", "word"]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, empty_dir).select("text")
    ) == [("word",)]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
