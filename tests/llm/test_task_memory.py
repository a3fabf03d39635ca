"""Check that workers process text in bounded batches and release memory after each task. Inputs are synthetic."""

import numpy as np
import pyarrow as pa

from reelrank.llm import language_id
from reelrank.llm.task_memory import release_memory_after


def test_language_id_limits_batches_to_about_one_megabyte(spark, monkeypatch):
    original_identify = language_id._identify

    def identify_with_size_check(texts, **kwargs):
        assert texts.nbytes < 1_200_000
        return original_identify(texts, **kwargs)

    monkeypatch.setattr(language_id, "_identify", identify_with_size_check)
    docs_df = spark.range(0, 300, numPartitions=1).selectExpr(
        "concat(repeat('word ', 2000), id) AS text"
    )
    languages_df = docs_df.select(
        language_id.identify_language(
            "text", language_id.LanguageProfiles([], np.zeros(0), np.zeros(0))
        ).lang
    )

    assert [lang for (lang,) in languages_df.collect()] == ["und"] * 300


def test_releases_memory_after_last_result(monkeypatch):
    events = []

    class FakeMemoryPool:
        def release_unused(self):
            events.append("released")

    monkeypatch.setattr(pa, "default_memory_pool", FakeMemoryPool)
    for result in release_memory_after(iter("ab")):
        events.append(result)

    assert events == ["a", "b", "released"]
