"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. It receives the full
output of the previous stage, and its result is materialized before the next stage starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.llm.corpus import read_table
from reelrank.llm.language_id import identify_language, train_language_profiles
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.quality_classifier import train_quality_model, quality_score
from reelrank.llm.queries import packing_plan
from reelrank.sources.scratch import materialize, release

# Low enough to retain documents that mix two or three languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    If no document has a language label, no profiles can be trained, so all documents containing letters are kept.
    """
    profiles = train_language_profiles(docs)
    if not profiles.names:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(identify_language("text", profiles).score >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Keep all documents if there are no positive labels."""
    trusted_ids = read_table(spark, sf_dir, "labels").filter(col("quality") == 1)
    return docs.filter(
        quality_score("text", train_quality_model(docs, trusted_ids)) >= 0.5
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (80% overlap in five-word shingles), keeping the lowest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
