"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs one operator on a full table.

Queries that train a model hold out a fold of the documents, so that their results show how well it generalises.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from reelrank.llm.byte_pairs import BytePairTokenizer
from reelrank.llm.corpus import in_fold, read_table
from reelrank.llm.language_id import identify_language, train_language_profiles
from reelrank.llm.language_model import score_texts, train_language_model
from reelrank.llm.near_duplicates import near_duplicates
from reelrank.llm.packing import split_documents, pack
from reelrank.llm.quality_classifier import train_quality_model, quality_score
from reelrank.llm.quality_rules import apply_quality_rules
from reelrank.llm.tokens import ID_TYPE, Vocabulary, read_ranks, resolve_tokenizer_file
from reelrank.llm.training_order import write_training_order
from reelrank.llm.vector_index import build_index, select_valid_vectors
from reelrank.llm.vector_search import nearest_neighbours
from reelrank.llm.warc_reader import read_archives, resolve_revisits
from reelrank.llm.warc_writer import write_archives
from reelrank.sources.scratch import output_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = select_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = nearest_neighbours(
        build_index(vectors), vectors.filter(col("id") % 20 == 0)
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    keep_in: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled shards of 2048-token sequences and return the sequence index."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return write_training_order(
        docs, output_path(spark, keep_in, "shards"), vocabulary, key="epoch-0"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word-count and hidden Markov models, holding out a seventh."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.counts.tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (85% similarity on five-word shingles) and flag the one kept per group."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, fixed-rule failure flag, keep flag and anomaly score."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def archive_round_trip(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write all pages to 8 KiB WARC segments, read them back, and return each page's payload size and digest."""
    path = output_path(spark, keep_in, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, segment_bytes=8192)
    records = read_archives(spark, path).withColumn(
        "payload_bytes", octet_length("payload").cast("long")
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    records = records.select(
        "record_id", "original_id", "page_id", "record_type", "status", *payload_columns
    )
    return resolve_revisits(records, payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to", "status"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(
        read_ranks(resolve_tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        (octet_length("coded.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 2048 tokens and return each piece's checksum and position."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute ``packed_sequences`` for an arbitrary DataFrame of documents."""
    vocabulary = Vocabulary.from_json(
        resolve_tokenizer_file(WORD_VOCABULARY, tokenizer_dir), WORD_END_ID
    )
    pieces = split_documents(docs, vocabulary)
    return pack(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and language spans, holding out a quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = identify_language(
        "text", train_language_profiles(docs.filter(~held_out))
    )
    identified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return identified.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify document quality with a model trained on positive labels only, holding out a third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    positive_ids = read_table(spark, data_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    score = quality_score(
        "text", train_quality_model(docs.filter(~held_out), positive_ids)
    )
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
