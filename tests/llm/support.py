"""Helpers for building small test corpora. All text defined here is synthetic."""

import re

import numpy as np
import pandas as pd
from pyspark.sql.functions import lit

# Edge cases for word splitting, line splitting and letter detection.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  It's  TWO\t\twords,they'll say.\r\n\n",
    "no\xa0break\u2003here\x1c \u3000 \x85\n end\xa0 ",
    "ÉÉ éé e\u0301 İstanbul ΟΔΟΣ 映画 🎬🎬 \x00 \ufeff",
    "1234 56.78 #*$ %&| <> ... !?",
    "<|endoftext|> a<|startoftext|>b, 's 'S",
    "same line\nsame line\n \n \nsame line \nsame line",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred found counts n size node root bucket digest sketch row word read symbols ids length start "
    "position doc slot shard payload original copies id vector list kept quality anomaly offset sequence_id"
).split()


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_docs_df(spark, texts, ids=None):
    """Build a documents DataFrame with extra columns to catch name collisions. Ids start at 0 unless given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_case_words(text):
    return split_words((text or "").encode().lower().decode())


def random_text(generator, n_words, alphabet="etaoinshr"):
    """Generate ``n_words`` random words, each with two to seven letters from ``alphabet``."""
    char_matrix = generator.choice(list(alphabet), (n_words, 7))
    return " ".join(
        "".join(chars[:length])
        for chars, length in zip(char_matrix, generator.integers(2, 8, n_words))
    )


def rng(seed=0):
    return np.random.default_rng(seed)


def read_sample_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")
