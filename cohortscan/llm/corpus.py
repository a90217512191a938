"""Corpus table access and column expressions shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(name: str = "text") -> Column:
    """Convert a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.expr(f"coalesce(make_valid_utf8(string({name})), '') AS {name}")


def doc_id() -> Column:
    """Cast the document ID to a 64-bit integer."""
    return F.expr("bigint(doc_id) AS doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish documents that share an ID."""
    return F.expr("xxhash64(string(text)) AS text_hash")
