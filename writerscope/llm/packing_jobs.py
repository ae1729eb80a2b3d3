"""Packing all documents with the installed public vocabulary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from writerscope.llm.packing import pack
from writerscope.llm.texts import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), default_vocabulary())
