"""Prepare a text corpus for training: one function per stage, in order.

Each stage takes the documents that its predecessor kept, stored as Parquet, and
returns those that it keeps with the columns of ``documents``; the last one returns
training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.exact_copies import drop_exact_copies
from ledgerline.llm.language import drop_undetermined
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.scratch import Scratch
from ledgerline.llm.similar_texts import keep_one_per_group
from ledgerline.llm.tokens import RANKS_FILE


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language can't be told."""
    return drop_undetermined(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return drop_exact_copies(docs)


def similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return keep_one_per_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("similar texts", similar_texts),
    ("benchmark", benchmark),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one keeps."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, tables_dir), f"stage-{n}")
        if n:
            scratch.drop(f"stage-{n - 1}")
    return docs
