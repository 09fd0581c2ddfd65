"""Prepare a training corpus: documents in, token ids out, in five stages.

Each stage takes all documents its predecessor kept, and its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.bpe import encode_documents
from basketlens.llm.common import read, stored
from basketlens.llm.mixing import mixed_documents
from basketlens.llm.near_copies import first_copies
from basketlens.llm.quality_rules import fit_rules, keep_good
from basketlens.llm.repeats import remove_repeats


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base limits and the rules learned from the labels."""
    rules = fit_rules(docs, read(spark, sf_dir, "labels"))
    return keep_good(docs, rules)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each class of near copies."""
    return first_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occur earlier in the corpus."""
    out = remove_repeats(docs)
    if "n_chars" in docs.columns:
        out = out.selectExpr("* EXCEPT (n_chars)", "CAST(length(text) AS BIGINT) AS n_chars")
    return out.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its word budget; documents taken twice appear twice."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text of the mixture, and the text read back from them."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
