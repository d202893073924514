"""A corpus pipeline: filter toxic documents, drop near copies, mix the sources, encode the texts.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` applies them in order to
the documents table, writing every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from groundwork.llm.mixing import mix_sources
from groundwork.llm.near_duplicates import keep_one_per_group
from groundwork.llm.sentence_pieces import MODEL, encode_texts
from groundwork.llm.tables import read_table, stored
from groundwork.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by the labels table."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that sources take their target shares, in random order."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as pieces of the vocabulary."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_copies), ("mixing", mix),
          ("sentence_pieces", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
