"""From raw documents to training data: filter, remove near-duplicates, mix sources and encode.

Each stage takes the documents that the one before it kept and gives a
DataFrame, which is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.mixing import mixed_documents
from riverbed.llm.near_duplicates import without_near_duplicates
from riverbed.llm.pieces import encoded_documents
from riverbed.llm.stored import stored
from riverbed.llm.toxicity import THRESHOLD, learned_model, toxicity
from riverbed.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that a model learned from the labelled ones calls toxic."""
    model = learned_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), model) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that sources keep their target weights; small sources are read more than once."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return encoded_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
