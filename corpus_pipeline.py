"""The training corpus from raw documents to token ids, as stages that each read the one before.

Every stage is written as Parquet and read again, so a stage that fails is
repeated alone and no stage repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dataloom.llm.line_dedup import remove_repeated_lines
from dataloom.llm.mixing import mix_documents
from dataloom.llm.near_dedup import drop_near_duplicates
from dataloom.llm.piece_coding import encode_texts
from dataloom.llm.quality_rules import keep_good_documents
from dataloom.llm.tables import stored, table
from dataloom.llm.token_counts import read_model


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one has."""
    return remove_repeated_lines(docs).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the training mix takes them."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every document in the mix."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
