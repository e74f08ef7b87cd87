"""Turn raw documents into token ids for training a language model.

``run`` applies ``STAGES`` in order.  Each stage gets the rows that the one before has kept,
written as a Parquet table, so a lost executor or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import line_dedup, quality_rules, simhash, source_mix, subword_pieces
from eventlens.llm.text import read, written


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass the quality limits and the classifier."""
    return quality_rules.good_documents(docs, quality_rules.train(docs, read(spark, sf_dir, "labels")))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return line_dedup.without_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their digests."""
    return subword_pieces.digests(subword_pieces.encoded(docs, subword_pieces.model_path()), "ids")


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", new_lines),
    ("simhash near-dedup", one_of_each),
    ("source mix", mixed),
    ("subword pieces", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
