"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, written as Parquet and read
again.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.exact_dedup import drop_copies
from cadenza.llm.mixing import mix
from cadenza.llm.packing import pack
from cadenza.llm.simhash import drop_near_duplicates
from cadenza.llm.tables import read, written
from cadenza.llm.tokens import tokenizer_file
from cadenza.llm.toxicity import drop_toxic, held_out, learn_grammar


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grammar, learned from the labels beside them, does not call toxic."""
    grammar = learn_grammar(docs, read(spark, sf_dir, "labels").where(~held_out()))
    return drop_toxic(docs, grammar)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix of sources, each as often as the mix holds it."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document piece with its token ids and its place in the packed sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove exact copies", remove_copies),
    ("remove near-duplicates", remove_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
