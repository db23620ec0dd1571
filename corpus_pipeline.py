"""Cleaning, mixing and tokenizing a document table for training, stage by stage.

``STAGES`` lists the stages in order. Each is a function of (spark, docs,
folder), where ``docs`` is what the stage before it kept and ``folder`` holds
the other tables, and returns the columns of ``documents``; the last returns
tokens. A stage's output is written before the next one reads it, so a lost
executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.boilerplate_lines import drop_boilerplate
from ledgerlens.llm.bpe import encode_documents
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.queries import TOKENIZER_FILE
from ledgerlens.llm.storage import stored
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels in ``folder``, finds more likely clean than toxic."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the boilerplate lines of their source; ``n_chars`` follows the text."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    firsts = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, source, token_ids`` of every document, by the tokenizer file in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_documents(docs.select("doc_id", "source", "text"), tokenizer, decode=False).select("doc_id", "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the ``documents`` table in ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
