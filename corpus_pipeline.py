"""Prepare a document corpus for training: filter, deduplicate, mix and encode it.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables, and returns a DataFrame. ``run`` stores every stage's
result and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.mixing import repeat_to_mix
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.pieces import piece_ids_function
from tillflow.llm.toxicity import is_held_out, toxicity_score, train_toxicity
from tillflow.session import materialize, new_run_folder
from tillflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents with a toxicity score below 0.5; NULL and empty texts stay."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id")))
    score = toxicity_score(train_toxicity(docs, "doc_id", "text", labels, "toxic"))
    return docs.filter(score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs.select("doc_id", "text"), "doc_id", "text")
    # Stored first, so that the join knows the size of the list: a short one is broadcast, a long one shuffled.
    dropped = materialize(groups.filter("NOT kept").select("doc_id").distinct(), new_run_folder(spark, "dropped-duplicates"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share of the words."""
    return repeat_to_mix(docs, "doc_id", "text", "source")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document of the mix and decode it again.

    Returns one row per copy: its id, source, ids, the SHA-256 of the decoded
    text and the number of ids.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encode = piece_ids_function(spark, file.read())
    coded = docs.select("doc_id", "source", encode(F.col("text")).alias("coded")).select("doc_id", "source", "coded.*")
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    scratch = new_run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"{scratch}/{name}")
    return docs
