"""Clean a document corpus for language-model training, stage by stage.

``run(spark, tables_dir)`` reads ``documents.parquet`` and applies ``STAGES`` in
turn. Each stage gets everything its predecessor kept, read back from Parquet in
the session's shared checkpoint folder, and returns documents with the same
columns; the last one adds the piece IDs to train on and each document's place in
the mix: ``ORDER BY slot, place`` gives the training order, whichever way the
files are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm import mixing, near_dedup, piece_sampling, quality, substring_dedup
from cobuy.session import materialize, temporary_tables


def reject_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds odd for their language."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")
    judged = quality.judge_documents(quality.mark_trusted(docs, good), F.col("trusted"))
    return judged.where("accepted").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ID of each group of near duplicates."""
    groups = near_dedup.near_duplicate_groups(docs)
    dropped = groups.where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur in several places, and documents of which nothing is left."""
    cut = substring_dedup.remove_repeated_passages(docs, keep_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    kept = cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def place_in_mix(docs: DataFrame) -> DataFrame:
    """Add each document's ``slot`` and ``place`` in the mix, which depend on the documents alone."""
    weights, others = mixing.smoothed_weights(docs)
    return mixing.interleave(docs, weights, others, key_columns=("doc_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put documents in the order of a mix in which small sources weigh more than their size."""
    return place_in_mix(docs).orderBy("slot", "place").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add a sampled segmentation of every text as ``piece_ids``, and ``slot`` and ``place`` in the mix.

    Files of a table are read in any order, so the places are worked out again.
    """
    return piece_sampling.encode_texts(place_in_mix(docs), os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE))


STAGES = [
    ("quality classifier", reject_junk),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"), keep=True)
    return docs
