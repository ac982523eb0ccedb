"""Score documents for toxicity with a small recurrent network.

The network learns from a sample of labelled documents, at most
``SAMPLE_PER_CLASS`` toxic and as many clean ones of up to ``SAMPLE_BYTES``
bytes each, on Spark's driver. It is then sent to all tasks, which score every
whole text in overlapping windows; a document's score is its worst window's.

Defined results: texts without words (null and empty ones too) get the network's
base rate; repeated rows are scored one by one; without labels of both kinds
there is nothing to learn from, and training fails with a clear message.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobuy.llm import arrays, recurrent

SAMPLE_PER_CLASS = 1500
SAMPLE_BYTES = 20_000


def train_on_sample(
    docs: DataFrame, labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id", text_column: str = "text", seed: int = 42
) -> recurrent.Network:
    """Fit a network to a sample of ``labels`` (an ID and a label of 0 or 1), chosen by a hash of the ID."""
    label = F.col(f"`{label_column}`").cast("int").alias("label")
    rows = labels.where(F.col(f"`{id_column}`").isNotNull()).select(F.col(f"`{id_column}`").alias("id"), label)
    order = F.xxhash64("id", F.lit(seed))
    picked = None
    for kind in (0, 1):
        part = rows.where(F.col("label") == kind).orderBy(order, "id").limit(SAMPLE_PER_CLASS)
        picked = part if picked is None else picked.union(part)
    # At most 2 x SAMPLE_PER_CLASS short rows.
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    sample = (
        texts.join(F.broadcast(picked), "id").where(F.octet_length("text") <= SAMPLE_BYTES).orderBy(order, "id").limit(2 * SAMPLE_PER_CLASS)
    ).collect()
    known = np.array([r["label"] for r in sample])
    if len(set(known.tolist())) < 2:
        raise ValueError("training needs labelled documents of both kinds")
    return recurrent.train([r["text"] for r in sample], known, seed=seed)


def score_documents(docs: DataFrame, network: recurrent.Network, text_column: str = "text", name: str = "score") -> DataFrame:
    """Replace the text by its score from 0 to 1 in column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    others = [c for c in docs.columns if c not in (text_column, name)]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrays.text_chunks(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(recurrent.score_texts(shared.value, data, offsets))], ["document", "score"]
            )

    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("document"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"),
    )
    scored = rows.mapInArrow(score, T.StructType([rows.schema["document"]]).add("score", "double"))
    return scored.select(*(F.col(f"document.c{i}").alias(c) for i, c in enumerate(others)), F.col("score").alias(name))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a network that never saw the labels of a third of them; no documents give no rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    if docs.isEmpty():
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    network = train_on_sample(docs, labels.where(~held_out))
    return score_documents(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
