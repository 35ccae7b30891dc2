"""From raw documents to token ids, one stored stage after the other.

Each stage takes what its predecessor kept and returns documents again; the
last returns their ids. ``run`` writes every stage as a Parquet table under the
session's shared folder and reads it back, so a lost executor or a stopped job
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, decontaminate, near_duplicates, passages, toxicity
from panelcast.session import scratch_path
from panelcast.sources.tables import read_parquet, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labels table does not reject."""
    everything = read_parquet(spark, table_path(data_dir, "documents"))
    model = toxicity.fit(everything, read_parquet(spark, table_path(data_dir, "labels")).filter(~toxicity.held_out("doc_id")))
    name = "toxicity" + "_" * max(map(len, docs.columns))  # longer than any column of the table
    return toxicity.score(docs, model, docs.columns, name=name).filter(F.col(name) < toxicity.THRESHOLD).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that another document keeps."""
    left = passages.remove_passages(docs, passages.repeated_passages(docs))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_matches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    items = read_parquet(spark, table_path(data_dir, "benchmark"))
    found = decontaminate.contamination(docs, items).filter("n_hit > 0").select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, ids`` for training."""
    return byte_bpe.encode(docs, byte_bpe.load(byte_bpe.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_passages),
    ("benchmark decontamination", drop_benchmark_matches),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = read_parquet(spark, table_path(data_dir, "documents"))
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        done = stage(spark, docs, data_dir)
        done.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(done.schema).parquet(f"{folder}/{number}")
    return docs
