"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import queries
from rollcall.session import new_run_dir

#: (name, function of (spark, docs, root)); each result is stored before the next stage reads it.
STAGES = [
    ("language_id", queries.keep_known_language),
    ("near_duplicates", queries.keep_one_of_near_duplicates),
    ("shared_passages", queries.cut_repeated_passages),
    ("decontamination", queries.drop_contaminated),
    ("packing", queries.pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; tables of each stage stay in a new run folder."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
