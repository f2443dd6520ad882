"""Preparation of a text corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of the tables,
works on everything its predecessor kept, and returns a DataFrame. All but the last
return the columns of `documents`. `run` writes every stage's result as Parquet in
the shared folder and reads it back for the next, so a lost executor costs part of
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.llm import boilerplate, contamination, mixing, near_duplicates, toxicity
from geotrail.operators.hubs import broadcast_if_small
from geotrail.session import cut_lineage, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_on(docs, labels, ~toxicity.held_out())
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    kept = toxicity.score_toxicity(rows, model).filter(F.col("score") < toxicity.TOXIC)
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that spread over sites; one that had nothing else goes."""
    cleaned = boilerplate.remove_boilerplate(docs).filter((F.col("removed_lines") == 0) | F.col("text").rlike(mixing.WORD))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each repeated doc_id."""
    found = near_duplicates.near_duplicates(docs).filter("doc_id IS NOT NULL")
    verdict = found.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
    special = cut_lineage(verdict.filter("NOT kept OR rows > 1"))
    single = docs.join(broadcast_if_small(special.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    repeated = special.filter("kept AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    own = [c if c == "text" else f"own_{c}" for c in docs.columns]  # no clash with what the search adds
    return contamination.find_passages(docs.toDF(*own), benchmark).filter(F.size("matches") == 0).select(*own).toDF(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its places in the training mixture."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
