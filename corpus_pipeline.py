"""From raw documents to a training mix, in stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. Between stages, documents have the columns of the landed
`documents` table. `run` applies all stages and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm import classifier, decontaminate, lines, mixing, simhash
from profileflow.llm.queries import SOURCE_WEIGHTS
from profileflow.llm.tables import load
from profileflow.plans.graph import stored

#: Documents less likely to be good than this go.
LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a classifier, trained on the labelled ones, takes for good."""
    model = classifier.fit(docs, load(spark, tables_dir, "labels"))
    return classifier.with_scores(docs, model, name="_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many pages of their source share; n_chars is that of the new text."""
    found = lines.drop_boilerplate(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", n_chars.cast("bigint")).drop("n_dropped")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, that with the smallest doc_id. Documents without an id stay."""
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    others = found.where("id != component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold little or no benchmark text."""
    hits = decontaminate.benchmark_hits(docs, load(spark, tables_dir, "benchmark"), window=13)
    found = decontaminate.contamination(hits).where("contaminated").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: slot, doc_id, source, from_word and text, to be read in the order of the slots."""
    _, parts = mixing.mix(docs, SOURCE_WEIGHTS)
    return mixing.mixed_texts(docs, parts).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder of landed tables."""
    docs = load(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
