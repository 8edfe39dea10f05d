"""Prepares a corpus for training a language model, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the folder of the
tables, and returns a DataFrame. Stages are written as Parquet and read again in between, so a
failure repeats one stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import lines, ngram_join, packing, quality, toxicity
from adtrail.llm.vocab import tokenizer_file
from adtrail.session import work_dir


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that are rather toxic than not."""
    model = toxicity.fit(docs, _labels(spark, root))
    return toxicity.score(docs, model).where("score < 0.5").select(*docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that are rather junk than good."""
    model = quality.fit(docs, _labels(spark, root))
    return quality.score(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one, and documents of which no line is left."""
    cleaned = lines.drop_repeated_lines(docs).where("n_dropped = 0 OR trim(text) <> ''")
    changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (cleaned.withColumn("n_chars", changed.cast("long")) if "n_chars" in docs.columns else cleaned).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of rows that are equal in
    ``doc_id`` and text."""
    groups = ngram_join.similar_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Only texts of repeated ids are shuffled to be told apart.
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").union(once).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    docs, folder = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"), work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
