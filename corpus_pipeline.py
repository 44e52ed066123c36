"""From raw documents to packed training windows.

Each stage reads what the one before it wrote: reject poor texts, keep one of
each group of near-duplicates, mask personal data, mix the sources to their
weights, and pack all tokens into windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.mixing import mix_sources
from emberlens.llm.packing import pack_documents
from emberlens.llm.pii import mask_personal_data
from emberlens.llm.quality import quality_figures
from emberlens.llm.simhash import simhash_groups
from emberlens.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_figures(docs, keep=tuple(docs.columns)).where("kept").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group.

    Rows equal in id and text count once.  Different texts that share an id all
    stay if one of them does, and so do rows without an id.
    """
    first = simhash_groups(docs, shingle=3, max_bits=2).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id is null"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def repeat_to_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it, which may be never."""
    copies = (mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
              .where("copies > 0"))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"]))
    each = F.explode(F.sequence(F.lit(1).cast("long"), copies["copies"])).alias("__copy")
    return taken.select(*[docs[c] for c in docs.columns], each).drop("__copy")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in windows of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_private_spans),
    ("source_mix", repeat_to_source_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
