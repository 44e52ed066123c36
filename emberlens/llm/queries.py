"""The jobs of this package as functions of a session and a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm import mixing, packing, pii, quality, simhash
from emberlens.llm.centroids import centroid_clusters
from emberlens.llm.embeddings import embedding_groups
from emberlens.llm.licenses import license_notices
from emberlens.llm.ordering import write_training_order
from emberlens.llm.repeats import remove_repeated_stretches
from emberlens.llm.substrings import remove_repeated_passages


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles within two bits."""
    groups = simhash.simhash_groups(read(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every document in windows of 1024, one row per piece."""
    return packing.pack_documents(read(spark, data_dir, "documents"), capacity=1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol, line and repetition figures of every document, and the verdict."""
    return quality.quality_figures(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors grouped by cosines of at least 0.95."""
    return embedding_groups(read(spark, data_dir, "embeddings"), least=0.95)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes; short texts are repeated less."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"), weights=(1, 2, 3), most=3.0, half_length=50)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = [kind.name for kind in pii.BASE_KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages that an earlier one has."""
    return remove_repeated_passages(read(spark, data_dir, "documents"), window=50, with_text=False)


def license_notices_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and coverage."""
    return license_notices(read(spark, data_dir, "documents"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token sequences in a keyed random order, and where each one is."""
    return write_training_order(read(spark, data_dir, "documents"))


def without_repeated_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 200-byte stretches that occur anywhere else."""
    return remove_repeated_stretches(read(spark, data_dir, "documents"), window=200, with_kept=False)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with a digest of its centroid."""
    clusters = centroid_clusters(read(spark, data_dir, "embeddings"), n_clusters=8, rounds=10, size=64, scale=1024, seed="3")
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
