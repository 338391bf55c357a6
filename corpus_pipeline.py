"""Training sequences from raw documents: filtered, without copies or benchmark text, masked and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.decontamination import benchmark_overlap
from trafficlens.llm.packing import pack_pieces
from trafficlens.llm.quality import score_quality
from trafficlens.llm.queries import GOOD_QUALITY, quality_model
from trafficlens.llm.secret_scan import mask_secrets
from trafficlens.llm.similarity_join import similarity_groups
from trafficlens.llm.storage import stored
from trafficlens.llm.token_pieces import token_pieces
from trafficlens.session import ship_package
from trafficlens.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no label has a document to learn from."""
    ship_package(spark)
    model = quality_model(docs, load(spark, sf_dir, "labels"))
    if model is None:
        return docs
    scored = score_quality(docs.select(F.struct("*").alias("document"), "text"), model, ["document"])
    return scored.where(F.col("score") >= GOOD_QUALITY).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Documents without an id or without words stay. A repeated row stays once.
    """
    ship_package(spark)
    copies = similarity_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    ship_package(spark)
    found = benchmark_overlap(docs.select(F.struct("*").alias("document"), "text"), load(spark, sf_dir, "benchmark"), ["document"])
    return found.where(F.size("hit_words") == 0).select("document.*")


def mask_secrets_in_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with secrets masked."""
    ship_package(spark)
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    ship_package(spark)
    return pack_pieces(token_pieces(docs, with_ids=False))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each_group),
    ("benchmark text", drop_benchmark_text),
    ("secrets", mask_secrets_in_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before it wrote."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
