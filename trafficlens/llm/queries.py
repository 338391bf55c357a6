"""One function of (spark, folder) for each job over the tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.decontamination import benchmark_overlap
from trafficlens.llm.fingerprints import fingerprint_groups
from trafficlens.llm.language_model import score_texts, train_language_model
from trafficlens.llm.main_text import extract_main_text
from trafficlens.llm.packing import pack_pieces
from trafficlens.llm.quality import PassageAttention, score_quality, train_quality
from trafficlens.llm.secret_scan import find_secrets
from trafficlens.llm.similarity_join import similarity_groups
from trafficlens.llm.token_alignment import align_tokens, with_link_statistics
from trafficlens.llm.token_pieces import token_pieces
from trafficlens.llm.top_vectors import top_vectors
from trafficlens.llm.url_rules import Rule, judge_urls
from trafficlens.session import ship_package
from trafficlens.tables import load

#: A document is taken for good from this score on.
GOOD_QUALITY = 0.7
PAGE_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id; documents of fold 2 are held out."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2,048 tokens."""
    ship_package(spark)
    return pack_pieces(token_pieces(load(spark, folder, "documents"), with_ids=False))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product with each fiftieth vector."""
    ship_package(spark)
    return top_vectors(load(spark, folder, "embeddings"), "vec_id % 50 = 0")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, by a model learned without the held-out documents."""
    ship_package(spark)
    documents = load(spark, folder, "documents")
    scores = score_texts(documents, *train_language_model(documents.where(_fold(7) != 2)), ["doc_id"])
    return scores.withColumn("held_out", _fold(7) == 2)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share at least 80 % of their five-word shingles."""
    ship_package(spark)
    return similarity_groups(load(spark, folder, "documents"))


def quality_model(documents: DataFrame, labels: DataFrame) -> PassageAttention | None:
    """The quality classifier, learned without the held-out documents."""
    return train_quality(documents, labels.where(_fold(4) != 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out."""
    ship_package(spark)
    documents = load(spark, folder, "documents")
    scores = score_quality(documents, quality_model(documents, load(spark, folder, "labels")), ["doc_id"])
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    ship_package(spark)
    found = benchmark_overlap(load(spark, folder, "documents"), load(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    ship_package(spark)
    return extract_main_text(load(spark, folder, "pages"), ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by PAGE_RULES or by what they say of its aliases."""
    return judge_urls(load(spark, folder, "pages"), PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in every document, with counts and a digest of those found by pattern."""
    ship_package(spark)
    found = find_secrets(load(spark, folder, "documents"), ["doc_id"])

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(joined(by_pattern).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def fingerprint_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal, and its group of near copies by fingerprint."""
    ship_package(spark)
    groups = fingerprint_groups(load(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def tokens_of_two_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens by a byte-level and a sentence-piece vocabulary match, with a digest of the groups."""
    ship_package(spark)
    aligned = align_tokens(load(spark, folder, "documents"), ["doc_id"])
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = with_link_statistics(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
