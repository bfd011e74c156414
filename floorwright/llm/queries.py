"""Corpus processing jobs over a directory containing the Parquet tables ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.llm.classifier import train_classifier
from floorwright.llm.columns import split_words
from floorwright.llm.mixing import mix_sources
from floorwright.llm.near_duplicates import near_duplicate_groups
from floorwright.llm.quality_rules import judge_quality
from floorwright.llm.sentence_pieces import encode_documents, load_model
from floorwright.llm.sharding import assign_shards, plan_shards
from floorwright.llm.substring_dedup import remove_repeated_bytes, remove_repeated_words
from floorwright.llm.url_filter import ALLOW, BLOCK, UrlPolicy, judge_urls

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<table>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language profile, and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs).drop("text", "lang")


def shard_assignments(
    spark: SparkSession, data_dir: str, max_bytes: int = 16 << 20
) -> DataFrame:
    """Assign each document to a shard of at most ``max_bytes``."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, plan_shards(docs, max_bytes))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule or terms."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, UrlPolicy(SITE_RULES)).drop("url")


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows, returning each document's removed spans and a hash of the kept words."""
    deduped = remove_repeated_words(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    digest = F.sha2(F.array_join(split_words(F.col("kept_text")), " "), 256)
    return deduped.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed_spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix that downweights large sources, with one row per sampled document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip check."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, load_model(model_path)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Labels of the ``held_out`` third are never used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = train_classifier(docs, labels).score_documents(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% similarity over three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in earlier documents, returning the removed spans and a hash of the kept bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduped.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, "removed_spans"
    )
