"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.llm.columns import ROW_STRUCT, pack_rows
from floorwright.llm.mixing import mix_sources
from floorwright.llm.near_duplicates import drop_near_duplicates
from floorwright.llm.quality_rules import drop_low_quality
from floorwright.llm.queries import read_table
from floorwright.llm.sentence_pieces import encode_documents, load_model
from floorwright.llm.stages import store
from floorwright.llm.substring_dedup import remove_repeated_words


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or atypical for its language."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows of the first document in each near-duplicate cluster, plus rows with no words or no ID."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans, and drop documents that consist entirely of them.

    Documents with nothing to remove, including those with null or empty text, pass through unchanged.
    """
    deduped_df = remove_repeated_words(
        pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text")), window=20
    )
    is_unchanged = F.col("n_removed") == 0
    kept_text = F.col("kept_text")
    updated = (
        F.col(ROW_STRUCT)
        .withField("text", kept_text)
        .withField("n_chars", F.length(kept_text).cast("long"))
    )
    rows = F.when(is_unchanged, F.array(ROW_STRUCT)).when(
        F.col("n_removed") < F.col("n_words"), F.array(updated)
    )
    return deduped_df.select(F.inline(rows))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, with one row per sample. Null counts as a single source."""
    packed_df = pack_rows(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    return mix_sources(packed_df).select(f"{ROW_STRUCT}.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token IDs, verified by decoding. Null or empty text has no tokens."""
    return encode_documents(docs, load_model()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
