"""Corpus pipeline: quality filtering, document and span deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last returns the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.jaccard_join import drop_near_duplicates
from signalbox.llm.mixing import build_standard_mix
from signalbox.llm.pieces import PIECE_MODEL, encode_pieces
from signalbox.llm.quality_rules import drop_rejected
from signalbox.llm.substring_dedup import remove_duplicate_spans
from signalbox.llm.tables import read_corpus_table
from signalbox.llm.tokenizer_files import get_tokenizer_path
from signalbox.workspace import scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or per-language rules calibrated on ``labels``."""
    return drop_rejected(docs, read_corpus_table(spark, data_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans of 13+ words found in an earlier document, and drop documents left empty."""
    return remove_duplicate_spans(docs, window=13).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    return build_standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids with their offsets in the text."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = scratch_table(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
