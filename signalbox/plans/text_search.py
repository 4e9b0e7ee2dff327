"""Free-text search over the indexed runs, ranked by BM25."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.operators.ranking import top_rows
from signalbox.sources.tables import read_table, overwrite_table
from signalbox.workspace import get_output_dir

TEXT_FIELDS = ("category", "train_id", "dep_region", "dep_station", "arr_station")
SAVED_TEXTS = ("Zuvarella Centrale NTT", "alta veskia nord", "città 80003")

# K1 controls term frequency saturation; B controls document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

_POSTINGS_SCHEMA = "term string, doc_id bigint, occurrences int, length int"


def tokenise(text: Column) -> Column:
    """Split text into lower-case alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


@dataclass(frozen=True)
class InvertedIndex:
    """An inverted index in Parquet, sorted by term so that searches skip unrelated postings."""

    spark: SparkSession
    folder: str

    def build(self, documents: DataFrame) -> None:
        """Index the documents, overwriting any existing index."""
        tokenised = documents.select(
            "doc_id", tokenise(F.concat_ws(" ", *TEXT_FIELDS)).alias("terms")
        )
        postings = tokenised.withColumn(
            "term", F.explode(F.array_distinct("terms"))
        ).selectExpr(
            "term",
            "doc_id",
            "size(terms) - size(array_remove(terms, term)) AS occurrences",
            "size(terms) AS length",
        )
        stored_postings = overwrite_table(
            postings.orderBy("term", "doc_id"), f"{self.folder}/postings"
        )
        corpus_stats = stored_postings.agg(
            F.lit(documents.count()).alias("documents"),
            F.sum("occurrences").alias("terms"),
        )
        overwrite_table(corpus_stats, f"{self.folder}/totals")

    def search(self, text: str, limit: int = 10) -> DataFrame:
        """Return the top ``limit`` documents matching any term, with the match count in ``hits``.

        Scores are compared to six decimal places, and ties go to the newer document.
        """
        corpus_stats = self.spark.read.parquet(f"{self.folder}/totals")
        doc_count, token_count, query_terms = corpus_stats.select(
            "*", tokenise(F.lit(text))
        ).first()
        postings = self.spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{self.folder}/postings"
        )
        postings = postings.where(F.col("term").isin(query_terms))

        idf = F.lit(0.0)
        for term, doc_freq in postings.groupBy("term").count().collect():
            term_idf = math.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
            idf = F.when(F.col("term") == term, term_idf).otherwise(idf)
        relative_length = F.col("length") * (doc_count / (token_count or 1))
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
        score = F.sum(idf * F.col("occurrences") / (F.col("occurrences") + length_norm))
        matches = postings.groupBy("doc_id").agg(score.alias("score"))
        top_matches = top_rows(
            matches, limit, [F.round("score", 6).desc(), F.desc("doc_id")]
        )
        hits = F.lit(matches.count()).cast("bigint").alias("hits")
        return top_matches.select(
            F.lit(text).alias("search_text"), "place", "doc_id", "score", hits
        )


@query
def ranked_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that best match three saved free-text searches.

    Up to ten rows per search. Rare terms are weighted higher, and term order is ignored.
    """
    index = InvertedIndex(spark, get_output_dir(spark, "terms"))
    index.build(read_table(spark, data_dir, "indexed_runs"))
    return reduce(DataFrame.union, map(index.search, SAVED_TEXTS))
