"""From raw documents to token ids: the corpus operators in a row.

``STAGES`` lists the stages in order. Each takes a session, the documents that
the stage before it kept and the folder of input tables, and returns a
DataFrame; all but the last return documents with the columns they had.
``run`` writes each stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm import decontaminate, language_spans, line_dedup, sentencepiece_scan, simhash
from tunestack.llm.common import id_bucket
from tunestack.llm.queries import tokenizer_file
from tunestack.session import new_run_dir
from tunestack.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without any letter go, and only those if no document tells its language."""
    model = language_spans.learn_languages(docs.where(id_bucket(F.col("doc_id"), 4) != 2))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_spans.label_languages(docs, model).where(F.col("lang_pred") != language_spans.UNKNOWN).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long lines that five or more share; the largest id keeps them."""
    kept = line_dedup.drop_repeated_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints link: three-word shingles, three bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten words in a row of any benchmark item."""
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("hit_words") == 0).select("row.*")


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and SentencePiece ids of each document."""
    return sentencepiece_scan.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "piece_ids")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``folder``."""
    docs, out = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
