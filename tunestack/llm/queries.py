"""The corpus operators, each applied to a whole table below a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm import (decontaminate, hashed_neighbours, html_extract, language_spans, lexical_search, license_scan, line_dedup, quality_model,
                           sentencepiece_scan, simhash, token_alignment, token_blocks, topk_search)
from tunestack.llm.common import id_bucket
from tunestack.session import new_run_dir
from tunestack.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors of highest inner product for each one whose id is divisible by 50."""
    rows = topk_search.sparse_rows(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk_search.exact_top_k(rows, F.col("id") % 50 == 0, k=5)


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids in packed blocks, read the files back and return each document's place and checksum."""
    path = new_run_dir(spark, "token_blocks")
    token_blocks.write_token_blocks(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return token_blocks.read_checksums(spark, path)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many were dropped as common to 5 documents or more, and a digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_extract.extract_pages(read_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth of ids."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    # One label for an id, and none where repeated labels disagree.
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most")
    known = docs.join(labels.drop("most"), "doc_id").where(id_bucket(F.col("doc_id"), 5) != 0)
    model = quality_model.learn_quality(known, metadata=("n_chars",))
    return quality_model.score_quality(docs, model).select(
        "doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items they come from."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter of ids."""
    docs = read_table(spark, folder, "documents")
    model = language_spans.learn_languages(docs.where(id_bucket(F.col("doc_id"), 4) != 2))
    return language_spans.label_languages(docs, model).select(
        "doc_id", (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    pieces = sentencepiece_scan.encode_pieces(read_table(spark, folder, "documents"), model)
    return pieces.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.col("exact").alias("decodes"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for each benchmark item."""
    return lexical_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for each one whose id is divisible by 20."""
    return hashed_neighbours.near_vectors(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of each document line up."""
    files = (tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_documents(read_table(spark, folder, "documents"), *files)[0]
