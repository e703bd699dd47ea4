"""The corpus operators applied to whole tables of a data folder.

Every job takes ``(spark, folder)`` and returns a DataFrame.  The folder holds
``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).  Jobs on subwords read the
vocabulary file from the folder that the variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import (collocations, decontaminate, exact_dedup, fill_middle, language_model, line_dedup, near_dedup, packing, pieces, token_counts,
               toxicity, url_filter, warc)

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(of: int) -> Column:
    """Remainder that assigns a document to one of ``of`` folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    automaton = token_counts.build_automaton(*token_counts.vocabulary(vocabulary_file()))
    return token_counts.count_tokens(table(spark, folder, "documents"), automaton)


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Classifier learnt from the labels outside the held-out fold."""
    return toxicity.fit(docs, table(spark, folder, "labels").where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score_texts(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder and read every record back."""
    archives = new_run_dir(spark, "warc")
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload"))
    warc.write_archives(pages, archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), k=2)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat a passage of an earlier one."""
    out = line_dedup.dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc.doc_id", "doc.text", "lines_removed", "lines_left")


def subword_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Subword ids of every document, and whether they decode to its very text."""
    return pieces.encode_texts(table(spark, folder, "documents"), pieces.load_pieces(vocabulary_file()))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, one half of which counts as stored and the other as a new batch."""
    docs = table(spark, folder, "documents")
    stored = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return exact_dedup.dedup_batch(docs.where(~stored), docs.where(stored)).withColumnRenamed("digest", "text_sha256")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a byte model and word counts learnt from six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold(7) != 2).alias("train"))
    return language_model.score_texts(docs).withColumn("train", ~F.col("train")).withColumnRenamed("train", "held_out")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens, with a checksum of its ids there."""
    packed = packing.pack_documents(table(spark, folder, "documents"), packing.load_ranks(os.environ["TOKENIZER_DIR"]))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                          "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language, of at least 100 occurrences."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of its training text and of the text restored from it."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_middle.restored_text("output", "form")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
