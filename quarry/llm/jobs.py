"""The text operators applied to the tables of a data folder, with their usual settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core import read_table, stored
from quarry.llm import (chunked_bpe, content_sort, filter_audit, language_id, lattice, line_runs,
                        merkle, packing, parity_join, secret_scan, suffix_arrays, toxicity,
                        winnowing)
from quarry.llm.shared import held_out, tokenizer_text

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOXIC_FROM = 0.7


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return lattice.similar_vectors(read_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return content_sort.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(~held_out()))
    scored = language_id.predict_languages(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "lang_pred",
                         F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from a sample of two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    known = stored(toxicity.labelled_texts(docs, labels), "labelled-texts")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(known))
    return scored.select("doc_id", held_out().alias("held_out"),
                         F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= TOXIC_FROM).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", "secret_spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        spans = F.filter("secret_spans", lambda s: s["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secret_spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secret_spans")).alias("spans"), count("entropy"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that stays, without the runs of lines that repeat an earlier passage."""
    return line_runs.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur elsewhere."""
    found = suffix_arrays.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes",
                        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: 85 % of all four-word shingles in common."""
    return parity_join.similar_documents(read_table(spark, data_dir, "documents"), 4, 85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise ``docs`` and pack the pieces; of the tokens only a checksum is kept."""
    pieces = packing.token_pieces(docs, tokenizer_text("byte_bpe_50k.json"), SEQUENCE_TOKENS,
                                  END_OF_DOCUMENT)
    digests = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(digests, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    coded = chunked_bpe.encode_documents(read_table(spark, data_dir, "documents"),
                                         tokenizer_text("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a Merkle tree, and whether a changed copy would be noticed.

    In half of the documents, chosen by a checksum of their id, the line feeds are taken out
    of the text, as a careless conversion would; their digest must no longer lead to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaf = merkle.record_digest(*[F.col(c) for c in fields], F.col("text"))
    damaged = merkle.record_digest(*[F.col(c) for c in fields], F.replace("text", F.lit("\n"),
                                                                          F.lit("")))
    found = merkle.manifest(docs.select("doc_id", "source", leaf.alias("leaf"),
                                        F.when(changed, damaged).alias("damaged")),
                            "source", "doc_id", "leaf")
    folded = merkle.folded_root(F.coalesce("damaged", "leaf"), F.col("path"))
    return found.select("doc_id", "leaf", "subroot", "root",
                        merkle.proof_digest(F.col("path")).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = winnowing.contamination(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and what is lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.quality_failures(docs).join(labels, "doc_id", "left")
    return filter_audit.interactions(rows, list("ABCDE"), ["good", "toxic"], "source",
                                     "doc_id").drop("filter")
