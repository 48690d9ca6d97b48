"""The corpus jobs: each reads the tables of a folder and applies one operator to all of them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (alignment, decontamination, host_rules, jaccard_groups, language_model, licences, packing,
                            quality_model, repeats, sharding, toxicity, warc, whitening)
from tallyspark.llm.storing import stored
from tallyspark.session import cut_lineage, scratch_path, use_small_batches
from tallyspark.sources.tables import read_table


def fold(folds: int) -> Column:
    """A document's fold, from 0: the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items that documents contain: a row per item and document, with the share contained."""
    found = decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents: a row per notice with its licence and similarity."""
    return licences.scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences.

    The vocabulary is read from ``tokenizer_dir`` or the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), path)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(cut_lineage(digests)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model trained on nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, fold(10) != 0)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without labels."""
    return quality_model.score_quality(read_table(spark, folder, "documents").select("doc_id", "text"))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, folder, "labels"), fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("probability").alias("score"),
                         (F.col("probability") >= 0.5).cast("int").alias("predicted"), "passages")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    use_small_batches(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                               F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, and its shard if there were 17."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, 16)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether rules and host keep it."""
    measured = host_rules.measure(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_marks", "n_dup_lines", "n_repeat_words")
    judged = host_rules.judge(cut_lineage(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rejected")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document under links of at least 85 % common four-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_groups.similar_classes(docs, width=4, percent=85).select("doc_id", "n_shingles", "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every embedding along the four leading components, a row for each.

    ``deviation`` is NULL where it doesn't fit a long, beyond some million distinct vectors.
    """
    vectors = read_table(spark, folder, "embeddings")
    fitted = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(part)) for part in fitted.explained]).cast("array<double>")
    placed = whitening.whiten(vectors, fitted, "vec_id").select(
        "vec_id", F.col("deviation").try_cast("long"), F.posexplode("whitened").alias("place", "whitened"))
    return placed.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
                         "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                         F.lit(fitted.identity_error).alias("identity_error"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every page, read back from the WARC archives written for them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, key="page_id", payload="html", uri="url")
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("key").cast("long").alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common its links are in all documents.

    The vocabularies are read from ``tokenizer_dir`` or the folder that TOKENIZER_DIR names.
    """
    names = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = stored(alignment.align(read_table(spark, folder, "documents"), *names).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "links",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")))
    rated = alignment.rate_links(aligned, stored(alignment.pair_counts(aligned)), "row")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
