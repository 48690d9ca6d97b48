"""Prepare a text corpus for training, one stored stage after another.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT

Documents that fail quality rules go, then near-duplicates but one of each class, then passages
that earlier documents have, then documents that hold benchmark items. The rest is packed into
training sequences.

Every row is a document of its own, also where rows share a ``doc_id`` or have none. Documents are
ordered by ``doc_id``, those without one last.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, host_rules, jaccard_groups, packing, repeats
from tallyspark.llm.prefilter import split_wanted
from tallyspark.llm.storing import stored
from tallyspark.session import build_session, cut_lineage, scratch_path, use_small_batches
from tallyspark.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prepared(docs: DataFrame) -> DataFrame:
    """Documents with a row key, to be handed to Python in small batches."""
    use_small_batches(docs.sparkSession)
    return with_row_key(docs)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a long that no two rows share and that follows the order of ``doc_id``.

    It is the ``doc_id`` itself if that is unique. Otherwise the rows are numbered in a stored
    copy, so every later read sees the same numbers.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    # The text's hash and the place spread rows that share an id over the sorted parts.
    ordered = docs.withColumn("row_key", F.monotonically_increasing_id()).orderBy(
        F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "row_key")
    return stored(ordered.withColumn("row_key", F.monotonically_increasing_id()))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in ``dropped``; only texts that may have to go are shuffled."""
    doubtful, clean = split_wanted(docs, dropped, "row_key")
    return clean.unionByName(doubtful.join(dropped, "row_key", "left_anti"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules and whose host does."""
    docs = prepared(docs)
    verdicts = cut_lineage(host_rules.measure(docs).drop("text", "lang", "n_chars"))
    kept = host_rules.judge(verdicts).where("kept").select("row_key")
    return docs.join(kept, "row_key", "left_semi").select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    docs = prepared(docs)
    classes = stored(jaccard_groups.similar_classes(docs.select("row_key", "text"), key="row_key"))
    return without(docs, classes.where("row_key != component_id").select("row_key")).select(*COLUMNS)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus; drop documents left without words."""
    cut = repeats.remove_repeats(prepared(docs), whole_characters=True, key="row_key")
    text = cut.withColumn("text", F.col("kept").cast("string"))
    return text.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = prepared(docs)
    leaks = decontamination.find_items(docs, read_table(spark, folder, "benchmark"), key="row_key")
    return docs.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece and its place in the training sequences.

    ``row_key`` and ``piece`` tell all pieces apart. Only they and the lengths go through the planning; the ids
    are joined to their places at the end.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    keyed = prepared(docs).withColumn("document", F.struct("row_key", "doc_id"))
    pieces = stored(packing.token_pieces(keyed, path, key="document", remembered=20_000))
    places = packing.pack(pieces.select("document", "piece", "length"), key="document").drop("length")
    return pieces.join(places, ["document", "piece"]).select(
        "document.*", "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("benchmark items", benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's rows are stored before the next reads them."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
