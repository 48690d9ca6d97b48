"""Streaming jobs that replay a stored table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import assessment
from tallyspark.session import scratch_path
from tallyspark.sources import tables
from tallyspark.sources.tables import table_path
from tallyspark.streaming.exams import replay_exam_events
from tallyspark.streaming.movements import replay_movements
from tallyspark.streaming.runner import file_source
from tallyspark.streaming.trends import replay_sales_trend


def stream_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sold and received totals, reading the ledger as a stream."""
    return replay_sales_trend(spark, file_source(table_path(folder, "ledger")), scratch_path(spark, "sales-trend"),
                              partitions=spark.sparkContext.defaultParallelism)


def _movements(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return replay_movements(spark, file_source(table_path(folder, "movements")), tables.products(spark, folder),
                            scratch_path(spark, "movement-stream"))


def stream_stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every movement request, reading the requests as a stream."""
    return _movements(spark, folder)["outcomes"]


def stream_low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that took a product below the low-stock threshold, reading the requests as a stream."""
    return _movements(spark, folder)["alerts"]


def stream_exam_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The result of every exam attempt, reading the exam events as a stream."""
    questions = tables.questions(spark, folder)
    assessment.validate_bank_columns(questions)
    return replay_exam_events(spark, file_source(table_path(folder, "exam_events")), tables.attempts(spark, folder),
                              assessment.clean_questions(questions), scratch_path(spark, "exam-stream"),
                              partitions=spark.sparkContext.defaultParallelism)
