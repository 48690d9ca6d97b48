"""CSV readers for uploaded catalogues and question banks.

Both formats carry meaning in row order (import order, question identity), so
each row gets its 1-based place in its file. Files are read with
``multiLine=True`` so quoted commas, doubled quotes and quoted line breaks stay
inside one value; such files are never split between tasks, which keeps a
file's rows contiguous and in order within one partition. Many files are read
in parallel, each by its own header, so files may order their columns
differently. Every value is kept as text exactly as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.functions.text import is_blank

PRODUCT_CSV_COLUMNS = ("id", "name", "category")
MAX_OPTIONS = 6
# Columns beyond this many are not read; no catalogue or bank comes near it.
MAX_COLUMNS = 100


class InvalidFileError(ValueError):
    """A file lacks required columns or content."""


def _number_rows(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``row_no`` (1-based position within its file).

    The per-file offset is an aggregate with one row per file joined back, so
    no file's rows are gathered in one place beyond the task that read it.
    """
    tagged = (df.withColumn("source_file", F.input_file_name())
                .withColumn("_scan_pos", F.monotonically_increasing_id()))
    firsts = tagged.groupBy("source_file").agg(F.min("_scan_pos").alias("_first_pos"))
    return (tagged.join(firsts, "source_file")
            .withColumn("row_no", (F.col("_scan_pos") - F.col("_first_pos") + 1).cast("long"))
            .drop("_scan_pos", "_first_pos"))


def _read_by_header(spark: SparkSession, path: str | list[str], clean: Callable[[Column], Column],
                    check: Callable[[list[str]], None]) -> tuple[DataFrame, list[list[str]]]:
    """Rows of CSV files as ``source_file, row_no, cells, header``, and the distinct headers.

    ``clean`` normalises a header cell; ``check`` raises if a header is not acceptable.
    """
    names = [f"_c{i}" for i in range(MAX_COLUMNS)]
    raw = (spark.read.schema(", ".join(f"{n} string" for n in names))
           .option("header", False).option("multiLine", True).option("escape", '"').csv(path))
    numbered = _number_rows(raw).select("source_file", "row_no", F.array(*names).alias("cells"))
    headers = numbered.where("row_no = 1").select("source_file", F.transform("cells", clean).alias("header"))
    distinct = headers.groupBy("header").agg(F.min("source_file").alias("file")).collect()
    for row in distinct:
        try:
            check([c for c in row["header"] if c is not None])
        except InvalidFileError as error:
            raise InvalidFileError(f"{row['file']}: {error}") from error
    rows = (numbered.where("row_no > 1").withColumn("row_no", F.col("row_no") - 1)
            .join(headers, "source_file"))
    return rows, [row["header"] for row in distinct]


def _cell(name: str) -> Column:
    """The row's value in the column that its file calls ``name``; NULL where there is none."""
    return F.get("cells", (F.array_position("header", F.lit(name)) - 1).cast("int"))


def _require_product_columns(columns: list[str]) -> None:
    missing = [c for c in PRODUCT_CSV_COLUMNS if c not in columns]
    if missing:
        raise InvalidFileError(f"catalogue file lacks required columns: {', '.join(missing)}")


def read_product_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read uploaded catalogue files as ``upload_id, row_no, id, name, category``.

    Headers ``id``, ``name`` and ``category`` must be present in every file exactly as
    written, in any order; extra columns are dropped. ``upload_id`` is a stable hash
    of the file's path, size and modification time, so a rerun gives the same ids and a
    new file at an old path gets its own. Empty cells are NULL.
    """
    rows, _ = _read_by_header(spark, path, lambda c: c, _require_product_columns)
    files = (spark.read.format("binaryFile").load(path)
             .select("path", F.xxhash64("path", "length", "modificationTime").alias("upload_id")))
    # Both readers name the file, but may write the scheme and escape the name differently.
    plain = F.url_decode(F.regexp_replace("source_file", r"^[a-z0-9]+:/+|\+", "/"))
    return (rows.withColumn("_path", plain)
            .join(files.withColumn("_path", F.url_decode(F.regexp_replace("path", r"^[a-z0-9]+:/+|\+", "/"))), "_path")
            .select("upload_id", "row_no", *[_cell(c).alias(c) for c in PRODUCT_CSV_COLUMNS]))


def validate_bank_columns(columns: list[str]) -> list[str]:
    """Check a bank's headers and return its option columns in order."""
    for required in ("question", "answer"):
        if required not in columns:
            raise InvalidFileError(f"question bank lacks the '{required}' column")
    options = [c for c in columns if c.startswith("option")]
    if len(options) < 2:
        raise InvalidFileError("question bank needs at least two option columns")
    return options


def read_question_bank(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a bank file as ``question_id, question, option1..option6, answer``.

    ``question_id`` is the 0-based row position. Headers are trimmed and
    lower-cased; the bank needs ``question``, ``answer`` and two or more option
    columns. Options are read from ``option1`` upward until the first missing
    column; a filled seventh option is refused because options are lettered A to F.
    """
    numbered, headers = _read_by_header(spark, path, lambda c: F.lower(F.trim(c)), validate_bank_columns)
    most = max((sum(c is not None and c.startswith("option") for c in h) for h in headers), default=0)

    def option(place: int) -> Column:
        # Options count up to the first one that the file lacks.
        before = F.array(*[F.lit(f"option{i}") for i in range(1, place + 1)])
        return F.when(F.size(F.array_except(before, "header")) == 0, _cell(f"option{place}"))

    for place in range(MAX_OPTIONS + 1, most + 1):
        if not numbered.where(~is_blank(option(place))).isEmpty():
            raise InvalidFileError("question bank has a filled option beyond the sixth (F)")
    # Files are numbered one after another in path order, so several files form one bank.
    file_sizes = numbered.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = file_sizes.select(
        "source_file",
        (F.sum("_rows").over(Window.orderBy("source_file")) - F.col("_rows")).alias("_offset"))
    return (numbered.join(offsets, "source_file")
            .select((F.col("_offset") + F.col("row_no") - 1).cast("int").alias("question_id"),
                    _cell("question").alias("question"),
                    *[option(i).alias(f"option{i}") for i in range(1, MAX_OPTIONS + 1)],
                    _cell("answer").alias("answer")))


def write_question_bank(bank: DataFrame, path: str) -> None:
    """Write a bank as one CSV file with a header, quoting where needed."""
    (bank.orderBy("question_id").drop("question_id").coalesce(1).write
     .option("header", True).option("escape", '"').option("quoteAll", True)
     .mode("errorifexists").csv(path))
