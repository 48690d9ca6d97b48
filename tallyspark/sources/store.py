"""The inventory store: the catalogue and the ledger, kept and changed together.

Layout of a store folder::

    <location>/products.parquet          tables as first created or handed over
    <location>/ledger.parquet
    <location>/changes/<unique>/...      files written by one attempt at a change
    <location>/_versions/<number>.json   the files that make up both tables

A change writes its files into a folder of its own and then commits by adding the version file after
the one it started from, which lists every file of the catalogue and the ledger. Readers take the
newest version file, so they see both tables before a change or after it, and an attempt
that failed leaves nothing they would read. If another writer was faster, the commit
fails instead of undoing the other change. Booking movements writes only the new ledger rows and
lists them after the files that were there before. A version file also names its change, so a
change that was committed already can be recognised and left alone, and keeps what else the change reports.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.sources.tables import conform, table_path

VERSION_SCHEMA = "change string, products array<string>, ledger array<string>, reports map<string, string>"


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def content_id(spark: SparkSession, *paths: str) -> str:
    """A short name for what the files at ``paths`` hold now, from their names, sizes and times of change."""
    found = []
    for path in paths:
        fs, hpath = file_system(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def newest_version(spark: SparkSession, location: str) -> int:
    """The number of the newest committed version; 0 while the tables are as first handed over."""
    fs, hpath = file_system(spark, f"{location.rstrip('/')}/_versions")
    if not fs.exists(hpath):
        return 0
    names = [status.getPath().getName().removesuffix(".json") for status in fs.listStatus(hpath)]
    return max((int(name) for name in names if name.isdigit()), default=0)


def _version_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/_versions/{version:012d}.json"


@dataclass
class Inventory:
    """Both tables at one version of a store, and the files that hold them."""

    products: DataFrame
    ledger: DataFrame
    version: int = 0
    files: dict[str, list[str]] = field(default_factory=dict)


def _commit(spark: SparkSession, location: str, version: int, content: dict) -> None:
    """Add the version file in one step; fails if someone else committed the version meanwhile."""
    fs, draft = file_system(spark, f"{location.rstrip('/')}/_versions/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    final = file_system(spark, _version_path(location, version))[1]
    if fs.exists(final) or not fs.rename(draft, final):
        fs.delete(draft, False)
        raise RuntimeError(f"another writer changed {location} meanwhile; run the change again")


def read_inventory(spark: SparkSession, location: str, start: str | None = None) -> Inventory:
    """The current catalogue and ledger of a store with their fixed schemas.

    A store that holds no tables yet continues those of the store ``start``.
    """
    root = location.rstrip("/")
    version = newest_version(spark, root)
    if version:
        listing = spark.read.option("wholetext", True).text(_version_path(root, version)).first()
        content = json.loads(listing[0])
        files = {name: content[name] for name in schemas.STORED_TABLES}
    elif start and not path_exists(spark, table_path(root, "products")):
        files = read_inventory(spark, start).files
    else:
        files = {name: [table_path(root, name)] for name in schemas.STORED_TABLES}
    return Inventory(
        products=conform(spark.read.parquet(*files["products"]), schemas.PRODUCTS),
        ledger=conform(spark.read.schema(schemas.LEDGER).parquet(*files["ledger"]), schemas.LEDGER),
        version=version, files=files,
    )


def change_reports(spark: SparkSession, location: str, change: str) -> dict[str, DataFrame] | None:
    """The reports of a committed change by name, or None if the store has no such change."""
    if not newest_version(spark, location):
        return None
    versions = spark.read.schema(VERSION_SCHEMA).json(f"{location.rstrip('/')}/_versions/*.json")
    found = versions.where(F.col("change") == change).select("reports").first()
    return None if found is None else {name: spark.read.parquet(path) for name, path in (found[0] or {}).items()}


def init_inventory(spark: SparkSession, location: str, reset: bool = False) -> DataFrame:
    """Create the catalogue and ledger where absent; empty both only when asked.

    Existing data is never dropped unless ``reset`` is true, and even then the
    reset is published as a new, empty version rather than by deleting files.
    Returns one row per table: its name, its column count and its row count
    after the call.
    """
    root = location.rstrip("/")
    if reset:
        publish_inventory(spark, spark.createDataFrame([], schemas.PRODUCTS), root,
                          ledger=spark.createDataFrame([], schemas.LEDGER))
    elif not newest_version(spark, root):
        for name, schema in schemas.STORED_TABLES.items():
            path = table_path(root, name)
            if not path_exists(spark, path):
                spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    current = read_inventory(spark, root)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"),
                F.lit(len(schemas.STORED_TABLES[name].fields)).cast("int").alias("column_count"),
                "row_count")
        for name, df in (("products", current.products), ("ledger", current.ledger))
    ]
    return counts[0].unionByName(counts[1])


def publish_inventory(spark: SparkSession, products: DataFrame, location: str, *,
                      ledger: DataFrame | None = None, appended: DataFrame | None = None,
                      change: str | None = None, after: Inventory | None = None,
                      reports: dict[str, DataFrame] | None = None) -> None:
    """Write a change and commit it after every write has succeeded.

    ``products`` is the whole new catalogue. Give ``appended`` for ledger rows
    added by the change, ``ledger`` for a whole new ledger, or neither when
    the ledger did not change. ``after`` is the state that the change was worked out from, by default the
    current one; the commit fails if the store has changed since. ``reports`` are kept with the
    change under its name ``change``; one that is committed already is left alone.
    """
    if ledger is not None and appended is not None:
        raise ValueError("give the whole ledger or the appended rows, not both")
    root = location.rstrip("/")
    if change and change_reports(spark, root, change) is not None:
        return
    after = after or read_inventory(spark, root)
    folder = f"{root}/changes/{uuid.uuid4().hex}"
    files = {"products": [table_path(folder, "products")], "ledger": [] if ledger is not None else after.files["ledger"]}
    written = {}
    for name, report in (reports or {}).items():
        written[name] = f"{folder}/reports/{name}"
        report.write.parquet(written[name])
    conform(products, schemas.PRODUCTS).write.parquet(files["products"][0])
    rows = ledger if ledger is not None else appended
    if rows is not None:
        files["ledger"] = [*files["ledger"], table_path(folder, "ledger")]
        conform(rows, schemas.LEDGER).write.parquet(files["ledger"][-1])
    _commit(spark, root, after.version + 1, {"change": change, **files, "reports": written})
