"""Catalogue maintenance: cleaning and validating uploads, adding, editing,
renaming, deleting and looking up products.

Each operator takes a table of requested changes and returns DataFrames: the
per-request outcome with a ``status``, and where the change writes, the new
catalogue and ledger. Nothing is written here; ``sources.store`` publishes the
new tables together.

Text rules: ids and categories are trimmed of white space of every kind;
names are lower-cased, then trimmed. ``id`` is not unique; ``uuid`` is the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import stable_uuid
from tallyspark.functions.text import clean_id, clean_name, has_uppercase, is_missing, strip_ws
from tallyspark.operators.id_allocation import allocate_ids
from tallyspark.operators.ranking import running_last
from tallyspark.session import cut_lineage

PRODUCT_COLUMNS = ["uuid", "id", "name", "category", "stock"]
LEDGER_COLUMNS = ["uuid", "date", "product_uuid", "product_id", "product_name",
                  "quantity_added", "quantity_sold", "remarks"]


# ---------------------------------------------------------------- uploads

def clean_product_uploads(uploads: DataFrame) -> DataFrame:
    """Trim id, name and category, lower-case the name; other text is kept as written."""
    return uploads.select("upload_id", "row_no",
                          clean_id("id").alias("id"),
                          clean_name("name").alias("name"),
                          strip_ws("category").alias("category"))


def upload_refusal(raw_id, raw_name) -> F.Column:
    """Why an uploaded row would be refused, or NULL when it is valid.

    The raw id and name must be present (white space alone is present); the
    cleaned name must hold no upper-case letter, which after lower-casing
    leaves only letters without a lower-case form.
    """
    return (F.when(is_missing(raw_id), F.lit("missing_id"))
            .when(is_missing(raw_name), F.lit("missing_name"))
            .when(has_uppercase(clean_name(raw_name)), F.lit("uppercase_name")))


def validate_product_uploads(uploads: DataFrame) -> DataFrame:
    """Each uploaded row marked valid, or with the reason it would be refused."""
    reason = upload_refusal(F.col("id"), F.col("name"))
    return uploads.select("upload_id", "row_no", reason.isNull().alias("valid"),
                          reason.alias("reason"))


def new_product_key(upload_id, row_no) -> F.Column:
    """The key of a product created from one uploaded row; the same on a rerun."""
    return stable_uuid("product", upload_id, row_no)


@dataclass
class AddedProducts:
    outcomes: DataFrame   # upload_id, row_no, status, id, name, category, stock
    products: DataFrame   # the catalogue with the added rows


def add_products(products: DataFrame, entries: DataFrame) -> AddedProducts:
    """Insert manually entered products with stock 0.

    An entry is refused when id, name or category is NULL or empty, or when the
    name, lower-cased and trimmed, still holds an upper-case letter. The id is
    trimmed, the name lower-cased and trimmed; the category is stored exactly
    as entered. Ids are not made unique.
    """
    refused = (is_missing("id") | is_missing("name") | is_missing("category")
               | has_uppercase(clean_name("name")))
    status = F.when(refused, F.lit("refused")).otherwise(F.lit("added"))
    judged = entries.select(
        "upload_id", "row_no", status.alias("status"),
        clean_id("id").alias("_id"), clean_name("name").alias("_name"),
        F.col("category").alias("_category"))
    added = F.col("status") == "added"
    outcomes = judged.select(
        "upload_id", "row_no", "status",
        F.when(added, F.col("_id")).alias("id"),
        F.when(added, F.col("_name")).alias("name"),
        F.when(added, F.col("_category")).alias("category"),
        F.when(added, F.lit(0)).cast("int").alias("stock"))
    new_rows = outcomes.where(added).select(
        stable_uuid("entry", "upload_id", "row_no").alias("uuid"), "id", "name", "category", "stock")
    return AddedProducts(outcomes, products.select(*PRODUCT_COLUMNS).unionByName(new_rows))


# ---------------------------------------------------------------- lookups

def lookup_products(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Id, name and stock per requested key (``product_uuid``); misses are marked."""
    side = products.select(F.col("uuid").alias("product_uuid"), "id", "name", "stock",
                           F.lit(True).alias("_found"))
    return (keys.select("product_uuid").distinct()
            .join(side, "product_uuid", "left")
            .select("product_uuid", F.coalesce("_found", F.lit(False)).alias("found"),
                    "id", "name", "stock"))


def resolve_product_refs(products: DataFrame, refs: DataFrame, by: str = "id") -> DataFrame:
    """One key per reference: the product with the lowest (id, uuid) among its matches.

    ``refs`` has a ``ref`` column holding a product code (``by="id"``) or a
    picking label ``id - name`` (``by="label"``). ``matches`` counts the
    products sharing the reference; ``uuid`` is NULL when none does.
    """
    if by == "id":
        key = F.col("id")
    elif by == "label":
        key = F.concat_ws(" - ", "id", "name")
    else:
        raise ValueError("by must be 'id' or 'label'")
    per_ref = products.groupBy(key.alias("ref")).agg(
        F.min_by("uuid", F.struct("id", "uuid")).alias("uuid"), F.count(F.lit(1)).alias("matches"))
    return (refs.select("ref").distinct()
            .join(per_ref, "ref", "left")
            .select("ref", "uuid", F.coalesce("matches", F.lit(0).cast("long")).alias("matches")))


# ---------------------------------------------------------------- stock levels

def set_stock(products: DataFrame, levels: DataFrame) -> DataFrame:
    """Overwrite stock by key (``product_uuid, new_stock``) without any ledger row.

    Returns ``uuid, stock_before, stock`` for every product; levels for unknown
    products are ignored.
    """
    lv = levels.select(F.col("product_uuid").alias("uuid"), F.col("new_stock").alias("_level"))
    return (products.join(lv, "uuid", "left")
            .select("uuid", F.col("stock").alias("stock_before"),
                    F.coalesce("_level", "stock").cast("int").alias("stock")))


def latest_stock_levels(edits: DataFrame) -> DataFrame:
    """Per product, the new stock of its last edit that sets a valid (0 or more) level."""
    valid = edits.where(F.col("new_stock").isNotNull() & (F.col("new_stock") >= 0))
    return valid.groupBy("product_uuid").agg(F.max_by("new_stock", "seq").alias("new_stock"))


# ---------------------------------------------------------------- deletes

@dataclass
class Deleted:
    outcomes: DataFrame   # uuid, ledger_rows
    products: DataFrame
    ledger: DataFrame


def delete_products(products: DataFrame, ledger: DataFrame, keys: DataFrame) -> Deleted:
    """Delete products by key (``uuid``) with all their ledger rows.

    Unknown keys do nothing. Both tables lose exactly the rows of the listed
    products, so no ledger row is left pointing at a removed product.
    """
    k = keys.select("uuid").distinct()
    removed = products.join(k, "uuid", "left_semi").select("uuid")
    per_product = (ledger.join(k.withColumnRenamed("uuid", "product_uuid"), "product_uuid", "left_semi")
                   .groupBy("product_uuid").agg(F.count(F.lit(1)).alias("_rows")))
    outcomes = (removed.join(per_product.withColumnRenamed("product_uuid", "uuid"), "uuid", "left")
                .select("uuid", F.coalesce("_rows", F.lit(0).cast("long")).alias("ledger_rows")))
    return Deleted(
        outcomes=outcomes,
        products=products.join(k, "uuid", "left_anti"),
        ledger=ledger.join(k.withColumnRenamed("uuid", "product_uuid"), "product_uuid", "left_anti"),
    )


# ---------------------------------------------------------------- edits

@dataclass
class Edited:
    outcomes: DataFrame   # product_uuid, seq, status, id, name, category, stock
    products: DataFrame
    ledger: DataFrame


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def edit_outcomes(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Judge each edit and give the product's values after it.

    A product's edits apply in ascending ``seq``. A text field changes when
    given neither NULL nor empty (white space alone is a change); stock
    changes when given, 0 included. Statuses: ``not_found``,
    ``invalid_stock`` (negative stock refuses the whole edit), ``no_changes``
    and ``ok``. Values after an edit come from the last ``ok`` edit at or
    before it that set each field, else from the stored product.
    """
    e = edits.dropDuplicates(["product_uuid", "seq"])
    stored = products.select(F.col("uuid").alias("product_uuid"), F.col("id").alias("_id0"),
                             F.col("name").alias("_name0"), F.col("category").alias("_cat0"),
                             F.col("stock").alias("_stock0"), F.lit(True).alias("_known"))
    joined = e.join(stored, "product_uuid", "left")
    changes = _present("new_id") | _present("new_name") | _present("new_category") | F.col("new_stock").isNotNull()
    status = (F.when(F.col("_known").isNull(), F.lit("not_found"))
              .when(F.col("new_stock") < 0, F.lit("invalid_stock"))
              .when(~changes, F.lit("no_changes"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    judged = joined.withColumn("status", status).select(
        "product_uuid", "seq", "status", "_id0", "_name0", "_cat0", "_stock0",
        F.when(ok & _present("new_id"), clean_id("new_id")).alias("_set_id"),
        F.when(ok & _present("new_name"), clean_name("new_name")).alias("_set_name"),
        F.when(ok & _present("new_category"), strip_ws("new_category")).alias("_set_cat"),
        F.when(ok, F.col("new_stock")).alias("_set_stock"))
    # The values in force after each edit: the last value set so far, else the
    # stored one. A running "last set value" over range slices keeps a product
    # with many edits spread over several tasks.
    known = F.col("status") != "not_found"
    running = running_last(judged, ["product_uuid"], [F.col("seq")],
                           ["_set_id", "_set_name", "_set_cat", "_set_stock"])

    def after(setter: str, stored_col: str) -> F.Column:
        return F.when(known, F.coalesce(F.col(setter), F.col(stored_col)))

    return running.select(
        "product_uuid", "seq", "status",
        after("_set_id", "_id0").alias("id"),
        after("_set_name", "_name0").alias("name"),
        after("_set_cat", "_cat0").alias("category"),
        after("_set_stock", "_stock0").cast("int").alias("stock"))


def final_edits(outcomes: DataFrame) -> DataFrame:
    """Each edited product's values after its last accepted edit."""
    last = outcomes.where(F.col("status") == "ok")
    return last.groupBy("product_uuid").agg(
        F.max_by(F.struct("id", "name", "category", "stock"), "seq").alias("_v")
    ).select("product_uuid", "_v.*")


def renames(products: DataFrame, edits: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Per renamed product, its final id and name from accepted edits.

    ``final_id`` is the trimmed id of the last accepted edit that gave an id,
    NULL when no accepted edit did; ``final_name`` likewise for the name.
    """
    outcomes = outcomes if outcomes is not None else edit_outcomes(products, edits)
    ok = outcomes.where(F.col("status") == "ok").select("product_uuid", "seq")
    e = edits.dropDuplicates(["product_uuid", "seq"]).join(ok, ["product_uuid", "seq"], "left_semi")
    id_seq = F.when(_present("new_id"), F.col("seq"))
    name_seq = F.when(_present("new_name"), F.col("seq"))
    return (e.groupBy("product_uuid")
            .agg(F.max_by(clean_id("new_id"), id_seq).alias("final_id"),
                 F.max_by(clean_name("new_name"), name_seq).alias("final_name"))
            .where(F.col("final_id").isNotNull() | F.col("final_name").isNotNull()))


def propagate_renames(ledger: DataFrame, renamed: DataFrame) -> DataFrame:
    """Rewrite the copied id and name on every ledger row of a renamed product."""
    r = renamed.select("product_uuid", "final_id", "final_name")
    joined = ledger.join(r, "product_uuid", "left")
    return joined.select(
        "uuid", "date", "product_uuid",
        F.coalesce("final_id", "product_id").alias("product_id"),
        F.coalesce("final_name", "product_name").alias("product_name"),
        "quantity_added", "quantity_sold", "remarks")


def apply_product_edits(products: DataFrame, ledger: DataFrame, edits: DataFrame) -> Edited:
    """Apply patches in order, then carry renamed ids and names onto the ledger.

    Stock changes write no ledger row. The caller publishes both new tables
    together.
    """
    # The catalogue, the ledger and the caller all read the outcomes.
    outcomes = cut_lineage(edit_outcomes(products, edits))
    final = final_edits(outcomes).select(
        F.col("product_uuid").alias("uuid"), F.lit(True).alias("_edited"),
        *[F.col(c).alias(f"_{c}") for c in ("id", "name", "category", "stock")])
    edited = F.col("_edited").isNotNull()
    new_products = products.join(final, "uuid", "left").select(
        "uuid", *[F.when(edited, F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
                  for c in ("id", "name", "category", "stock")])
    new_ledger = propagate_renames(ledger, renames(products, edits, outcomes))
    return Edited(outcomes, new_products, new_ledger)


def category_keys(products: DataFrame, category: str, extra: Sequence[str] = ()) -> DataFrame:
    """Keys of every product of one exact category, plus any listed keys."""
    spark = products.sparkSession
    chosen = products.where(F.col("category") == F.lit(category)).select("uuid")
    if extra:
        chosen = chosen.unionByName(spark.createDataFrame([(k,) for k in extra], "uuid string"))
    return chosen


# ---------------------------------------------------------------- import

ORDER_OF_SERVICE = ["upload_id", "row_no"]


def allocate_unique_ids(products: DataFrame, uploads: DataFrame) -> DataFrame:
    """Give every valid uploaded row the first free id among its cleaned id and numbered variants.

    Rows are served in (upload_id, row_no) order; stored ids and ids given to
    earlier rows are taken. Returns ``upload_id, row_no, allocated_id``.
    """
    valid = (uploads.where(upload_refusal(F.col("id"), F.col("name")).isNull())
             .select(*ORDER_OF_SERVICE, clean_id("id").alias("code")))
    return allocate_ids(products.select("id"), valid, ORDER_OF_SERVICE)


def import_report(uploads: DataFrame) -> DataFrame:
    """Per ``upload_id``: rows ``added`` by an import, and ``skipped_rows``, the refused row numbers in order."""
    refused = upload_refusal(F.col("id"), F.col("name")).isNotNull()
    return uploads.dropDuplicates(ORDER_OF_SERVICE).groupBy("upload_id").agg(
        F.count_if(~refused).alias("added"),
        F.array_sort(F.collect_list(F.when(refused, F.col("row_no")))).alias("skipped_rows"))


@dataclass
class Imported:
    outcomes: DataFrame   # upload_id, row_no, status, product_id, name, category
    products: DataFrame   # the catalogue with one new product per added row
    report: DataFrame     # upload_id, added, skipped (count)
    skipped: DataFrame    # upload_id, row_no of every refused row


def import_products(products: DataFrame, uploads: DataFrame) -> Imported:
    """Import uploaded catalogue rows: clean, validate, allocate ids, add with stock 0.

    A refused row does not stop the others and takes no id. Each new product's
    key derives from its upload and row, so a rerun creates the same keys.
    """
    cleaned = clean_product_uploads(uploads)
    judged = validate_product_uploads(uploads).select(*ORDER_OF_SERVICE, "valid")
    allocated = allocate_unique_ids(products, uploads)
    joined = (cleaned.join(judged, ORDER_OF_SERVICE)
              .join(allocated, ORDER_OF_SERVICE, "left"))
    # The outcomes feed the new catalogue, the report and the list of skipped
    # rows, so they are computed once and kept.
    outcomes = cut_lineage(joined.select(
        *ORDER_OF_SERVICE,
        F.when(F.col("valid"), F.lit("added")).otherwise(F.lit("invalid")).alias("status"),
        F.col("allocated_id").alias("product_id"), "name", "category"))
    new_rows = outcomes.where(F.col("status") == "added").select(
        new_product_key(F.col("upload_id"), F.col("row_no")).alias("uuid"),
        F.col("product_id").alias("id"), "name", "category", F.lit(0).cast("int").alias("stock"))
    report = outcomes.groupBy("upload_id").agg(
        F.count_if(F.col("status") == "added").alias("added"),
        F.count_if(F.col("status") == "invalid").alias("skipped"))
    skipped = outcomes.where(F.col("status") == "invalid").select(*ORDER_OF_SERVICE)
    return Imported(outcomes, products.select(*PRODUCT_COLUMNS).unionByName(new_rows), report, skipped)
