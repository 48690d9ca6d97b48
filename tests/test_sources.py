"""Readers and writers: catalogue and bank CSV files, and the inventory store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.sources import csv_files, store


def _write(folder: str, name: str, text: str, newline: str = "\n") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


# All file contents below are made up for these tests.

def test_product_csv_keeps_text_and_numbers_rows(spark, scratch):
    path = _write(scratch, "upload.csv", "id,name,category,unit\n007, Big BOLT ,NA,pcs\n,nut,,kg\n12,\"washer, flat\",metal,\n")
    df = csv_files.read_product_csv(spark, path)
    rows = sorted((r.row_no, r.id, r.name, r.category) for r in df.collect())
    assert rows == [(1, "007", " Big BOLT ", "NA"), (2, None, "nut", None), (3, "12", "washer, flat", "metal")]
    assert df.columns == ["upload_id", "row_no", "id", "name", "category"]


def test_product_csv_headers_must_match_exactly(spark, scratch):
    path = _write(scratch, "bad.csv", "ID,name,category\n1,a,b\n")
    with pytest.raises(csv_files.InvalidFileError):
        csv_files.read_product_csv(spark, path)


def test_bank_csv_with_quotes_line_breaks_and_crlf(spark, scratch):
    text = ('Question , OPTION1,Option2,Option3,Answer\n'
            '"Which, of these?",a,b,c,B\n'
            '"Two\nlines",x,y,,a\n'
            'Ünïcødé ✓,1,2,3, c\n')
    path = _write(scratch, "bank.csv", text, newline="\r\n")
    bank = csv_files.read_question_bank(spark, path)
    rows = sorted((r.question_id, r.question, r.option1, r.option3, r.answer) for r in bank.collect())
    assert [r[0] for r in rows] == [0, 1, 2]
    assert rows[0][1] == "Which, of these?"
    assert rows[1][1].replace("\r\n", "\n") == "Two\nlines"
    assert rows[2][1] == "Ünïcødé ✓" and rows[2][4] == " c"


def test_bank_csv_needs_two_options(spark, scratch):
    path = _write(scratch, "one.csv", "question,option1,answer\nq,a,A\n")
    with pytest.raises(csv_files.InvalidFileError):
        csv_files.read_question_bank(spark, path)


def test_bank_csv_refuses_a_filled_seventh_option(spark, scratch):
    header = "question," + ",".join(f"option{i}" for i in range(1, 8)) + ",answer\n"
    path = _write(scratch, "seven.csv", header + "q,a,b,c,d,e,f,g,A\n")
    with pytest.raises(csv_files.InvalidFileError):
        csv_files.read_question_bank(spark, path)


def test_bank_round_trip(spark, scratch):
    path = _write(scratch, "bank.csv", 'question,option1,option2,answer\n"a, b",1,2,A\n"c\nd",3,4,B\n')
    bank = csv_files.read_question_bank(spark, path)
    out = os.path.join(scratch, "copy")
    csv_files.write_question_bank(bank, out)
    again = csv_files.read_question_bank(spark, out)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in bank.collect())


def test_store_creates_resets_and_publishes(spark, scratch):
    location = os.path.join(scratch, "store")
    counts = {r.table_name: (r.column_count, r.row_count) for r in store.init_inventory(spark, location).collect()}
    assert counts == {"products": (5, 0), "ledger": (8, 0)}
    products = spark.createDataFrame([("u1", "1", "bolt", None, 3)], schemas.PRODUCTS)
    row = ("l1", None, "u1", "1", "bolt", 3, 0, None)
    store.publish_inventory(spark, products, location, appended=spark.createDataFrame([row], schemas.LEDGER))
    store.publish_inventory(spark, products, location,
                            appended=spark.createDataFrame([("l2",) + row[1:]], schemas.LEDGER))
    kept = {r.table_name: r.row_count for r in store.init_inventory(spark, location).collect()}
    assert kept == {"products": 1, "ledger": 2}
    current = store.read_inventory(spark, location)
    assert sorted(r.uuid for r in current.ledger.collect()) == ["l1", "l2"]
    store.publish_inventory(spark, products, location,
                            ledger=spark.createDataFrame([("l9",) + row[1:]], schemas.LEDGER))
    store.publish_inventory(spark, products, location)
    assert [r.uuid for r in store.read_inventory(spark, location).ledger.collect()] == ["l9"]
    emptied = {r.table_name: r.row_count for r in store.init_inventory(spark, location, reset=True).collect()}
    assert emptied == {"products": 0, "ledger": 0}


def test_uploaded_file_imports_end_to_end(spark, scratch):
    from tallyspark.plans import catalog
    path = _write(scratch, "new.csv", "id,name,category\n 5 ,Lamp,Light\n5,lamp,Light\n,x,y\n")
    uploads = csv_files.read_product_csv(spark, path)
    products = spark.createDataFrame([("k", "5", "old", None, 1)], schemas.PRODUCTS)
    result = catalog.import_products(products, uploads)
    got = sorted((r.row_no, r.status, r.product_id) for r in result.outcomes.collect())
    assert got == [(1, "added", "5(1)"), (2, "added", "5(2)"), (3, "invalid", None)]
    assert result.products.count() == 3


def test_each_file_is_read_by_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    _write(folder, "a.csv", "id,name,category\n1,lamp,light\n")
    _write(folder, "b c.csv", "unit,name,category,id\nkg,nail,metal,2\n")
    rows = csv_files.read_product_csv(spark, folder).collect()
    assert sorted((r.row_no, r.id, r.name, r.category) for r in rows) == [(1, "1", "lamp", "light"),
                                                                          (1, "2", "nail", "metal")]
    assert len({r.upload_id for r in rows}) == 2
    _write(folder, "d.csv", "code,title\n3,saw\n")
    with pytest.raises(csv_files.InvalidFileError, match="d.csv"):
        csv_files.read_product_csv(spark, folder)


def test_a_new_file_at_an_old_path_is_another_upload(spark, scratch):
    first = csv_files.read_product_csv(spark, _write(scratch, "n.csv", "id,name,category\n1,lamp,\n")).first()
    spark.catalog.clearCache()
    second = csv_files.read_product_csv(spark, _write(scratch, "n.csv", "id,name,category\n1,longer,\n")).first()
    assert first.upload_id != second.upload_id


def test_rerun_and_failed_change_leave_the_store_as_it_is(spark, scratch):
    location = os.path.join(scratch, "shop")
    products = spark.createDataFrame([("u1", "1", "bolt", None, 3)], schemas.PRODUCTS)
    row = spark.createDataFrame([("l1", None, "u1", "1", "bolt", 3, 0, None)], schemas.LEDGER)
    store.init_inventory(spark, location)
    store.publish_inventory(spark, products, location, appended=row, change="batch-1")
    store.publish_inventory(spark, products, location, appended=row, change="batch-1")
    broken = products.withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.publish_inventory(spark, broken, location, appended=row, change="batch-2")
    current = store.read_inventory(spark, location)
    assert (current.products.count(), current.ledger.count()) == (1, 1)
