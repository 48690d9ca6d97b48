"""Suffix id allocation and catalogue import."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark import schemas
from tallyspark.operators.id_allocation import allocate_ids
from tallyspark.plans import catalog


def brute_force(stored: list[str], codes: list[str]) -> list[str]:
    taken = set(stored)
    out = []
    for x in codes:
        k, cand = 0, x
        while cand in taken:
            k += 1
            cand = f"{x}({k})"
        taken.add(cand)
        out.append(cand)
    return out


def _allocate(spark, stored, codes, partitions=None):
    ids = spark.createDataFrame([(s,) for s in stored], "id string")
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "n long, code string")
    if partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.n: r.allocated_id for r in allocate_ids(ids, rows, ["n"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    return [got[i] for i in range(len(codes))]


@pytest.mark.parametrize("stored,codes,expected", [
    ([], ["a", "a", "a"], ["a", "a(1)", "a(2)"]),
    (["a", "a(2)"], ["a", "a"], ["a(1)", "a(3)"]),
    ([], ["a", "a", "a(1)"], ["a", "a(1)", "a(1)(1)"]),
    ([], ["a", "a(1)", "a"], ["a", "a(1)", "a(2)"]),
    (["A"], ["a", "A"], ["a", "A(1)"]),
    ([], ["a(01)", "a", "a(01)"], ["a(01)", "a", "a(01)(1)"]),
    ([], ["", "", "(1)"], ["", "(1)", "(1)(1)"]),
])
def test_hand_worked_cases(spark, stored, codes, expected):
    assert _allocate(spark, stored, codes) == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 100_000), parts=st.sampled_from([2, 5, 11]))
def test_allocation_equals_one_at_a_time(spark, seed, parts):
    rng = random.Random(seed)
    pool = ["1001", "1001", "1001", "1001(1)", "1001(2)", "1001(1)(1)", "b", "b(3)", "c(1)", "x"]
    stored = rng.sample(["1001", "1001(2)", "1001(4)", "b", "b(1)", "1001(1)(1)", "z"], k=rng.randint(0, 5))
    codes = [rng.choice(pool) for _ in range(rng.randint(1, 60))]
    got = _allocate(spark, stored, codes, partitions=parts)
    assert got == brute_force(stored, codes)
    assert len(set(got)) == len(got) and not set(got) & set(stored)


def _uploads(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT_UPLOADS)


def test_import_cleans_validates_and_allocates(spark):
    products = spark.createDataFrame([("k1", "007", "bolt", "metal", 4)], schemas.PRODUCTS)
    uploads = _uploads(spark, [
        (1, 1, "007", " Big BOLT ", "NA"),
        (1, 2, "007", "nut", " x\t"),
        (1, 3, None, "washer", "m"),
        (1, 4, "9", "ℂ set", "m"),      # double-struck C has no lower-case form
        (2, 1, " \t", "tape", None),          # white space only is present, and becomes ''
        (2, 2, "9", "", "m"),
    ])
    result = catalog.import_products(products, uploads)
    got = {(r.upload_id, r.row_no): (r.status, r.product_id, r.name, r.category)
           for r in result.outcomes.collect()}
    assert got == {
        (1, 1): ("added", "007(1)", "big bolt", "NA"),
        (1, 2): ("added", "007(2)", "nut", "x"),
        (1, 3): ("invalid", None, "washer", "m"),
        (1, 4): ("invalid", None, "ℂ set", "m"),
        (2, 1): ("added", "", "tape", None),
        (2, 2): ("invalid", None, "", "m"),
    }
    assert result.products.count() == 4
    report = {r.upload_id: (r.added, r.skipped) for r in result.report.collect()}
    assert report == {1: (2, 2), 2: (1, 1)}
    again = catalog.import_products(products, uploads)
    assert sorted(r.uuid for r in result.products.collect()) == sorted(r.uuid for r in again.products.collect())


def test_validation_reasons(spark):
    uploads = _uploads(spark, [(1, 1, "", "a", "c"), (1, 2, "1", None, "c"), (1, 3, "1", "ℝ", "c"),
                               (1, 4, " ", " ", None), (1, 5, "1", "ÀB", None)])
    got = {r.row_no: (r.valid, r.reason) for r in catalog.validate_product_uploads(uploads).collect()}
    assert got == {1: (False, "missing_id"), 2: (False, "missing_name"), 3: (False, "uppercase_name"),
                   4: (True, None), 5: (True, None)}


def test_add_products_refuses_blank_fields_and_keeps_category(spark):
    products = spark.createDataFrame([], schemas.PRODUCTS)
    uploads = _uploads(spark, [(1, 1, " 7 ", " Glue ", " Office "), (1, 2, "8", "x", ""), (1, 3, "9", "y", None)])
    result = catalog.add_products(products, uploads)
    got = {r.row_no: (r.status, r.id, r.name, r.category, r.stock) for r in result.outcomes.collect()}
    assert got == {1: ("added", "7", "glue", " Office ", 0), 2: ("refused", None, None, None, None),
                   3: ("refused", None, None, None, None)}
    assert result.products.count() == 1
