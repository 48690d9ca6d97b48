"""Which pairs of texts the search for similar documents has to move and compare."""

from __future__ import annotations

import random

import numpy as np

from tallyspark.llm import jaccard_groups
from tallyspark.llm.words import distinct, shared_count


def test_sketches_never_deny_a_shared_value():
    draw = np.random.default_rng(1)
    for size, other, both in [(0, 5, 0), (1, 1, 1), (40, 50, 40), (500, 400, 350), (300, 5000, 100), (700, 700, 0)]:
        a, b = (distinct(draw.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (size, other))
        b = distinct(np.r_[a[:both], b[both:]])
        most = jaccard_groups.most_shared(jaccard_groups.sketch(a), len(a), jaccard_groups.sketch(b), len(b))
        assert shared_count(a, b) <= most <= min(len(a), len(b))
    assert most < 350  # sets without a common value are told apart


def test_texts_are_moved_only_for_pairs_that_can_be_linked(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{n}" for n in range(5000)]
    rows = []
    # Made-up texts, two by two with a half in common, and one near copy.
    for n in range(0, 40, 2):
        half = " ".join(draw.choices(words, k=60))
        rows += [(n + k, half + " " + " ".join(draw.choices(words, k=60))) for k in range(2)]
    rows.append((40, rows[7][1] + " end"))
    compared, exact = [], jaccard_groups.linked

    def linked(pairs, *rest):
        compared.extend({row.a, row.b} for row in pairs.collect())
        return exact(pairs, *rest)

    monkeypatch.setattr(jaccard_groups, "linked", linked)
    classes = jaccard_groups.similar_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in classes.collect()} == {n: n for n in range(40)} | {40: 7}
    assert compared == [{7, 40}]


def test_pairs_grow_with_a_family_of_copies_and_not_with_its_square(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{n}" for n in range(5000)]
    original = draw.choices(words, k=150)
    tried, sketched = [], jaccard_groups.possible

    def possible(pairs, *rest):
        tried.append(pairs.count())
        return sketched(pairs, *rest)

    def copies(count):
        # Made-up copies: most have one word changed, every fifth has three and is similar to few but the original.
        for n in range(count):
            text = list(original)
            for at in draw.sample(range(5, 145, 7), 0 if n == count // 2 else 3 if n % 5 == 0 else 1):
                text[at] = f"new{n}"
            yield n, " ".join(text)

    monkeypatch.setattr(jaccard_groups, "possible", possible)
    classes = jaccard_groups.similar_classes(spark.createDataFrame(list(copies(1000)), "doc_id long, text string").repartition(4))
    assert {r.component_id for r in classes.collect()} == {0}
    assert sum(tried) < 6 * 1000, tried
