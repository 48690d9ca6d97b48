"""Each corpus operator against a plain re-statement over small made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallyspark.llm import (decontamination, host_rules, jaccard_groups, language_model, licences, packing,
                            quality_model, repeats, sharding, toxicity)
from tallyspark.llm import words as hashed_words
from tallyspark.llm.components import smallest_reachable
from tests.llm.rows import SCHEMA, documents, repeat_words, shingles, table, words

ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, ROWS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 50)])
def test_similar_classes(docs, nothing, width, percent):
    sets = {i: shingles(t, width) for i, t in ROWS}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = jaccard_groups.similar_classes(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_groups.similar_classes(nothing, width, percent).count() == 0


def test_large_group_of_near_copies_is_one_class(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1:]), "", "", "") for i in range(150)]
    got = jaccard_groups.similar_classes(spark.createDataFrame(rows, SCHEMA)).select("component_id").distinct()
    assert [r[0] for r in got.collect()] == [0]


def test_copies_with_few_and_many_changes(spark):
    draw, base = random.Random(3), [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        changed = list(base)
        for place in draw.sample(range(150), i % 7):
            changed[place] = f"new{i}x{place}"
        rows.append((i, " ".join(changed[:150 - i % 3])))
    sets = {i: shingles(t, 4) for i, t in rows}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = jaccard_groups.similar_classes(table(spark, rows), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == root
    assert 1 < len(set(root.values())) < 100


def test_passage_shared_by_texts_of_different_lengths_ends(spark, monkeypatch):
    passage, turns = " ".join(f"p{i}" for i in range(12)), []
    texts = [" ".join([passage, *(f"own{i}x{n}" for n in range(own))]) for i, own in enumerate((0, 4, 9, 16, 25, 37, 52))]
    gathered = jaccard_groups.gathered

    def counted(postings, percent, turn):
        turns.append(turn)
        assert turn < 5, "gatherings without a pair to try go on for ever"
        return gathered(postings, percent, turn)

    monkeypatch.setattr(jaccard_groups, "gathered", counted)
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), len(texts)).toDF("doc_id long, text string")
    got = jaccard_groups.similar_classes(rows, 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(len(texts))}
    assert turns


def test_components_follow_long_paths(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 3)], "a long, b long")
    got = {r.node: r.root for r in smallest_reachable(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_components_of_random_graphs(spark):
    draw = random.Random(5)
    for nodes, count in ((60, 40), (60, 70), (300, 290)):
        pairs = [(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(count)]
        root = {n: n for pair in pairs for n in pair}
        for _ in root:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        rows = smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()
        assert sorted(map(tuple, rows)) == sorted(root.items())


def test_known_components_take_few_jobs(spark):
    stars = spark.createDataFrame([(n, n % 5) for n in range(200)], "node long, root long")
    context = spark.sparkContext
    context.setJobGroup("known components", "stars")
    try:
        rows = smallest_reachable(stars.toDF("a", "b")).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r.node: r.root for r in rows} == {n: n % 5 for n in range(200)}
    # The driver remembers every task of every job, so rounds that change nothing cost memory.
    assert len(context.statusTracker().getJobIdsForGroup("known components")) <= 8


@pytest.mark.parametrize("length", [100, 40])
def test_remove_repeats(docs, nothing, length):
    seen, want = set(), {}
    for i, text in ROWS:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = True
            seen.add(data[p:p + length])
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = repeats.remove_repeats(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert repeats.remove_repeats(nothing, length).count() == 0


def test_remove_repeats_keeps_characters_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "é" * 80), (2, "x" + "é" * 80), (2, "x" + "é" * 80), (None, "new")],
                                 "doc_id long, text string")
    got = repeats.remove_repeats(rows, 101, whole_characters=True).select(F.decode("kept", "utf-8").alias("k")).collect()
    assert sorted(len(r.k) for r in got)[0] >= 1 and len(got) == 4
    assert len({r.k for r in got if r.k.startswith("x")}) == 1


def test_find_items(spark, docs, nothing):
    items = [(1, ROWS[20][1]), (2, "one"), (3, None), (4, ""), (5, " ".join(words(ROWS[-1][1])[:30])), (6, "not there")]
    table_ = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for item, text in items:
        width = min(5, len(words(text)))
        for doc, whole in ROWS:
            own, there = shingles(text, max(width, 1)), shingles(whole, max(width, 1))
            there = there if len(words(whole)) >= width else set()
            if own and 100 * len(own & there) >= 80 * len(own):
                want.add((item, doc, len(own & there), len(own)))
    assert {tuple(r) for r in decontamination.find_items(docs, table_).collect()} == want
    assert decontamination.find_items(nothing, table_).count() == 0
    assert decontamination.find_items(docs, table_.where("false")).count() == 0


def test_measures_and_host_verdicts(spark, docs):
    got = {r.doc_id: r for r in host_rules.measure(docs).collect()}
    for i, text in ROWS:
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words(text)), repeat_words(text)), i
        assert got[i].word_chars == sum(map(len, words(text)))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
    good, bad = " ".join(f"w{i}" for i in range(60)), "spam " * 60
    rows = [(good, "a")] * 9 + [(bad, "a")] + [(good, "b")] + [(bad, "b")] * 20 + [(good, None)]
    judged = host_rules.judge(host_rules.measure(spark.createDataFrame(rows, "text string, source string")))
    assert {(r.source, r.base_failed, r.kept) for r in judged.collect()} == {
        ("a", False, True), ("a", True, False), ("b", False, False), ("b", True, False), (None, False, True)}


def test_shards_are_gapless_and_grow_in_one_place(docs, nothing):
    got = sharding.assign_shards(docs, 5).collect()
    for shard in range(5):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown_shard in (r.shard, 5) for r in got) and len(got) == len(ROWS)
    assert sharding.assign_shards(nothing, 5).count() == 0


def test_licence_notices(spark, nothing):
    rows = [(1, "intro\n  Released under the MIT license!\nend"), (2, "released early under licence"), (3, None),
            (4, "This work is licensed under the GNU General Public License, version 2."), (5, "")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (4, "GPL-2.0-only")}
    assert licences.scan_licences(nothing).count() == 0


def test_licence_notices_that_share_a_line(spark):
    around = " ".join(f"w{i}" for i in range(150))
    rows = [(1, "Some words first. Released under the MIT License. See LICENSE for details."),
            (2, f"{around} {licences.TEMPLATES['ISC'][-1]} {around}")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.matched_text) for r in found} == {
        (1, "MIT", "Released under the MIT License."), (2, "ISC", licences.TEMPLATES["ISC"][-1])}


def test_licences_by_header_and_full_text(spark):
    gpl = licences.full_texts()["GPL-3.0-only"][0]
    clauses = licences.BSD_2 + licences.BSD_3 + licences.AS_IS
    texts = {
        "BSD-3-Clause": "Copyright (c) 2020 Somebody. All rights reserved. " + clauses,
        "BSD-2-Clause": "This project is licensed under the BSD 2-Clause License.",
        "GPL-2.0-or-later": "A tool that sorts. " + licences.gnu_header("General Public License", "2") + " Have fun with it.",
        "GPL-3.0-only": "\n\n".join(["words of a manual " * 400, gpl, "more of the manual " * 900]),
        "Apache-2.0": licences.full_texts()["Apache-2.0"][0].replace("\n", " "),
    }
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {(r.name, r.licence): r.matched_text for r in licences.scan_licences(rows).collect()}
    assert {(name, name) for name in texts} <= set(found)
    assert len(found["GPL-3.0-only", "GPL-3.0-only"]) > 30_000


def test_licences_that_differ_in_a_word(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} International License."
    expected = {
        commons.format("-NonCommercial-NoDerivatives 4.0"): {"CC-BY-NC-ND-4.0"},
        commons.format("-NonCommercial-ShareAlike 4.0"): {"CC-BY-NC-SA-4.0"},
        "Licensed under CC BY-NC-ND 4.0.": {"CC-BY-NC-ND-4.0"},
        "Licensed under CC BY 3.0.": {"CC-BY-3.0"},
        commons.format(" 2.0"): set(),
        "This work is licensed under the GNU General Public License, version 1.": set(),
        licences.gnu_header("General Public License", "1"): set(),
        licences.gnu_header("Lesser General Public License", "2.1"): {"LGPL-2.1-or-later"},
        "This project is not licensed under the MIT License.": set(),
        "We stress that it was never released under the MIT License.": set(),
        "Why not? Released under the MIT License.": {"MIT"},
        "# SPDX-License-Identifier: MIT\nimport os": {"MIT"},
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */": {"GPL-2.0-only WITH Linux-syscall-note"},
    }
    rows = spark.createDataFrame([(text, text) for text in expected], "name string, text string")
    found = {text: set() for text in expected}
    for row in licences.scan_licences(rows).collect():
        found[row.name].add(row.licence)
    assert found == expected


def test_words_that_tell_of_licences_are_found_whole(spark):
    texts = {"under": True, "a by-product": True, "x_licence_": True, "babysitters wonder": False, "undergo": False,
             "éby": False, "by2": False, "": False}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select("text", F.col("text").rlike(licences.any_word({"by", "under", "licence"})).alias("found"))
    assert {r.text: r.found for r in found.collect()} == texts


def test_packing_plan_is_exact_and_complete():
    draw = np.random.default_rng(3)
    for capacity in (8, 50, 64):
        counts = Counter(draw.integers(1, capacity + 1, 300).tolist())
        rows = packing.plan_sequences(counts, capacity)
        used = Counter()
        for lengths, copies in rows:
            assert sum(lengths) <= capacity
            for length in lengths:
                used[length] += copies
        assert used == counts


@pytest.mark.parametrize("capacity", [50, 4096])
def test_packing_plan_refills_cut_sequences(capacity):
    draw = np.random.default_rng(4)
    cuts = [np.diff(np.r_[0, np.unique(draw.integers(1, capacity, draw.integers(1, 5))), capacity]) for _ in range(500)]
    rows = packing.plan_sequences(Counter(np.concatenate(cuts).tolist()), capacity)
    assert sum(copies for _, copies in rows) <= 505


def test_tokens_and_places(docs, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, capacity=256).cache()
    got = packing.pack(pieces, 256).collect()
    for i, text in ROWS:
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == \
            plain.encode(text or "", add_special_tokens=False).ids + [1]
    held = {}
    for r in got:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        parts.sort()
        assert parts[0][0] == 0 and sum(n for _, n in parts) <= 256
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False))
    assert packing.pack(packing.token_pieces(nothing, path)).count() == 0


def test_forward_equals_a_sum_over_all_paths():
    draw = np.random.default_rng(5)
    model = language_model.Model(*(x / x.sum(axis=a, keepdims=True) for x, a in (
        (draw.random(2), 0), (draw.random((2, 2)), 1), (draw.random((3, 2)), 0))))
    classes, total = np.array([0, 2, 1, 1]), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * model.emit[classes[0], path[0]]
        for step in range(1, 4):
            p *= model.move[path[step - 1], path[step]] * model.emit[classes[step], path[step]]
        total += p
    likelihood = language_model.forward(model, np.r_[classes, 1], np.array([0, 4, 5]))[0]
    assert likelihood[0] == pytest.approx(math.log(total))
    counts, _ = language_model.expected_counts(model, classes, np.array([0, 4]))
    assert (counts.start.sum(), counts.move.sum(), counts.emit.sum()) == pytest.approx((1, 3, 4))


def test_text_scores(docs, nothing):
    counts = Counter(w for i, t in ROWS if i % 3 for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        own = [*words(ROWS[r.doc_id][1]), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score < 0
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_maximal_segments():
    found = toxicity.maximal_segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]))
    assert found == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxic_and_quality_scores_on_held_out_labels(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    toxic = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 != 0).join(labels, "doc_id").where("doc_id % 5 = 0")
    right = toxic.agg(F.avg(((F.col("probability") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.9
    good = quality_model.score_quality(docs).withColumnRenamed("quality", "found").join(labels, "doc_id")
    assert good.agg(F.avg((F.col("good").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_scores_of_odd_rows_and_empty_tables(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels, F.lit(True)).where("probability between 0 and 1").count() == len(ROWS)
    assert toxicity.score_toxicity(nothing, labels, F.lit(True)).count() == 0
    assert quality_model.score_quality(docs).where("quality between 0 and 1").count() == len(ROWS)
    assert quality_model.score_quality(nothing).count() == 0


@pytest.mark.parametrize("function", [hashed_words.shingle_sets, repeats.sampled_contexts, repeats.single_windows])
def test_functions_travel_to_tasks_without_tables(function):
    assert len(cloudpickle.dumps(function)) < 100_000


def test_hashes_do_not_depend_on_the_text_around_them():
    word = b"x" * 300
    texts = [word, b"some " * 20_000 + word, b"y" * 200_000 + b" " + word]
    hashes, bounds = hashed_words.word_hashes(pa.array(texts, pa.binary()))
    assert len(set(hashes[bounds[1:] - 1].tolist())) == 1
