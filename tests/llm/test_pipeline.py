"""The staged pipeline over the smallest tables."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_document_columns_and_reduce_rows(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, small_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if name != "packing":
            assert docs.columns == corpus_pipeline.COLUMNS
            assert 0 < docs.count() <= before
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0


def prose(seed: int, count: int = 80) -> str:
    """Made-up words that no other seed gives."""
    draw = random.Random(seed)
    return " ".join(f"{''.join(draw.choices('aeioulnrst', k=6))}{chr(97 + seed)}" for _ in range(count))


def survivors(spark, folder: str, scratch: str, stage, rows: list[tuple[int | None, str]]) -> list[tuple[int | None, str]]:
    """Ids and texts that a stage keeps of stored documents."""
    table = [(i, text, "en", "host", len(text)) for i, text in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/docs")
    kept = stage(spark, spark.read.parquet(scratch + "/docs"), folder)
    assert kept.columns == corpus_pipeline.COLUMNS
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


@pytest.mark.parametrize("name", ["quality rules", "near duplicates", "repeated text", "benchmark items"])
def test_rows_with_missing_and_shared_ids_are_judged_one_by_one(spark, small_dir, scratch, name):
    good = [prose(n) for n in range(8)]
    item = max((r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()), key=lambda t: len(t or ""))
    clean = [(None, good[0]), (None, good[1]), (1, good[2]), (1, good[3]), (2, good[4])]
    rejected = {
        "quality rules": [(None, "too short"), (1, "short too"), (2, "short")],
        "near duplicates": [(None, good[0]), (None, good[2] + " more"), (1, good[2]), (2, good[4]), (3, good[4] + " more")],
        "repeated text": [(None, good[0]), (None, good[2]), (1, good[2]), (2, good[4]), (3, good[4])],
        "benchmark items": [(None, good[5] + " " + item), (1, good[6] + " " + item), (2, item)],
    }[name]
    got = survivors(spark, small_dir, scratch, dict(corpus_pipeline.STAGES)[name], clean + rejected)
    assert got == sorted(clean, key=str)


def test_packed_pieces_rebuild_every_text_also_without_ids(spark, small_dir, scratch):
    texts = [prose(n, 30 + 900 * (n % 7)) for n in range(20)]
    ids = [None, None, 1, 1, *range(2, 18)]
    table = [(i, text, "en", "host", len(text)) for i, text in zip(ids, texts)]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/docs")
    corpus_pipeline.packed(spark, spark.read.parquet(scratch + "/docs"), small_dir).write.parquet(scratch + "/packed")
    rows = spark.read.parquet(scratch + "/packed").orderBy("row_key", "piece").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole: dict[int, bytes] = {}
    for row in rows:
        assert row.start == len(whole.get(row.row_key, b"")) // 4
        whole[row.row_key] = whole.get(row.row_key, b"") + bytes(row.ids)
    expected = [array("I", [*tokenizer.encode(text, add_special_tokens=False).ids, 1]).tobytes() for text in texts]
    assert sorted(whole.values()) == sorted(expected)
    for sequence in {row.sequence_id for row in rows}:
        held = sorted((row.offset, row.length) for row in rows if row.sequence_id == sequence)
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 4096


def test_texts_of_white_space_go_with_the_repeats(spark, small_dir, scratch):
    stage = dict(corpus_pipeline.STAGES)["repeated text"]
    assert survivors(spark, small_dir, scratch, stage, [(1, prose(1)), (2, "\n\t \r\n"), (3, prose(1))]) == [(1, prose(1))]
