"""Token ids equal the tokenizer's own, also where texts name special tokens."""

from __future__ import annotations

import os
from array import array

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import packing


@pytest.mark.parametrize("text", ["<|EndOfText|>", "a<|endoftext|>b", "<|startoftext|> A <|ENDOFTEXT|>", "<|end of text|>, Don't."])
def test_ids_equal_the_tokenizer(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.word_tokenizer(path).ids(text) == array("I", expected).tobytes()


def test_texts_of_a_batch_share_the_encoding_of_their_words(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", " \n", "One two, three.", "two\x0bThree\tété Éa, ß 日本 x-1 ..", "a<|endoftext|>b two", "<| three", "ONE  two "] * 20
    # Far fewer words are remembered than the texts have.
    tokenizer, looked_up = packing.WordTokenizer(path, remembered=2), []
    look_up = tokenizer.look_up
    monkeypatch.setattr(tokenizer, "look_up", lambda words: looked_up.extend(words) or look_up(words))
    for _ in range(3):
        looked_up.clear()
        expected = [array("I", e.ids).tobytes() for e in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert tokenizer.batch_ids(pa.array(texts)) == expected
        assert len(looked_up) == len(set(looked_up))


def test_batches_are_cut_by_the_size_of_their_texts(monkeypatch):
    monkeypatch.setattr(packing, "BATCH_BYTES", 10)
    texts = ["a" * 4, None, "b" * 6, "c", "d" * 30, "", "e" * 10]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    assert [part.column(0).to_pylist() for part in packing.text_batches(batch, 0)] == [texts[:3], ["c"], ["d" * 30], ["", "e" * 10]]
