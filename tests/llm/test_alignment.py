"""Token alignment against a plain comparison of byte ranges, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyspark.llm import alignment, queries
from tests.llm.rows import documents, table

ODD = ["<|endoftext|> and <s> </s> <unk>", "a ▁ b", "  two  spaces \n\n lines\t", "café \U0001f600 日本 x́", "a\0b",
       "ﬁne     wide", "'s don't 1234567 ...!!!", "x" * 3000]


def visible_bytes() -> dict[str, int]:
    """Byte of each character that byte-level vocabularies write it as."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(texts):
    """Per text the ids of both sides, the groups and the links, from byte ranges compared one by one."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of, found = visible_bytes(), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append(([], [], "", []))
            continue
        sides = []
        for side in (a, b):
            at, ranges = 0, []
            for i, token in side:
                ranges.append((i, at, at + len(token)))
                at += len(token)
            sides.append(ranges)
        common = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups, low = [], 0
        for high in common:
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in sides))
            low = high
        links, start = [], 0
        for i, s, e in sides[0]:
            while start < len(sides[1]) and sides[1][start][2] <= s:
                start += 1
            at = start
            while at < len(sides[1]) and sides[1][at][1] < e:
                links.append((i, sides[1][at][0]))
                at += 1
        found.append((a, b, ";".join(groups), links))
    return found


@pytest.mark.parametrize("broadcast", [0, 10 ** 6])
def test_documents_equal_a_plain_alignment(spark, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(alignment, "BATCH_CHARACTERS", 500)
    rows = [*documents(count=25)[:40], *enumerate(ODD, 1000), (3, "again"), (None, "again"), (None, None)]
    rows = [(i, t if t is None else t[:3000]) for i, t in rows]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    plain = plain_alignment([text for _, text in rows])
    texts = Counter(link for _, _, _, links in plain for link in set(links))
    best: dict[int, int] = {}
    for (a, _), count in texts.items():
        best[a] = max(best.get(a, 0), count)
    expected = [(i, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links),
                 sum(texts[link] == best[link[0]] for link in links), sum(texts[link] for link in links),
                 hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                for (i, _), (a, b, groups, links) in zip(rows, plain)]
    got = [tuple(r) for r in queries.aligned_tokens(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[1] > 0 for r in got) > 30


def test_an_empty_table_gives_no_rows(spark, scratch):
    table(spark, [(1, "a")]).where("false").write.parquet(f"{scratch}/documents.parquet")
    assert queries.aligned_tokens(spark, scratch).collect() == []
