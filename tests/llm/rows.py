"""Small made-up documents with odd rows, and plain re-statements of what the operators compute."""

from __future__ import annotations

import random
import re
from collections import Counter

SCHEMA = "doc_id long, text string, node string, score string, shard string"


def documents(seed: int = 1, count: int = 60) -> list[tuple[int | None, str | None]]:
    """Random word texts with copies, near copies, shared passages, and empty, NULL and very long texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(400)] + ["Éa,", "ß", "日本"]

    def text(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    passage, long = text(40), text(6000)
    made = [text(draw.randint(1, 120)) for _ in range(count)]
    made += [made[0], made[0], made[3].upper(), "", None, " \n\t ", "one", "one", long, long + " more",
             passage, text(10) + " " + passage, passage + "\n" + text(10), "a " * 300]
    for near in made[5:12]:
        changed = near.split(" ")
        changed[len(changed) // 2] = "changed"
        made.append(" ".join(changed))
    return list(enumerate(made))


def table(spark, rows):
    """The documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(4)


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    found = words(text)
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def repeat_words(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
