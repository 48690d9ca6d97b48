"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides the packing, and there are at most
``capacity`` lengths. The plan is therefore made on that small table: combinations of two,
three and four pieces that fill a sequence exactly are consumed first, what remains is packed
best-fit. Pieces are then numbered within their length in parallel and take the planned places.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Words a Python worker learns before it forgets those not used since as many words ago; some 200 bytes each.
REMEMBERED_WORDS = 500_000

# Text whose words are looked up together.
BATCH_BYTES = 2_000_000

# Byte-level vocabularies write each byte as one visible character: printable Latin-1 bytes as
# themselves, the others as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {byte: 256 + place for place, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordTokenizer:
    """Token ids of texts, word by word with a bounded cache.

    The tokenizer must lower-case and never join text across white space, or letters with
    the punctuation after them: then the ids of a text are those of its words in order.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        # Spark runs a task a core; threads of the tokenizer's own would each hold memory on top.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special_start = os.path.commonprefix(self.special)

    def latin(self, symbols: str) -> bytes:
        """Ids of a word that is written in the vocabulary's byte symbols."""
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def encode(self, words: set[bytes]) -> None:
        """Encode words; Latin ones skip the steps that only change or split other text."""
        new = []
        for word in words:
            if word in self.known:
                continue
            if word in self.older:
                self.known[word] = self.older[word]
                continue
            if word.isalpha():
                self.known[word] = self.latin(word.decode())
                continue
            text = word.decode()
            if text.isalpha() and max(text) < "\u0250" and text.lower() == text and is_normalized("NFC", text):
                self.known[word] = self.latin(word.decode("latin-1").translate(BYTE_SYMBOLS))
            else:
                new.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, found, strict=True))

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode new words; one that ends in commas or stops shares the ids of the word before them."""
        plain, ended = set(), []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
                continue
            core = word.rstrip(b",.")
            if core and core != word and 97 <= core[-1] <= 122:
                ended.append((word, core, word[len(core):]))
                plain.update(ended[-1][1:])
            else:
                plain.add(word)
        self.encode(plain)
        self.known.update((word, self.known[core] + self.known[tail]) for word, core, tail in ended)

    def look_up(self, words: np.ndarray) -> list[bytes]:
        """The ids of each of some distinct words."""
        found = list(map(self.known.get, words))
        new = [place for place, ids in enumerate(found) if ids is None]
        if new:
            if len(self.known) > self.remembered:
                # Words in use move on from the older half; the others are forgotten with it.
                self.known, self.older = dict(zip(words, found)), self.known
                for place in new:
                    del self.known[words[place]]
            self.learn(words[new])
            for place in new:
                found[place] = self.known[words[place]]
        return found

    def ids(self, text: str) -> bytes:
        """The text's ids, little-endian unsigned 32-bit."""
        return self.batch_ids(pa.array([text]))[0]

    def batch_ids(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text. Words are looked up once, however many of the texts have them."""
        lower = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(lower)
        coded = split.flatten().dictionary_encode()
        found = self.look_up(coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[word])]
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shift, sizes[word]) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        result = [ids[start:end] for start, end in zip(bounds, bounds[1:])]
        for row in np.flatnonzero(pc.match_substring(lower, self.special_start).to_numpy(zero_copy_only=False)).tolist():
            if any(token in lower[row].as_py() for token in self.special):
                # Special tokens count only as written, before the text is lower-cased.
                own = self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids
                result[row] = array("I", own).tobytes()
        return result


def text_batches(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``BATCH_BYTES`` of text, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + BATCH_BYTES, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


@lru_cache(maxsize=1)
def word_tokenizer(path: str, remembered: int = REMEMBERED_WORDS) -> WordTokenizer:
    """One tokenizer for each Python worker, so its cache serves all tasks that run there."""
    return WordTokenizer(path, remembered)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text", remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` to each, and cut those longer than ``capacity``.

    Fewer ``remembered`` words make the Python workers smaller and slower.

    Returns key, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). NULL and empty texts give one piece holding only
    the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path, remembered), end_id.to_bytes(4, "little")
        for batch in batches:
            for part in text_batches(batch, 1):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, tokens in enumerate(tokenizer.batch_ids(part.column(1).fill_null(""))):
                    tokens += end
                    for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                        own = tokens[4 * start:4 * (start + capacity)]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(own) // 4)
                        ids.append(own)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


class Plan:
    """How many sequences hold which lengths: rows of (lengths, copies)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] += count
        self.capacity = capacity
        self.rows: list[tuple[tuple[int, ...], int]] = []

    def use(self, lengths: tuple[int, ...]) -> int:
        """Take as many copies of the combination as the counts allow."""
        need = {length: lengths.count(length) for length in lengths}
        copies = min(int(self.left[length]) // count for length, count in need.items())
        if copies > 0:
            for length, count in need.items():
                self.left[length] -= copies * count
            self.rows.append((lengths, copies))
        return copies

    def fill_exactly(self) -> None:
        """Consume combinations that sum to the capacity: full pieces, then pairs, triples and fours.

        Longest first, since short pieces fit anywhere later. For a gap, the index of single
        lengths, of pair sums and of triple sums gives the exact complement. One triple and one
        pair are enough per sum and turn, as each use exhausts one of their lengths.
        """
        self.use((self.capacity,))
        for long in range(self.capacity - 1, 0, -1):
            if self.left[long]:
                self.use((long, self.capacity - long))
            while self.left[long]:
                rest = self.pair_for(self.capacity - long, long)
                if not rest or not self.use((long, *rest)):
                    break
            while self.left[long]:
                rest = self.triple_for(self.capacity - long, long)
                if not rest or not self.use((long, *rest)):
                    break

    def available(self, long: int, limit: int) -> np.ndarray:
        """Pieces left per length up to ``limit`` once one piece of length ``long`` is taken."""
        left = self.left[:limit + 1].copy()
        if long <= limit:
            left[long] -= 1
        return left

    def pair_for(self, gap: int, long: int) -> tuple[int, int] | None:
        left = self.available(long, gap)
        big = np.arange((gap + 1) // 2, gap)
        both = np.where(big * 2 == gap, left[big] // 2, np.minimum(left[big], left[gap - big]))
        if not len(big) or both.max() <= 0:
            return None
        best = int(big[np.argmax(both)])
        return best, gap - best

    def triple_for(self, gap: int, long: int) -> tuple[int, int, int] | None:
        lengths = np.flatnonzero(self.available(long, gap) > 0)
        for first in lengths[::-1]:
            left = self.available(long, gap)
            left[first] -= 1
            rest = gap - int(first)
            big = np.arange((rest + 1) // 2, min(rest, int(first) + 1))
            if len(big):
                fits = np.where(big * 2 == rest, left[big] // 2, np.minimum(left[big], left[rest - big]))
                if fits.max() > 0:
                    best = int(big[np.argmax(fits)])
                    return int(first), best, rest - best
        return None

    def best_fit(self) -> None:
        """Pack what is left, longest first, each next piece the longest that still fits."""
        while len(lengths := np.flatnonzero(self.left)):
            gap, held, left = self.capacity, [], self.left.copy()
            while len(fitting := lengths[:np.searchsorted(lengths, gap, side="right")]):
                fitting = fitting[left[fitting] > 0]
                if not len(fitting):
                    break
                longest = int(fitting[-1])
                count = int(min(gap // longest, left[longest]))
                held += [longest] * count
                left[longest] -= count
                gap -= count * longest
            self.use(tuple(held))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """The packing plan for the given number of pieces per length, as (lengths, copies)."""
    plan = Plan(counts, capacity)
    plan.fill_exactly()
    plan.best_fit()
    return plan.rows


def places(rows: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, runs of pieces in order: (first rank, first sequence, offset, pieces a sequence, length)."""
    taken: dict[int, int] = {}
    runs: dict[int, list[tuple[int, ...]]] = {}
    sequence = 0
    for lengths, copies in rows:
        offset = 0
        for length in dict.fromkeys(lengths):
            many = lengths.count(length)
            rank = taken.get(length, 0)
            runs.setdefault(length, []).append((rank, sequence, offset, many))
            taken[length] = rank + copies * many
            offset += many * length
        sequence += copies
    return {length: np.array(own, dtype=np.int64) for length, own in runs.items()}


def pack(pieces: DataFrame, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``capacity``.

    ``pieces`` is read twice, so pass a stored table. Pieces of one length are numbered in
    parallel parts, so a length that many documents share is no bottleneck. The plan has at
    most a few rows per length, whatever the number of pieces. Ties and repeated rows take any
    of the equal places; an empty table gives an empty result.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.withColumn("_part", F.pmod(F.xxhash64(key, "piece"), F.lit(parts)).cast("int"))
    sizes = split.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy("length").collect()}
    runs = places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    ranked = (split.withColumn("_place", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy(key, "piece")) - 1)
        .join(offsets, ["length", "_part"])
        .withColumn("_rank", (F.col("_before") + F.col("_place")).cast("long")).drop("_part", "_place", "_before"))
    held = [c for c in ranked.columns if c not in ("_rank", "sequence_id", "offset")]
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for value in np.unique(length):
                own, table = np.flatnonzero(length == value), shared.value[int(value)]
                first, start, at, many = table[np.searchsorted(table[:, 0], rank[own], side="right") - 1].T
                sequence[own] = start + (rank[own] - first) // many
                offset[own] = at + (rank[own] - first) % many * value
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in held), pa.array(sequence), pa.array(offset)],
                names=[*held, "sequence_id", "offset"])

    schema = ranked.select(*held).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)

