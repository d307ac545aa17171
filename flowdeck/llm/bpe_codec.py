"""Encode texts to the ids of a word-level BPE vocabulary, and decode them.

The vocabulary file is one of the ``tokenizers`` library: NFC, lower case,
words cut by a pattern, bytes shown as letters, and pair merges with an end
mark on each word's last symbol. Frequent words (unless given, the whole words
of the vocabulary) are compiled with their ids into a shared-suffix
transducer, which each Python worker memory-maps. Other words are merged
exactly, by rank and from the left. What a worker has looked up or merged
stays in a bounded cache.

Defined results: a null text encodes and decodes like an empty one, to no ids
and an empty text. Strings of special tokens inside a text become those
tokens, as in the library. Repeated rows are encoded each on their own.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.lexicon import Lexicon, compile_lexicon
from flowdeck.llm.workers import kept
from flowdeck.sources.tables import read_table

CACHE = 1_000_000
SLICE = 256
TOGETHER = 1000
LONG = 512  # bytes; longer words are merged one by one


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 for itself, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte) if byte in shown else chr(next(hidden)) for byte in range(256)]


class Merger:
    """Exact BPE of many words at once.

    Each round merges one pair in every word that still has one: the pair of
    the lowest rank, the leftmost among equals.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, end: str):
        letters = byte_letters()
        self.size = len(vocabulary)
        self.inner = np.array([vocabulary.get(letter, -1) for letter in letters])
        self.last = np.array([vocabulary.get(letter + end, -1) for letter in letters])
        keys = np.array([vocabulary[first] * self.size + vocabulary[second] for first, second in merges])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.pairs: dict[int, int] = {}  # the same ranks by key, for long words
        self.merged = np.array([vocabulary[first + second] for first, second in merges])

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, packed as 32-bit numbers."""
        spelled = [word.encode() for word in words]
        lengths = np.array([len(each) for each in spelled], dtype=np.int64)
        widths = np.frexp(np.maximum(lengths - 1, 7))[1]
        found = [b""] * len(words)
        for row in np.flatnonzero(lengths > LONG):
            found[row] = self._encode_long(spelled[row])
        for width in np.unique(widths[lengths <= LONG]):  # words of 8, 16, 32... letters share a table
            alike = np.flatnonzero(widths == width)
            for start in range(0, len(alike), TOGETHER):  # small tables stay in the processor's cache
                rows = alike[start:start + TOGETHER].tolist()
                for row, ids in zip(rows, self._encode([spelled[row] for row in rows], lengths[rows]), strict=True):
                    found[row] = ids
        return found

    def _encode_long(self, spelled: bytes) -> bytes:
        """The ids of one long word. Its pairs wait in a heap, so time hardly grows faster than the word."""
        if not self.pairs:
            self.pairs.update(zip(self.keys.tolist(), self.ranks.tolist()))
        ids = self.inner[np.frombuffer(spelled, dtype=np.uint8)].tolist()
        ids[-1] = int(self.last[spelled[-1]])
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def add(left: int, right: int) -> None:
            if left >= 0 and right < len(ids):
                rank = self.pairs.get(ids[left] * self.size + ids[right])
                if rank is not None:
                    heapq.heappush(waiting, (rank, left, ids[left], ids[right]))

        for at in range(len(ids) - 1):
            add(at, at + 1)
        while waiting:
            rank, left, first, second = heapq.heappop(waiting)
            right = after[left]
            if ids[left] != first or right >= len(ids) or ids[right] != second:
                continue  # one of them has been merged since
            ids[left], ids[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            add(before[left], left)
            add(left, after[left])
        return np.array([each for each in ids if each >= 0], dtype=np.int32).tobytes()

    def _rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges if it has none."""
        keys = np.where((first < 0) | (second < 0), -1, first * self.size + second)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.keys))

    def _encode(self, spelled: list[bytes], lengths: np.ndarray) -> Iterator[bytes]:
        count, width = len(spelled), int(lengths.max()) + 1  # the last column stays empty
        here = np.arange(width) < lengths[:, None]
        ids = np.full((count, width), -1)
        ids[here] = self.inner[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        rows = np.arange(count)
        ids[rows, lengths - 1] = self.last[[each[-1] for each in spelled]]
        after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (count, 1))
        before = np.tile(np.arange(-1, width - 1), (count, 1))  # -1 is the empty column too
        ranks = np.full((count, width), len(self.keys))
        ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            left = ranks[rows].argmin(axis=1)
            lowest = ranks[rows, left]
            open_ = lowest < len(self.keys)
            rows, left, lowest = rows[open_], left[open_], lowest[open_]
            right = after[rows, left]
            following, previous = after[rows, right], before[rows, left]
            ids[rows, left] = self.merged[lowest]
            ids[rows, right], here[rows, right], ranks[rows, right] = -1, False, len(self.keys)
            after[rows, left], before[rows, following] = following, left
            ranks[rows, left] = self._rank(ids[rows, left], ids[rows, following])
            ranks[rows, previous] = self._rank(ids[rows, previous], ids[rows, left])
        here &= ids >= 0
        packed = ids[here].astype(np.int32).tobytes()
        ends = (4 * here.sum(axis=1).cumsum()).tolist()
        return (packed[start:end] for start, end in zip([0, *ends], ends, strict=False))


class Codec:
    """Texts to packed ids and back.

    Neither the normal form nor the word pattern reaches across a space, so
    what stands between two spaces is encoded once and remembered. Its words
    come from the lexicon, else from the merger.
    """

    def __init__(self, definition: dict, lexicon: bytes):
        model = definition["model"]
        self.merger = Merger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.lexicon = Lexicon(lexicon)
        self.known: dict[str, bytes] = {"": b""}
        self.special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(step for step in definition["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.tokens = [""] * (1 + max([*model["vocab"].values(), *self.special.values()]))
        for token, number in [*model["vocab"].items(), *self.special.items()]:
            self.tokens[number] = token

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit numbers."""
        parted = []
        for text in texts:
            if any(mark in text for mark in self.special):
                parts = []
                for piece in self.marks.split(text):
                    parts.extend([piece] if piece in self.special else piece.split(" "))
                parted.append(parts)
            else:
                parted.append(text.split(" "))
        if len(self.known) > CACHE:
            self.known = {"": b""}
        self._learn(set().union(*parted).difference(self.known))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in parted]

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts`` and of the words in them."""
        known, cut = self.known, {}
        for part in parts:
            if part in self.special:
                known[part] = array("i", [self.special[part]]).tobytes()
                continue
            # Letters are lowered one by one: no final form of sigma.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            cut[part] = lowered if lowered.isalpha() else " ".join(self.word.findall(lowered))
        unseen = []
        for word in set(" ".join(cut.values()).split(" ")).difference(known):
            ids = self.lexicon.find(word)
            if ids is None:
                unseen.append(word)
            else:
                known[word] = ids
        known.update(zip(unseen, self.merger.encode(unseen), strict=True))
        for part, own in cut.items():
            known[part] = known[own] if own in known else b"".join(map(known.__getitem__, own.split(" ")))

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, parted by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


class Vocabulary:
    """A vocabulary file that tasks can use: read and compiled here, broadcast once."""

    def __init__(self, spark: SparkSession, path: str, frequent: Iterable[str] | None = None):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        model = definition["model"]
        merger = Merger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        if frequent is None:
            shown = {letter: byte for byte, letter in enumerate(byte_letters())}
            end = model["end_of_word_suffix"]
            whole = (token.removesuffix(end) for token in model["vocab"] if token.endswith(end))
            spelled = (bytes(shown[letter] for letter in token) for token in whole)
            frequent = {word for raw in spelled if (word := raw.decode(errors="ignore")).encode() == raw}
        listed = sorted(set(frequent) - {""})
        lexicon = compile_lexicon(dict(zip(listed, merger.encode(listed), strict=True)))
        self.shared = spark.sparkContext.broadcast((definition, lexicon))
        self.key = uuid.uuid4().hex

    def codec(self) -> Codec:
        """The codec of this worker."""
        return kept(self.key, lambda: Codec(*self.shared.value))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``ids`` (array of int) in place of ``text``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for part in _slices(batches):
            packed = codec.encode([text or "" for text in part.column("text").to_pylist()])
            offsets = [0]
            for each in packed:
                offsets.append(offsets[-1] + len(each) // 4)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(packed))])
            yield _with(part, "text", "ids", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))

    plain = docs.drop("ids")
    return plain.mapInArrow(encode, plain.drop("text").withColumn("ids", F.array().cast("array<int>")).schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids`` (null: empty)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for part in _slices(batches):
            texts = [codec.decode(ids or ()) for ids in part.column("ids").to_pylist()]
            yield _with(part, None, "decoded", pa.array(texts, pa.string()))

    plain = encoded.drop("decoded")
    return plain.mapInArrow(decode, plain.withColumn("decoded", F.lit("")).schema)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _with(part: pa.RecordBatch, dropped: str | None, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [each for each in part.schema.names if each != dropped]
    return pa.RecordBatch.from_arrays([*(part.column(each) for each in names), values], [*names, name])


def default_vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def bpe_codec_job(spark: SparkSession, folder: str, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document of ``documents``."""
    codes = vocabulary or default_vocabulary(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, codes), codes)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
