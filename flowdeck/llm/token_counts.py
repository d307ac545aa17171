"""Token counts of texts under a SentencePiece model, without shuffling words.

A text is cut where no token of the vocabulary can reach across: before a run
of spaces and around a line break. The token count of a text is then the sum
over its pieces, and most pieces occur again and again. Lengths are looked up
in two tiers:

1. a table of the pieces that the vocabulary itself was trained to hold as
   whole words, counted once on the driver and broadcast. Its size is bounded
   by the vocabulary.
2. a cache in each Python worker, filled by the library for the pieces that
   the table lacks, and emptied when it holds ``CACHE`` of them.

Texts never leave their task. If a vocabulary has tokens that reach across a
cut, whole texts are encoded instead.

Defined results: a null text counts as an empty one, with 0 bytes and 0
tokens. Repeated rows are counted each on their own.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.workers import kept
from flowdeck.sources.tables import read_table

CACHE = 400_000
BLANK = "▁"
PIECE = re.compile(r" *[^ \n]+|\n| +")
SLICE = 256


class PieceLengths(dict):
    """Tokens per piece of text; unknown pieces are encoded and remembered.

    They are encoded behind a line break, which keeps the blank that the
    library puts before a text away from them.
    """

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.divisible = divisible(self.encoder)
        self.start = len(self.encoder.encode("\n"))

    def __missing__(self, piece: str) -> int:
        length = self[piece] = len(self.encoder.encode("\n" + piece)) - self.start
        return length

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.divisible:
            return len(self.encoder.encode(text))
        if len(self) > len(self.frequent) + CACHE:
            self.clear()
            self.update(self.frequent)
        return sum(map(self.__getitem__, PIECE.findall(" " + text.replace(BLANK, " "))))


def divisible(encoder) -> bool:
    """Whether no token holds a line break, or a blank after another character."""
    tokens = (encoder.id_to_piece(i) for i in range(len(encoder)))
    return not any("\n" in token or BLANK in token.lstrip(BLANK) for token in tokens)


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Lengths of the whole words of the vocabulary, as they stand in a text."""
    lengths = PieceLengths(model, {})
    found = (lengths.encoder.id_to_piece(i) for i in range(len(lengths.encoder)))
    return {piece: lengths[piece] for piece in (token.replace(BLANK, " ") for token in found if token[0] == BLANK)}


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` (any columns, with ``text``) with ``n_bytes`` and ``n_tokens`` in place of its text."""
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(model)))
    key = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = kept(key, lambda: PieceLengths(*shared.value))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                at = part.schema.get_field_index("text")
                texts = [text or "" for text in part.column(at).to_pylist()]
                columns = [part.column(i) for i in range(part.num_columns) if i != at]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([len(text.encode()) for text in texts], pa.int64()),
                     pa.array([lengths.count(text) for text in texts], pa.int64())],
                    [*(name for name in part.schema.names if name != "text"), "n_bytes", "n_tokens"])

    plain = docs.drop("n_bytes", "n_tokens")
    schema = plain.drop("text").withColumns({"n_bytes": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long")}).schema
    return plain.mapInArrow(count, schema)


def token_counts_job(spark: SparkSession, folder: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document of ``documents``, and whether it exceeds ``limit`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)
