"""Document quality from labels, by attention over a document's passages.

A document is a bag of passages of ``PASSAGE`` bytes. Every passage is
described by how often kinds of characters follow one another and how often
words repeat, then encoded by a small layer. A gated attention network, which
learns only from labels of whole documents, weighs the passages; the weighted
sum of their encodings gives the document's score.

The model is fitted on at most ``SAMPLE`` labelled documents, those with the
smallest hash of their id, and at most ``LEARNED`` passages of each, spread
evenly over it. Scoring reads every document whole.

Defined results: a null or empty text is one passage without characters and
gets a score like any other. Without any label the score is 0.5. Repeated
rows are scored alike. Very long texts are described in stretches of ``STRETCH``
bytes. An empty table gives an empty result. Other columns are kept; a column
named ``score`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.workers import slices
from flowdeck.sources.tables import read_table

PASSAGE = 1024
SAMPLE = 4000
LEARNED = 32
STRETCH = 4 << 20  # a multiple of a passage
KINDS = 12
FEATURES = KINDS * KINDS + 4


def _kinds() -> np.ndarray:
    """The kind of each byte: letters, digits, spaces, and classes of marks."""
    kinds = np.full(256, 11)
    kinds[0x80:] = 0
    for kind, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r",
                                    "\n", ".?", ",;:", "!", "|", "#*$%&<>", "'\"()-")):
        kinds[[ord(each) for each in members]] = kind
    return kinds


KIND = _kinds()


def describe(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text."""
    raw = [(text or "").encode() for text in texts]
    stretches = [(at, each[start:start + STRETCH]) for at, each in enumerate(raw) for start in range(0, len(each) or 1, STRETCH)]
    found, passages = [], np.zeros(len(raw), dtype=np.int64)
    start = size = 0
    for stop, (_, stretch) in enumerate(stretches, 1):
        size += len(stretch)
        if size >= STRETCH or stop == len(stretches):
            features, counts = _describe([each for _, each in stretches[start:stop]])
            found.append(features)
            np.add.at(passages, [at for at, _ in stretches[start:stop]], counts)
            start, size = stop, 0
    return np.vstack(found), passages


def _describe(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(each) for each in raw])
    counts = np.maximum(1, -(-sizes // PASSAGE))
    data = np.frombuffer(b"".join(raw) + b" ", dtype=np.uint8)
    starts = np.cumsum(sizes) - sizes
    own = np.repeat(np.arange(len(raw)), sizes)
    at = np.arange(sizes.sum())
    passage = np.repeat(np.cumsum(counts) - counts, sizes) + (at - starts[own]) // PASSAGE
    kinds = KIND[data]
    total = int(counts.sum())
    pairs = np.bincount(passage * KINDS * KINDS + kinds[:-1] * KINDS + kinds[1:],
                        minlength=total * KINDS * KINDS).reshape(total, -1)
    length = np.maximum(1, pairs.sum(axis=1))
    words = np.zeros((total, 4))
    if len(at):
        # A word's mark is the sum of its bytes times their places: enough to see neighbours repeat.
        blank = (kinds[:-1] == 3) | (kinds[:-1] == 4)
        begins = np.flatnonzero(~blank & np.r_[True, blank[:-1] | (own[1:] != own[:-1])])
        if len(begins):
            weight = np.where(blank, 0, data[:-1].astype(np.int64))
            place = at.copy()
            place[begins[0]:] -= np.repeat(begins, np.diff(np.r_[begins, len(at)]))
            marks = np.add.reduceat(weight * (place * place + 7 * place + 1), begins)
            home = passage[begins]
            words[:, 0] = np.bincount(home, minlength=total) / length
            for lag in (1, 2, 3):
                same = marks[lag:] == marks[:-lag]
                words[:, lag] = np.bincount(home[lag:], weights=same, minlength=total) / np.maximum(
                    1, np.bincount(home, minlength=total))
    return np.hstack([np.sqrt(pairs / length[:, None]), words]).astype(np.float32), counts


class AttentionModel:
    """Gated attention over the passages of a document, in numpy."""

    def __init__(self, seed: int = 5, width: int = 24, gates: int = 12):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, width), "shift": (width,), "look": (width, gates), "gate": (width, gates),
                  "weigh": (gates,), "judge": (width,), "bias": ()}
        self.values = {name: draw.normal(0, 0.3 / np.sqrt(shape[0]) ** 0.5 if shape else 0, shape)
                       for name, shape in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, passages: np.ndarray, counts: np.ndarray) -> dict:
        v, starts = self.values, np.cumsum(counts) - counts
        bag = np.repeat(np.arange(len(counts)), counts)
        x = (passages - self.mean) / self.scale
        encoded = np.tanh(x @ v["encode"] + v["shift"])
        look, gate = np.tanh(encoded @ v["look"]), 1 / (1 + np.exp(-encoded @ v["gate"]))
        weights = np.exp((look * gate) @ v["weigh"])
        weights /= np.add.reduceat(weights, starts)[bag]
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ v["judge"] + v["bias"], -30, 30)))
        return {"x": x, "bag": bag, "starts": starts, "encoded": encoded, "look": look, "gate": gate,
                "weights": weights, "pooled": pooled, "score": score}

    def score(self, passages: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each document."""
        return self._forward(passages, counts)["score"]

    def _slopes(self, f: dict, labels: np.ndarray) -> dict[str, np.ndarray]:
        v, bag = self.values, f["bag"]
        error = (f["score"] - labels) / len(labels)
        pull = (error[:, None] * v["judge"])[bag]
        by_weight = f["weights"] * (f["encoded"] * pull).sum(axis=1)
        by_weight -= f["weights"] * np.add.reduceat(by_weight, f["starts"])[bag]
        both = by_weight[:, None] * v["weigh"]
        by_look = both * f["gate"] * (1 - f["look"] ** 2)
        by_gate = both * f["look"] * f["gate"] * (1 - f["gate"])
        by_code = f["weights"][:, None] * pull + by_look @ v["look"].T + by_gate @ v["gate"].T
        by_code *= 1 - f["encoded"] ** 2
        return {"encode": f["x"].T @ by_code, "shift": by_code.sum(axis=0), "look": f["encoded"].T @ by_look,
                "gate": f["encoded"].T @ by_gate, "weigh": (f["look"] * f["gate"]).T @ by_weight,
                "judge": f["pooled"].T @ error, "bias": error.sum()}

    def fit(self, passages: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 400) -> AttentionModel:
        """Adam on all documents at once."""
        self.mean, self.scale = passages.mean(axis=0), passages.std(axis=0) + 0.01
        first = {name: np.zeros_like(value) for name, value in self.values.items()}
        second = {name: np.zeros_like(value) for name, value in self.values.items()}
        for step in range(1, steps + 1):
            slopes = self._slopes(self._forward(passages, counts), labels)
            for name, slope in slopes.items():
                slope = slope + 1e-4 * self.values[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                self.values[name] = self.values[name] - 0.02 * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
        return self


def fit_quality(labelled: DataFrame, sample: int = SAMPLE) -> AttentionModel | None:
    """A model fitted on at most ``sample`` rows of ``labelled`` (``text, label``); None without rows."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                passages, counts = describe(part.column("text").to_pylist())
                bags = np.split(passages, np.cumsum(counts)[:-1])
                spread = [bag if len(bag) <= LEARNED else bag[np.linspace(0, len(bag) - 1, LEARNED).astype(int)] for bag in bags]
                yield pa.RecordBatch.from_arrays([pa.array([bag.tobytes() for bag in spread]), part.column("label")],
                                                 ["passages", "label"])

    rows = labelled.limit(sample).mapInArrow(features, "passages binary, label int").toArrow().to_pydict()
    if not rows["label"]:
        return None
    bags = [np.frombuffer(each, dtype=np.float32).reshape(-1, FEATURES) for each in rows["passages"]]
    return AttentionModel().fit(np.vstack(bags), np.array([len(bag) for bag in bags]), np.array(rows["label"]))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score`` in place of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [name for name in batch.schema.names if name != "text"]
            for part in slices(batch):
                scores = shared.value.score(*describe(part.column("text").to_pylist())) if shared.value \
                    else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), pa.array(scores)],
                                                 [*names, "score"])

    plain = docs.drop("score")
    return plain.mapInArrow(score, plain.drop("text").withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are only for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_classifier_job(spark: SparkSession, folder: str, least: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """Score and predicted label of every document of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (read_table(spark, folder, "labels").where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              .select("doc_id", F.col("quality").cast("int").alias("label")))
    model = fit_quality(docs.join(labels, "doc_id").select("text", "label"), sample)
    return (score_quality(docs, model)
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= least).cast("int").alias("predicted")))
