"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's set holds its distinct runs of five words, with A-Z in lower
case. Documents with equal sets are collapsed first. Of the others,
candidates are found by a multi-index Hamming join: a signature keeps 16 bits
of each of 64 minimum hashes and is split into 16 chunks of four. If two
signatures differ in fewer than 32 places, some chunk differs in at most one
(pigeonhole), so a document is filed under each chunk with each one of its
places left out. Sets of similarity 0.75 differ in 16 places on average; 32 or
more happen once in some 100,000 such pairs, and ever more rarely above.

Files of few documents give all their pairs, which must pass the distance of
whole signatures. Files of many give only a star. Both only gather documents
that may be alike. Pages of one template gather too, though their own texts
differ. A large gathering is therefore parted again: two linked sets must share
one of their rarest elements, and a document that shares none of them leaves.
Within each gathering, all full sets are then compared, in tiles of bounded
size that many small gatherings share, and only links confirmed there count.

Defined results: a text without words has an empty set and links with nothing;
one with fewer than five words has its whole sequence as only element. A null
id links with nothing. Rows that repeat an id share a component. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.tiles import deal_tiles, roots_of
from flowdeck.llm.workers import slices
from flowdeck.operators.graph import component_roots
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table

WORDS = 5
PLACES, CHUNK = 64, 4
FEW = 16
BLOCK = 512
SLICE = 256
COUNTERS = 2 ** 18

_draw = np.random.default_rng(11)
LETTER = _draw.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LETTER[65:91] = LETTER[97:123]
TURN = _draw.integers(0, 2 ** 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASK = _draw.integers(0, 2 ** 63, PLACES, dtype=np.uint64)
SPREAD = _draw.integers(0, 2 ** 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text."""
    raw = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(each) + 1 for each in raw])
    blank = BLANK[data]
    begins = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    if not len(begins):
        return [np.zeros(0, dtype=np.uint64) for _ in texts]
    stops = np.flatnonzero(blank & np.r_[False, ~blank[:-1]])
    # A word is a polynomial in its letters; the powers restart with each word.
    lengths = stops - begins
    inside = np.flatnonzero(~blank)
    place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, dtype=np.uint64))
    words = _mix(np.add.reduceat(LETTER[data[inside]] * powers[place], np.cumsum(lengths) - lengths))
    runs = _mix(sum(turn * np.r_[words[at:], np.zeros(at, dtype=np.uint64)] for at, turn in enumerate(TURN)))
    found, start = [], 0
    for end in np.searchsorted(begins, ends).tolist():
        if end - start >= WORDS:
            found.append(np.unique(runs[start:end - WORDS + 1]))
        elif end > start:
            found.append(_mix(np.array([(words[start:end] * TURN[:end - start]).sum() + np.uint64(end - start)])))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
        start = end
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of the minimum of each of 64 hashes; ``sets`` must not be empty sets."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(each) for each in sets[:-1])])
    lowest = [np.minimum.reduceat((values ^ mask) * spread, starts) for mask, spread in zip(MASK, SPREAD, strict=True)]
    return (_mix(np.stack(lowest, axis=1)) & np.uint64(0xFFFF)).astype(np.uint16)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch)):
        sets = shingle_sets(part.column("text").to_pylist())
        full = [each for each in sets if len(each)]
        signed = iter(signatures(full)) if full else iter(())
        both = [(hashlib.blake2b(each.tobytes(), digest_size=16).digest(), next(signed).tobytes()) if len(each)
                else (None, None) for each in sets]
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_shingles": pa.array([len(each) for each in sets], pa.int64()),
            "digest": pa.array([each[0] for each in both], pa.binary()),
            "signature": pa.array([each[1] for each in both], pa.binary())})


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, chunk and place left out of it."""
    for part in _slices(batches):
        signed = np.frombuffer(b"".join(part.column("signature").to_pylist()), dtype=np.uint16)
        chunks = signed.reshape(part.num_rows, -1, CHUNK).astype(np.int64)
        for out in range(CHUNK):
            first, second, third = (chunks[:, :, at] for at in range(CHUNK) if at != out)
            label = np.arange(chunks.shape[1]) * CHUNK + out
            keys = label << 48 | first << 32 | second << 16 | third
            yield pa.RecordBatch.from_pydict({"key": keys.ravel(), "id": np.repeat(part.column("id").to_numpy(), keys.shape[1])})


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents under one key, from rows sorted by key and id.

    A run of up to ``FEW`` documents gives all its pairs. In a longer one each
    later document is tied to the first, whatever their distance.
    """
    key, head = None, []  # the open run: its first documents
    for batch in batches:
        keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        lengths = np.diff(np.r_[cuts, len(keys)])
        # Runs of one in the middle of a batch pair with nothing.
        open_ends = (cuts == 0) | (cuts + lengths == len(keys))
        nodes, others, tied = [], [], []
        for start, length in zip(cuts[(lengths > 1) | open_ends], lengths[(lengths > 1) | open_ends], strict=True):
            if keys[start] != key:
                key, head = keys[start], []
            run = ids[start:start + length]
            room = run[:FEW - len(head)].tolist()
            for node in room:
                nodes.extend([node] * len(head))
                others.extend(head)
                tied.extend([False] * len(head))
                head.append(node)
            if len(rest := run[len(room):]):
                for node in [*head[1:], *rest.tolist()]:
                    nodes.append(node)
                    others.append(head[0])
                    tied.append(True)
        if nodes:
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "to": pa.array(others, pa.int64()),
                                              "tied": pa.array(tied, pa.bool_())})


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint16).reshape(-1, PLACES)
                      for name in ("one", "other"))
        keep = (one != other).sum(axis=1) < PLACES // 2
        yield batch.select(["node", "to"]).filter(pa.array(keep))


def _sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small parts of ``batches`` with the shingle sets of their texts."""
    for part in (part for batch in batches for part in slices(batch)):
        yield part, shingle_sets(part.column("text").to_pylist())


def _counter_of(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for _, sets in _sets_of(batches):
        found, n = np.unique(_counter_of(np.concatenate(sets)), return_counts=True)
        counts[found] += n
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"counter": used, "n": counts[used]})


def rarest(own: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """As many of the rarest elements of a set as a linked set may lack, and one more.

    ``counts`` tells how common the elements of each counter are. Two linked
    sets share at least one of the elements that this returns for them.
    """
    order = np.lexsort((own, counts[_counter_of(own)]))
    return own[order[:len(own) + (-least * len(own)) // 100 + 1]]


def part_gatherings(docs: DataFrame, least: int) -> DataFrame:
    """``id, gathering`` of all documents of ``id, gathering, text`` that may link with another one.

    The new gatherings hang together by rare elements. Rarity is counted over
    all of ``docs`` in ``COUNTERS`` counters, whose size doesn't grow with them.
    """
    texts = stage(docs.select("id", "text"), "large_gatherings")
    table = texts.select("text").mapInArrow(_count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[table.column("counter").to_numpy()] = table.column("n").to_numpy()

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets_of(batches):
            found = [rarest(own, counts, least) for own in sets]
            yield pa.RecordBatch.from_pydict({"element": np.concatenate(found).view(np.int64),
                                              "id": np.repeat(part.column("id").to_numpy(), [len(each) for each in found])})

    leading = stage(texts.mapInArrow(lead, "element long, id long"), "rare_elements")
    shared = stage(leading.groupBy("element").agg(F.min("id").alias("to"), F.max("id").alias("_last"))
                   .where("to < _last").select("element", "to"), "shared_rare_elements")
    return _gatherings(leading.join(shared, "element").select(F.col("id").alias("node"), "to"))


def _gatherings(ties: DataFrame) -> DataFrame:
    """``id, gathering`` of every document in ``node, to`` pairs; a gathering is named by its smallest id."""
    roots = stage(component_roots(ties), "gatherings")
    return stage(roots.select(F.col("node").alias("id"), F.col("root").alias("gathering"))
                 .unionByName(roots.select(F.col("root").alias("id"), F.col("root").alias("gathering")).distinct()),
                 "gathered_documents")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(each) for each in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    places = (np.cumsum(shared) - 1)[column]
    keep = np.flatnonzero(shared[column])
    keep = keep[np.argsort(places[keep], kind="stable")]
    total = np.zeros((len(sets), len(sets)))
    width = min(int(shared.sum()), 2048)
    # One table serves all rounds: fresh memory costs more than the products.
    table = np.zeros((len(sets), width), dtype=np.float32)
    product = np.empty((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), 2048):
        low, high = np.searchsorted(places[keep], [start, start + width])
        cells = owner[keep[low:high]], places[keep[low:high]] - start
        table[cells] = 1
        total += np.matmul(table, table.T, out=product)
        table[cells] = 0
    return total


def linked_roots(sets: list[np.ndarray], least: int) -> np.ndarray:
    """For each set the first one that links lead to, itself included."""
    size, shared = np.array([len(each) for each in sets]), overlaps(sets)
    linked = (100 * shared >= least * (size[:, None] + size - shared)) & (shared > 0)
    np.fill_diagonal(linked, False)
    return roots_of(linked)


def link_documents(docs: DataFrame, least: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Documents are linked when their sets share at least ``least`` percent of
    their union; ``least`` must be 75 or more.
    """
    signed = stage(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, digest binary, signature binary"), "document_signatures")
    usable = signed.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    distinct = stage(usable.groupBy("digest").agg(F.min(F.struct("doc_id", "signature")).alias("_first"))
                     .select("digest", F.col("_first.doc_id").alias("id"), "_first.signature"), "distinct_sets")
    filed = distinct.select("id", "signature").mapInArrow(_file, "key long, id long")
    pairs = stage(filed.repartition("key").sortWithinPartitions("key", "id")
                  .mapInArrow(_gather, "node long, to long, tied boolean").where("node <> to")
                  .groupBy("node", "to").agg(F.bool_or("tied").alias("tied")), "signature_pairs")
    one = distinct.select(F.col("id").alias("node"), F.col("signature").alias("one"))
    other = distinct.select(F.col("id").alias("to"), F.col("signature").alias("other"))
    near = pairs.where("NOT tied").join(one, "node").join(other, "to").select("node", "to", "one", "other") \
        .mapInArrow(_near, "node long, to long")
    members = _gatherings(near.unionByName(pairs.where("tied").select("node", "to")))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    large = members.groupBy("gathering").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select("gathering")
    large = stage(large, "large_gathering_ids")
    if not large.isEmpty():
        parted = part_gatherings(texts.join(members.join(large, "gathering"), "id").select("id", "gathering", "text"), least)
        members = members.join(large, "gathering", "left_anti").select("id", "gathering").unionByName(parted)
    # Small gatherings share tiles, or each would be a task's worth of overhead.
    sizes = stage(members.groupBy("gathering").agg(F.count(F.lit(1)).alias("n")), "gathering_sizes")
    packs = (sizes.where(F.col("n") < BLOCK).agg(F.sum("n")).first()[0] or 0) // BLOCK + 1
    packed = members.join(sizes, "gathering").select("id", "gathering", F.when(
        F.col("n") < BLOCK, -1 - F.pmod(F.xxhash64("gathering"), F.lit(packs))).otherwise(F.col("gathering"))
        .alias("pack"))
    # Texts travel, not sets: they compress to a fraction of their hashes.
    gathered = stage(texts.join(packed, "id").select("id", "gathering", "pack", "text"), "gathered_texts")

    def compare(table: pa.Table) -> pa.Table:
        table = table.select(["gathering", "id", "text"]).sort_by([("gathering", "ascending"), ("id", "ascending")])
        own = [each for _, sets in _sets_of(table.to_batches()) for each in sets]
        ids, gathering = table.column("id").to_numpy(), table.column("gathering").to_numpy()
        cuts = np.flatnonzero(np.r_[True, gathering[1:] != gathering[:-1]]).tolist()
        first = np.concatenate([start + linked_roots(own[start:end], least)
                                for start, end in zip(cuts, [*cuts[1:], len(ids)], strict=True)])
        moved = ids != ids[first]
        return pa.table({"node": ids[moved], "to": ids[first][moved]})

    tiles = deal_tiles(gathered, ["pack"], BLOCK).groupBy("pack", "tile_a", "tile_b")
    links = tiles.applyInArrow(compare, "node long, to long")
    copies = usable.join(distinct.select("digest", "id"), "digest").select(F.col("doc_id").alias("node"), F.col("id").alias("to"))
    roots = stage(component_roots(links.unionByName(copies)), "document_roots")
    return (signed.select("doc_id", "n_shingles").join(roots, signed["doc_id"] == roots["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
                    F.col("root").isNull().alias("kept")))


def minhash_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and component of every document of ``documents``."""
    return link_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
