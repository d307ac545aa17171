"""Near-duplicate vectors by cosine, within equal labels.

Equal vectors are collapsed first. The others are turned onto the principal
axes of the whole table, so that the leading dimensions tell most about a
pair. Two unit vectors of cosine c lie at most ``sqrt(2 - 2c)`` apart on every
axis; cells of that width on the first two axes leave only neighbouring cells
to compare. Each cell and its neighbours are compared in tiles: the products
of the leading dimensions come first, the product of the norms of what
remains bounds the rest, and only pairs that can still reach the threshold
are finished, in double precision. Cutting and turning never change the
result, only the work.

Defined results: a vector that is null, zero or has null or non-finite
components, or whose label or id is null, links with nothing. Vectors of
different lengths are not compared. Rows that repeat an id count as one
vector's rows: they share its component. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.llm.tiles import deal_tiles, roots_of
from flowdeck.operators.graph import component_roots
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table

BLOCK = 1024
LEADING = 16
SLACK = 1e-9  # more than rounding adds to a product of unit vectors


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the principal axes of all ``embedding`` rows, widest first."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for dims, unit, _ in _by_length(batch.column("embedding")):
                sums[dims] = sums.get(dims, 0) + unit.T @ unit
        for dims, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "dims": pa.array([dims] * dims * dims, pa.int32()), "at": pa.array(range(dims * dims), pa.int32()),
                "product": total.ravel()})

    rows = (vectors.select("embedding").mapInArrow(products, "dims int, at int, product double")
            .groupBy("dims", "at").agg(F.sum("product").alias("product")).collect())  # the square of the length
    found: dict[int, np.ndarray] = {}
    for row in rows:
        found.setdefault(row.dims, np.zeros(row.dims ** 2))[row.at] = row.product
    return {dims: np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1] for dims, total in found.items()}


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vector length, unit vectors and their places in the column."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for dims in np.unique(lengths):
        places = np.flatnonzero(lengths == dims)
        rows = values[starts[places][:, None] + np.arange(dims)]
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge and tiny numbers finite
        yield int(dims), rows / np.linalg.norm(rows, axis=1, keepdims=True), places


def _territories(vectors: DataFrame, axes: dict[int, np.ndarray], least: float) -> DataFrame:
    """Turned unit vectors, each in its own cell (``home``) and in half of the cells next to it."""
    width = math.sqrt(2 - 2 * least) + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, unit, places in _by_length(batch.column("embedding")):
                turned = unit @ axes[dims]
                cells = np.floor(np.pad(turned, ((0, 0), (0, 1)))[:, :2] / width).astype(np.int32)
                ids, labels = batch.column("id").take(pa.array(places)), batch.column("label").take(pa.array(places))
                packed = pa.array([row.tobytes() for row in turned])
                for x, y in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)):
                    yield pa.RecordBatch.from_pydict({
                        "id": ids, "label": labels, "copies": batch.column("copies").take(pa.array(places)),
                        "dims": pa.array([dims] * len(places), pa.int32()), "x": cells[:, 0] - x, "y": cells[:, 1] - y,
                        "home": pa.array([x == y == 0] * len(places)), "unit": packed})

    schema = "id long, label string, copies long, dims int, x int, y int, home boolean, unit binary"
    return vectors.mapInArrow(place, schema)


def similar(unit: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``unit`` have a cosine of at least ``least``: leading dimensions first."""
    rest = np.linalg.norm(unit[:, LEADING:], axis=1)
    partial = unit[:, :LEADING] @ unit[:, :LEADING].T
    first, second = np.nonzero(partial + rest[:, None] * rest >= least - SLACK)
    linked = np.zeros(partial.shape, dtype=bool)
    for at in range(0, len(first), 100_000):
        a, b = first[at:at + 100_000], second[at:at + 100_000]
        cosine = partial[a, b] + np.einsum("ij,ij->i", unit[a, LEADING:], unit[b, LEADING:])
        linked[a, b] = cosine >= least
    np.fill_diagonal(linked, False)
    return linked


def link_similar(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))) \
        & F.exists(values, lambda x: x != 0)
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(sound) \
        .select("vec_id", F.col("label").cast("string").alias("label"), values.alias("embedding"))
    distinct = stage(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies")), "distinct_vectors")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        unit = np.vstack([np.frombuffer(each) for each in table.column("unit").to_pylist()])
        ids, home, block, copies = (table.column(name).to_numpy() for name in ("id", "home", "block", "copies"))
        linked = similar(unit, least) & (home[:, None] | home)
        # Pairs inside one block are seen by every tile of that block, pairs of neighbours by no other cell.
        counted = linked if table.column("tile_a")[0] == table.column("tile_b")[0] else linked & (block[:, None] != block)
        some = linked.any(axis=1)
        return pa.table({"node": ids[some], "to": ids[roots_of(linked)][some], "links": (counted @ copies)[some]})

    placed = stage(_territories(distinct, principal_axes(distinct), least), "vector_cells")
    group = ["label", "dims", "x", "y"]
    tiles = deal_tiles(placed, group, BLOCK).groupBy(*group, "tile_a", "tile_b")
    found = stage(tiles.applyInArrow(compare, "node long, to long, links long"), "vector_links")
    own = stage(usable.join(distinct, ["label", "embedding"]).select("vec_id", "id", "copies"), "vector_copies")
    roots = stage(component_roots(found.select("node", "to").unionByName(
        own.select(F.col("vec_id").alias("node"), F.col("id").alias("to")))), "vector_roots")
    links = stage(found.groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("links")), "vector_link_counts")
    counts = own.join(links, "id", "left").groupBy("vec_id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (vectors.select("vec_id").join(stage(counts, "vector_counts"), "vec_id", "left")
            .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"),
                    F.col("root").isNull().alias("kept")))


def embedding_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``."""
    return link_similar(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
