"""Near-duplicate vectors: cells by spherical k-means, cosines within cells.

A bounded sample gives the cells' centres.  Each vector lives in the cell with the
nearest centre.  Two vectors within the angle of the threshold can live on either
side of a border, but then one of them is no further from it than half that angle.
So every vector that close to a border also visits the cell behind it, and every
linked pair meets in a cell: no link is lost.

Within a cell, blocks of vectors are multiplied as matrices.  A very large group of
near copies gathers around a centre of its own.  Vectors within half the angle of
their centre (its core) are linked with each other for certain, so they are counted
and not compared, and the work for such a group grows with its size, not its square.
Found links leave a task as trees, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.llm.components import connected_components
from blogmart.llm.tables import nested, read_table, stored

#: Rounding that products of 32-bit numbers may show.
_ROUNDING = 1e-5
_TILE = 1024
#: Vectors of a cell that one task holds; larger cells are split.
BLOCK_VECTORS = 4096


@dataclass(frozen=True)
class Cells:
    """Centres as unit vectors, and the cosine from which vectors are linked."""

    centres: np.ndarray
    similarity: float

    @property
    def angle(self) -> float:
        return float(np.arccos(self.similarity))

    def place(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per vector its home, whether it is in the home's core, the cells it visits, and the
        cells whose core it may be linked with."""
        cosines = units @ self.centres.T
        home = cosines.argmax(1)
        at_home = cosines[np.arange(len(units)), home]
        core = at_home > np.cos(self.angle / 2) + _ROUNDING
        apart = np.sqrt(np.maximum(2 - 2 * self.centres @ self.centres.T, 0))
        visits = at_home[:, None] - cosines <= np.sin(self.angle / 2) * apart[home] + _ROUNDING
        visits[np.arange(len(units)), home] = False
        near = cosines >= np.cos(min(1.5 * self.angle, np.pi)) - _ROUNDING
        return home, core, visits & ~core[:, None], near


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def spherical_kmeans(units: np.ndarray, cells: int, apart: float, steps: int = 10) -> np.ndarray:
    """Up to ``cells`` centres of the vectors, no two with a cosine above ``apart``."""
    def spread(candidates: np.ndarray) -> np.ndarray:
        chosen, free = [], np.ones(len(candidates), bool)
        while len(chosen) < cells and free.any():
            chosen.append(candidates[free.argmax()])
            free &= candidates @ chosen[-1] <= apart
        return np.array(chosen)
    centres = spread(np.random.default_rng(7).permutation(units))
    for _ in range(steps):
        home = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    largest = np.argsort(-np.bincount((units @ centres.T).argmax(1), minlength=len(centres)), kind="stable")
    return spread(centres[largest])


def _lists(chosen: np.ndarray) -> pa.Array:
    """The column numbers of each row's true values."""
    edges = np.concatenate([[0], np.cumsum(chosen.sum(1))])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.nonzero(chosen)[1], pa.int32()))


def _placed(vectors: DataFrame, cells: Cells) -> DataFrame:
    """``node`` and ``vector`` with where the vector lives and goes."""
    shared = vectors.sparkSession.sparkContext.broadcast(cells)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TILE):
                part = batch.slice(at, _TILE)
                home, core, visits, near = shared.value.place(unit_vectors(part.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home, pa.int32()), pa.array(core), _lists(visits), _lists(near)],
                    ["node", "vector", "home", "core", "visits", "near"])
    return vectors.mapInArrow(rows, f"node bigint, vector {vectors.schema['vector'].dataType.simpleString()},"
                                    "home int, core boolean, visits array<int>, near array<int>")


def _destinations(shells: list[int], cores: list[int]) -> Column:
    """Every block (``cell``, ``core``, ``block``) that a vector goes to; it is a ``guest`` in all but its own.

    ``shells`` and ``cores`` hold the number of blocks of each cell's shell and core.
    """
    def all_blocks(cells: Column, core: bool) -> Column:
        blocks = F.lit(cores if core else shells)
        return F.flatten(F.transform(F.filter(cells, lambda cell: F.get(blocks, cell) > 0), lambda cell: F.transform(
            F.sequence(F.lit(0), F.get(blocks, cell) - 1), lambda block: place(cell, F.lit(core), block, True))))

    def place(cell: Column, core: Column, block: Column, guest: bool) -> Column:
        return F.struct(cell.alias("cell"), core.alias("core"), block.cast("int").alias("block"), F.lit(guest).alias("guest"))
    home, core = F.col("home"), F.col("core")
    blocks = F.when(core, F.get(F.lit(cores), home)).otherwise(F.get(F.lit(shells), home))
    own = F.pmod(F.xxhash64("node"), blocks)
    earlier = F.filter(F.sequence(F.lit(0), blocks - 1), lambda block: ~core & (block < own))
    near = F.filter("near", lambda cell: ~core | (cell < home))
    return F.concat(F.array(place(home, core, own, False)),
                    F.transform(earlier, lambda block: place(home, core, block, True)),
                    all_blocks(F.col("visits"), False), all_blocks(near, True))


class _Block:
    """Vectors that live in a block, their links so far, and which of them are known to be connected."""

    def __init__(self, cell: int, core: bool, similarity: float):
        self.cell, self.core, self.similarity = cell, core, similarity
        self.waiting: list[tuple[np.ndarray, ...]] = []

    def settle(self, part: pa.RecordBatch) -> None:
        visits = part.column("visits")
        owner = np.repeat(np.arange(len(visits)), np.diff(visits.offsets))
        self.waiting.append((unit_vectors(part.column("vector")), np.asarray(part.column("node")),
                             np.stack([owner, np.asarray(visits.flatten(), np.int64)])))

    def close(self) -> Iterator[pa.RecordBatch]:
        """No more vectors settle: compare those of a shell with each other."""
        units, nodes, visits = zip(*self.waiting)
        before = np.cumsum([0, *map(len, nodes)])
        self.units, self.nodes = np.concatenate(units), np.concatenate(nodes)
        self.short, self.links = self.units.astype(np.float32), np.zeros(before[-1], np.int64)
        visits = np.concatenate([v + [[start], [0]] for v, start in zip(visits, before)], axis=1)
        self.visits = np.zeros((before[-1], visits[1].max(initial=0) + 1), bool)
        self.visits[visits[0], visits[1]] = True
        self.group = np.zeros(before[-1], np.int64) if self.core else np.arange(before[-1])
        for at in range(0, 0 if self.core else before[-1], _TILE):
            here = slice(at, at + _TILE)
            own, other = self._near(self.units[here])
            earlier = other < own + at
            yield self._join(self.nodes[here], own[earlier], other[earlier], np.arange(before[-1])[here])

    def meet(self, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare guests with all that live here."""
        for at in range(0, part.num_rows, _TILE):
            tile = part.slice(at, _TILE)
            guest, own = self._near(unit_vectors(tile.column("vector")))
            home = np.asarray(tile.column("home"))[guest]
            known = np.minimum(home, self.visits.shape[1] - 1)
            elsewhere = (home < self.cell) & (known == home) & self.visits[own, known]
            yield self._join(np.asarray(tile.column("node")), guest[~elsewhere], own[~elsewhere])

    def count(self) -> pa.RecordBatch:
        return _found(self.nodes, None, self.links)

    def _near(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = units.astype(np.float32) @ self.short.T
        left, right = np.nonzero(cosines >= self.similarity - _ROUNDING)
        sure = cosines[left, right] >= self.similarity + _ROUNDING
        for at in range(0, len(left), 1 << 16):
            here = slice(at, at + (1 << 16))
            doubt = np.flatnonzero(~sure[here]) + at
            sure[doubt] = np.einsum("ij,ij->i", units[left[doubt]], self.units[right[doubt]]) >= self.similarity
        return left[sure], right[sure]

    def _join(self, nodes: np.ndarray, left: np.ndarray, right: np.ndarray, settled: np.ndarray | None = None) -> pa.RecordBatch:
        """Counts links and returns those that connect what was not connected before."""
        self.links += np.bincount(right, minlength=len(self.links))
        edges = np.searchsorted(left, np.arange(len(nodes) + 1))
        tree: list[tuple[int, int]] = []
        for i in np.flatnonzero(np.diff(edges)):
            others = right[edges[i]:edges[i + 1]]
            groups, first = np.unique(self.group[others], return_index=True)
            if settled is not None:
                groups = np.append(groups, self.group[settled[i]])
                first = first[groups[:-1] != groups[-1]]
            tree += [(nodes[i], self.nodes[other]) for other in others[first]]
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]
        pairs = np.array(tree, np.int64).reshape(-1, 2)
        counted = np.diff(edges)
        return _found(np.concatenate([pairs[:, 0], nodes[counted > 0]]), pairs[:, 1], counted[counted > 0])


def _found(nodes: np.ndarray, others: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
    """Links of a tree (with ``other``), then numbers of links (without)."""
    others = np.zeros(0, np.int64) if others is None else others
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()),
         pa.array(np.concatenate([others, np.zeros(len(counts), np.int64)]), mask=np.arange(len(nodes)) >= len(others)),
         pa.array(np.concatenate([np.zeros(len(others), np.int64), counts]))], ["node", "other", "links"])


def _compare(similarity: float):
    """Reads blocks one after the other, each with the vectors that live there first."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, closed = None, None, True
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(name)).astype(np.int64) for name in ("cell", "core", "block", "guest")])
            edges = np.concatenate([[0], np.flatnonzero((np.diff(keys) != 0).any(0)) + 1, [batch.num_rows]])
            for low, high in zip(edges[:-1], edges[1:]):
                *of, guest = keys[:, low].tolist()
                if of != key:
                    if not closed:
                        yield from block.close()
                    if key is not None:
                        yield block.count()
                    key, block, closed = of, _Block(of[0], bool(of[1]), similarity), False
                part = batch.slice(low, high - low)
                if not guest:
                    block.settle(part)
                    continue
                if not closed:
                    yield from block.close()
                    closed = True
                yield from block.meet(part)
        if not closed:
            yield from block.close()
        if key is not None:
            yield block.count()
    return rows


def linked_vectors(vectors: DataFrame, similarity: float, sample: int = 20_000, cell_vectors: int = 2048,
                   most_cells: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The links between vectors of one length, as counts and as trees.

    ``vectors`` has a unique ``node`` and a ``vector``, neither null nor zero.  Returns (``node``,
    ``links``) for all nodes with links, in one or more parts, and (``a``, ``b``) links that connect
    the same nodes as all links do.  Centres are fitted to about ``sample`` vectors, one for every
    ``cell_vectors``, up to ``most_cells``; these numbers affect speed alone.
    """
    total = vectors.count()
    drawn = vectors.sample(min(1.0, sample / max(total, 1)), seed=7) if total > sample else vectors
    units = unit_vectors(drawn.select("vector").toArrow().column(0))
    apart = float(np.cos(min(1.5 * np.arccos(similarity), np.pi)))
    cells = Cells(spherical_kmeans(units, min(-(-total // cell_vectors), most_cells), apart), similarity)
    placed = stored(_placed(vectors, cells), "placed-vectors")
    sizes = placed.groupBy("home", "core").agg(F.count("*").alias("size"), F.min("node").alias("first")).collect()
    known = {(row["home"], row["core"]): row for row in sizes}

    def per_cell(core: bool, value) -> list[int]:
        return [value(known[cell, core]) if (cell, core) in known else 0 for cell in range(len(cells.centres))]
    shells, cores = (per_cell(core, lambda row: -(-row["size"] // BLOCK_VECTORS)) for core in (False, True))
    sent = placed.select("node", "vector", "home", F.explode(_destinations(shells, cores)).alias("to"), "visits") \
        .select("to.*", "node", "vector", "home", F.when(F.col("to.guest"), F.array().cast("array<int>"))
                .otherwise(F.col("visits")).alias("visits"))
    found = stored(sent.repartition(min(2 * (sum(shells) + sum(cores)), 10_000), "cell", "core", "block")
                   .sortWithinPartitions("cell", "core", "block", "guest")
                   .mapInArrow(_compare(similarity), "node bigint, other bigint, links bigint"), "vector-links")
    in_core = placed.where("core")
    core_size, core_first = (F.get(F.lit(per_cell(True, lambda row, name=name: row[name])), F.col("home"))
                             for name in ("size", "first"))
    counts = found.where("other is null and links > 0").select("node", "links") \
        .union(in_core.select("node", (core_size - 1).cast("bigint")))
    trees = found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")) \
        .union(in_core.select("node", core_first.cast("bigint")))
    return counts, trees


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, column: str = "embedding",
                           name: str = "vec_id") -> DataFrame:
    """Every row as ``document``, its number of links, its group and whether it represents it.

    Two vectors are linked if their cosine is at least ``similarity``.  ``group`` is the smallest
    ``name`` that is reachable by links; the row that has it is ``kept`` (of rows that repeat it, one).
    Vectors that are null, empty or zero, or hold a null, infinite or undefined component, have no
    links, nor have vectors of different lengths.  Rows without a name can be linked; their
    group is null if no row in it has one.  Extra columns stay inside ``document``.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    rows = stored(nested(vectors, node=F.monotonically_increasing_id()), "vectors")
    vector = F.col(f"document.`{column}`")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(finite & F.exists(vector, lambda x: x != 0)).select("node", vector.alias("vector"))
    lengths = [row[0] for row in usable.select(F.size("vector")).distinct().collect()]
    parts = [linked_vectors(usable.where(F.size("vector") == length), similarity) for length in lengths]
    spark = rows.sparkSession
    counts, trees = spark.createDataFrame([], "node bigint, links bigint"), spark.createDataFrame([], "a bigint, b bigint")
    for part in parts:
        counts, trees = counts.union(part[0]), trees.union(part[1])
    links = counts.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = rows.join(links, "node", "left").join(connected_components(trees), "node", "left") \
        .select("document", "node", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    named = F.col(f"document.`{name}`")
    first = F.min(F.struct(named.isNull().alias("unnamed"), named.alias("name"), "node")).alias("first")
    firsts = stored(rooted.groupBy("root").agg(first), "vector-groups")
    return rooted.join(firsts, "root") \
        .select("document", "links", F.col("first.name").alias("group"), (F.col("node") == F.col("first.node")).alias("kept"))


def remove_near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, column: str = "embedding",
                                  name: str = "vec_id") -> DataFrame:
    """One row of each group of near-duplicates, with its own columns."""
    return near_duplicate_vectors(vectors, similarity, column, name).where("kept").select("document.*")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its links at a cosine of 0.95 or more, its group and whether it is kept."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return near_duplicate_vectors(vectors).select(
        "document.vec_id", F.col("links").alias("n_links"), F.col("group").alias("component_id"), "kept")
