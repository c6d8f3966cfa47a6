"""Near-duplicate embeddings with an inverted multi-index.

A vector is cut in two halves and each half has its own codebook. The product of the two
codebooks is a grid of cells, much finer than one codebook of the same cost, and every
vector is stored in the cell of its two nearest codewords. A search visits cells in the
order of their distance, the sum of two distances that are sorted on their own
(multi-sequence traversal). How many cells are needed is measured: the links of a sample
of vectors are found by brute force over all vectors, and cells are visited until the
target share would be found, counted by link, by vector and by group, so that one large
group can't hide what small ones need. Where the sample has links of few groups, links at
the threshold are made up from it and measured too. What lies in the visited cells is
verified by its exact cosine.

Vectors of different lengths have no cosine. Each length has its own grid, or one cell
when its vectors are few.

Equal vectors are one entry, whatever their number. A cell's vectors are compared in
blocks, and large cells have many blocks in many tasks. Blocks give counts and spanning
links, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.components import spanning_links
from cartflow.llm.text import spread, stored
from cartflow.operators.graph import connected_components

#: Vectors that codebooks are fitted on, and vectors whose links are found by brute force, at most.
FITTED, MEASURED = 1 << 15, 1024

#: Groups whose links are measured, at least; with fewer, made links are measured too.
GROUPS = 256

#: Vectors to a cell on average, and codewords to a half, at most.
CELL, CODEWORDS = 64, 1024

#: Vectors in a block.
BLOCK = 1024


@dataclass(frozen=True)
class Grid:
    """The codebooks of the two halves; ``visits`` is the number of cells that a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    @cached_property
    def steps(self) -> np.ndarray:
        """Pairs of ranks that can be among the nearest ``visits`` cells: those with few pairs before them."""
        ranks = [(i, j) for i in range(len(self.first)) for j in range(min(len(self.second), self.visits // (i + 1)))]
        return np.array(ranks, np.int64)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half to its codewords."""
        half = self.first.shape[1]
        return tuple(
            (part**2).sum(axis=1)[:, None] - 2 * part @ words.T + (words**2).sum(axis=1)
            for part, words in ((vectors[:, :half], self.first), (vectors[:, half:], self.second))
        )

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector the cells to visit, the one that stores it first."""
        a, b = self.distances(vectors)
        order_a, order_b = np.argsort(a, axis=1, kind="stable"), np.argsort(b, axis=1, kind="stable")
        i, j = self.steps.T
        total = np.take_along_axis(a, order_a, 1)[:, i] + np.take_along_axis(b, order_b, 1)[:, j]
        nearest = np.argsort(total, axis=1, kind="stable")[:, : self.visits]
        cell = order_a[:, i] * len(self.second) + order_b[:, j]
        return np.take_along_axis(cell, nearest, 1)

    def ranks(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells a search for each query visits until it reaches the cell given for it."""
        a, b = self.distances(queries)
        word_a, word_b = np.divmod(cells, len(self.second))
        rows = np.arange(len(queries))
        left = (a[rows, word_a] + b[rows, word_b])[:, None] - a + 1e-12
        b = np.sort(b, axis=1)
        return np.array([max(1, np.searchsorted(b[row], left[row], "right").sum()) for row in rows], np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, one in each row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.sqrt((values**2).sum(axis=1))[:, None]


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows whose vector has a cosine with others.

    Left out are vectors that are NULL, empty, zero, or hold a NULL or non-finite component.
    """
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))


def made_links(points: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors whose cosine is ``threshold``: one of each group in ``points``, and it moved towards another."""
    near = points @ points.T >= threshold
    np.fill_diagonal(near, True)
    points = points[near.argmax(axis=1) == np.arange(len(points))]
    others = np.roll(points, 1, axis=0)
    aside = others - (others * points).sum(axis=1)[:, None] * points
    length = np.sqrt((aside**2).sum(axis=1))
    points, aside = points[length > 1e-6], aside[length > 1e-6] / length[length > 1e-6][:, None]
    return points, threshold * points + max(0.0, 1 - threshold**2) ** 0.5 * aside


def fit_grid(entries: DataFrame, threshold: float, recall: float, seed: int, least_visits: int = 8) -> Grid:
    """Codebooks from up to ``FITTED`` vectors, and the visits that reach ``recall`` for up to ``MEASURED`` of them."""
    n = entries.count()
    words = int(min(CODEWORDS, max(2, round((n / CELL) ** 0.5))))
    sample = entries.orderBy(F.xxhash64("vector"), "entry").select("entry", "vector").limit(FITTED)
    sample = stored(entries.sparkSession, sample, "codebook-sample")
    unit = F.transform("vector", lambda x: x / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, y: total + y * y)))
    half = F.ceil(F.size("vector") / 2).cast("int")
    books = []
    for start, size in ((F.lit(1), half), (half + 1, F.size("vector"))):
        part = sample.select(array_to_vector(F.slice(unit, start, size)).alias("features"))
        model = KMeans(k=words, maxIter=8, seed=seed).fit(part)
        books.append(np.array(model.clusterCenters()).reshape(len(model.clusterCenters()), -1))
    grid = Grid(books[0], books[1], 1)
    queries = sample.limit(MEASURED).toArrow().combine_chunks()
    keys, points = queries.column("entry").to_numpy(), _matrix(queries.column("vector").combine_chunks())
    sent = entries.sparkSession.sparkContext.broadcast((grid, keys, points))

    def linked_cells(batches):
        grid, keys, points = sent.value
        for batch in batches:
            own, entry = _matrix(batch.column(1)), batch.column(0).to_numpy()
            row, query = np.nonzero((own @ points.T >= threshold) & (entry[:, None] != keys[None, :]))
            linked, at = np.unique(row, return_inverse=True)
            cells = grid.nearest_cells(own[linked])[at, 0]
            found, times = np.unique(np.stack([query, cells]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(times)], ["query", "cell", "n"])

    def rank_cells(batches):
        grid, _, points = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 12):
                query, cell, n = batch.slice(at, 1 << 12).columns
                rank = grid.ranks(points[query.to_numpy()], cell.to_numpy())
                yield pa.RecordBatch.from_arrays([query, pa.array(rank), n], ["query", "rank", "n"])

    found = entries.select("entry", "vector").mapInArrow(linked_cells, "query long, cell long, n long")
    found = found.groupBy("query", "cell").agg(F.sum("n").alias("n")).mapInArrow(rank_cells, "query long, rank long, n long")
    found = found.withColumn("links", F.sum("n").over(Window.partitionBy("query")))
    # a link counts 1, then 1 / links for each vector to count alike, then 1 / links**2 for each group
    weights = [F.sum(F.col("n") / F.pow("links", F.lit(power))) for power in range(3)]
    shares = np.array(sorted(found.groupBy("rank").agg(*weights).collect()), float).reshape(-1, 4)  # at most one row per cell
    measured = [(shares[:, 0], shares[:, column]) for column in (1, 2, 3)] if len(shares) else []
    if shares[:, 3].sum() < GROUPS:
        one, other = made_links(points, threshold)
        if len(one):
            # either search finds the link
            ranks = np.minimum(*(grid.ranks(a, grid.nearest_cells(b)[:, 0]) for a, b in ((one, other), (other, one))))
            measured.append((np.sort(ranks), np.ones(len(ranks))))
    visits = least_visits
    for ranks, weight in measured:
        reached = np.cumsum(weight)
        visits = max(visits, int(ranks[np.searchsorted(reached, recall * reached[-1])]))
    return Grid(grid.first, grid.second, min(visits, len(grid.first) * len(grid.second)))


def fit_grids(entries: DataFrame, threshold: float, recall: float, seed: int) -> dict[int, Grid]:
    """The grid of each vector length; up to ``BLOCK`` vectors, or those of one component, are in one cell."""
    grids = {}
    for length, n in entries.groupBy(F.size("vector")).count().collect():
        if n > BLOCK and length > 1:
            grids[length] = fit_grid(entries.where(F.size("vector") == length), threshold, recall, seed)
        else:
            grids[length] = Grid(np.zeros((1, (length + 1) // 2)), np.zeros((1, length // 2)), 1)
    return grids


def _blocks(placed: DataFrame) -> DataFrame:
    """``(home, searchers, stock)``: what to compare, with about ``BLOCK`` vectors on either side.

    A cell's searchers are counted apart from its stock: a crowd next door can visit a cell that stores little.
    """
    sizes = placed.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    crowds = placed.select(F.explode("cells").alias("home")).groupBy("home").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("groups"))
    sizes = sizes.join(crowds, "home")
    member = F.struct("entry", "copies", "cells", "vector")
    stock = placed.join(sizes, "home").withColumn("slice", F.pmod(F.hash("entry"), "slices"))
    stock = stock.groupBy("home", "slice").agg(F.collect_list(member).alias("stock"))
    visits = placed.select("entry", "copies", "vector", F.col("home").alias("from"), F.explode("cells").alias("home")).join(sizes, "home")
    visits = visits.withColumn("group", F.pmod(F.hash("entry"), "groups")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    visits = visits.groupBy("home", "slice", "group").agg(F.collect_list(F.struct("entry", "copies", "from", "vector")).alias("searchers"))
    return visits.join(stock, ["home", "slice"]).select("home", "searchers", "stock")


def _links(entries: DataFrame, grids: dict[int, Grid], threshold: float) -> DataFrame:
    """``(src, dst, n)``: spanning links with n = 0, and parts of ``src``'s number of links with dst = src."""
    sent = entries.sparkSession.sparkContext.broadcast(grids)

    def place(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2)).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                cells = sent.value[length].nearest_cells(_matrix(part.column(2))) + (length << 32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(cells.tolist(), pa.list_(pa.int64()))], ["entry", "copies", "vector", "cells"]
                )

    placed = spread(entries.select("entry", "copies", "vector")).mapInArrow(place, "entry long, copies long, vector array<double>, cells array<long>")
    placed = stored(entries.sparkSession, placed, "placed-vectors").withColumn("home", F.get("cells", F.lit(0)))
    pairs = _blocks(placed)

    def verify(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                searchers, stock = (batch.column(k).slice(row, 1).flatten() for k in (1, 2))
                a, b = (side.field(0).to_numpy() for side in (searchers, stock))
                x, y = _matrix(searchers.field(3)), _matrix(stock.field(3))
                i, j = np.nonzero((x @ y.T >= threshold) & (a[:, None] != b[None, :]))
                if not len(i):
                    continue
                # the vector that is found counts the link too, unless its own search visits the searcher's cell
                cells = stock.field(2).flatten().to_numpy().reshape(len(b), -1)
                one_way = ~(cells[j] == searchers.field(2).to_numpy()[i][:, None]).any(axis=1)
                counted = np.concatenate([a[i], b[j][one_way]])
                copies = np.concatenate([stock.field(1).to_numpy()[j], searchers.field(1).to_numpy()[i][one_way]])
                entry, at = np.unique(counted, return_inverse=True)
                n = np.bincount(at, copies).astype(np.int64)
                src, dst = spanning_links(a[i], b[j])
                columns = np.concatenate([entry, src]), np.concatenate([entry, dst]), np.concatenate([n, np.zeros(len(src), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["src", "dst", "n"])

    return pairs.mapInArrow(verify, "src long, dst long, n long")


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 11,
) -> DataFrame:
    """``(id, n_links, component_id, kept)``: links of every vector with a cosine of at least ``threshold``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the vector with that id. Every reported link
    is exact; ``recall`` is the share of links that the search must find, in all and on
    average over vectors and groups. Vectors without
    a cosine (see :func:`usable_vectors`) link with nothing. Rows with the same vector link
    with each other, also if they have the same id.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_column, vector_column)
    entries = usable.groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    entries = stored(spark, entries.withColumn("entry", F.monotonically_increasing_id()), "distinct-vectors")
    if entries.isEmpty():
        alone = {"n_links": F.lit(0).cast("long"), "component_id": F.col(id_column), "kept": F.col(id_column).isNotNull()}
        return vectors.select(id_column).withColumns(alone)
    found = stored(spark, _links(entries, fit_grids(entries, threshold, recall, seed), threshold), "vector-links")
    n_links = found.where("src = dst").groupBy(F.col("src").alias("entry")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("src <> dst")).withColumnRenamed("vertex", "entry")
    entries = entries.join(n_links, "entry", "left").join(groups, "entry", "left")
    entries = entries.withColumn("group", F.coalesce("component", "entry"))
    named = entries.groupBy("group").agg(F.min("first").alias("component_id"))
    entries = entries.join(named, "group").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    rows = vectors.select(F.col(id_column), F.transform(vector_column, lambda x: x.cast("double")).alias("vector"))
    rows = rows.withColumn("vector", F.coalesce("vector", F.array().cast("array<double>"))).join(entries, "vector", "left")
    component = F.coalesce("component_id", id_column)
    return rows.select(
        id_column,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col(id_column) == component, F.lit(False)).alias("kept"),
    )
