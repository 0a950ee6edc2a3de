"""Near-duplicate embeddings found through collisions of random projections.

Every vector is projected onto many random directions. In 64 dimensions the window
of one direction still holds about half of all unrelated vectors, so a few
directions at a time are combined into a table whose cells hold few. Vectors that
meet in one cell collide; the number of tables is calibrated so that a pair at the
similarity bound collides at least once with the wanted recall. Colliding pairs are
verified by their exact cosine and counted at their first collision.

Equal vectors are handled once, with their number. A cell with many vectors is cut
into blocks that are compared pairwise in separate tasks. Links are only counted and
reduced to a spanning set of each cell, never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import shuffle_partitions, stored

SIMILARITY = 0.9
#: Chance that a pair exactly at the bound is found; closer pairs are missed far more rarely.
RECALL = 0.998
#: Vectors that a cell should hold on average, and at most within one comparison.
CELL_VECTORS, BLOCK_VECTORS = 64, 1000


def tables_needed(vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """Directions combined per table, and tables, for this number of vectors."""
    directions = max(6, round(math.log2(max(vectors, 1) / CELL_VECTORS)))
    collide = (1 - math.acos(similarity) / math.pi) ** directions
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - collide))


def _cells(vectors: np.ndarray, directions: int, tables: int) -> np.ndarray:
    """Cell number of each vector in each table."""
    axes = np.random.default_rng([vectors.shape[1], 7]).standard_normal((vectors.shape[1], directions * tables))
    side = (vectors @ axes > 0).reshape(len(vectors), tables, directions)
    return side @ (1 << np.arange(directions))


def _unit(rows: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _placed(directions: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                rows = [np.array(v, np.float64) for v in batch.column("embedding").to_pylist()]
                # A common factor changes no cosine and keeps squares from over- or underflowing.
                raw = [(v / np.abs(v).max()).tobytes() for v in rows]
                sizes = np.array([len(r) for r in raw])
                for size in np.unique(sizes):
                    chosen = np.flatnonzero(sizes == size)
                    cells = _cells(_unit([raw[i] for i in chosen]), directions, tables)
                    some = batch.take(pa.array(np.repeat(chosen, tables)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.tile(np.arange(tables, dtype=np.int32), len(chosen))), pa.array(cells.ravel()), pa.array([int(size)] * len(some), pa.int32()),
                         some.column("node"), some.column("copies"), pa.array([raw[i] for i in np.repeat(chosen, tables)], pa.binary())],
                        ["turn", "cell", "width", "node", "copies", "vector"])
    return run


def _linked(directions: int, tables: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        keys = np.stack([table.column(n).to_numpy().astype(np.int64) for n in ("turn", "cell", "width", "low", "high")])
        order = np.lexsort(keys)
        cuts = np.flatnonzero((np.diff(keys[:, order], axis=1) != 0).any(axis=0)) + 1
        nodes, copies, blocks = (table.column(n).to_numpy() for n in ("node", "copies", "block"))
        # Taking rows from a column of many chunks would copy all of it each time.
        vectors = table.column("vector").cast(pa.large_binary()).combine_chunks()
        found: list[tuple] = []
        for group in np.split(order, cuts):
            if len(group) < 2:
                continue
            turn, _, _, low, high = keys[:, group[0]]
            unit = _unit(vectors.take(pa.array(group)).to_pylist())
            near = unit @ unit.T >= similarity
            np.fill_diagonal(near, False)
            if low != high:  # pairs within a block are compared elsewhere
                near &= blocks[group][:, None] != blocks[group][None, :]
            some = np.flatnonzero(near.any(axis=1))
            if not len(some):
                continue
            near, group = near[np.ix_(some, some)], group[some]
            cells = _cells(unit[some], directions, tables)
            fresh = near.copy()
            for earlier in range(turn):
                fresh &= cells[:, earlier][:, None] != cells[:, earlier][None, :]
            found.append((nodes[group], nodes[group][_roots(near)], fresh @ copies[group]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "links"])
    return run


def _roots(near: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each position of a link matrix."""
    label = np.arange(len(near))
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], len(near)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def embedding_components(embeddings: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings(vec_id, embedding)``.

    Vectors link when their cosine is at least ``similarity``. Null, empty and zero
    vectors and those with a null, NaN or infinite component link with nothing;
    vectors of different lengths do not link. ``component_id`` is the smallest vec_id
    reachable; ``kept`` marks that row. A row without vec_id counts as a link of others.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    named = stored(rows.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("node"), F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    distinct = stored(named.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "distinct")

    directions, tables = tables_needed(distinct.count(), similarity, recall)
    placed = distinct.mapInArrow(_placed(directions, tables), "turn int, cell long, width int, node long, copies long, vector binary")
    sizes = placed.groupBy("turn", "cell", "width").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")).where("blocks > 1")
    blocked = placed.join(sizes, ["turn", "cell", "width"], "left").withColumn("block", F.coalesce(F.pmod("node", "blocks"), F.lit(0)))
    spread = (blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other"))
    links = stored(spread.repartition(shuffle_partitions(rows), "turn", "cell", "low", "high")
                   .mapInArrow(_linked(directions, tables, similarity), "a long, b long, links long"), "links")

    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("a <> b").select("a", "b"))
    member = (distinct.select("node", "copies").join(counts.withColumnRenamed("a", "node"), "node", "left")
              .join(groups.withColumnRenamed("id", "node"), "node", "left")
              .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    placed_rows = named.select("vec_id", "node").join(member, "node", "left")
    smallest = placed_rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return placed_rows.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal vectors of the embeddings table."""
    return embedding_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
