"""Near duplicates among embeddings by NN-descent.

Each vector keeps a short list of its nearest neighbours, at first from random groups of vectors on
one side of the same planes. Rounds then join the neighbours of every vector with each other, as
neighbours of neighbours are often near, until lists hardly improve. Pairs at the threshold or above
link vectors into groups.

A list full of links is too short: links to vectors farther away have no room in it. So vectors with
such lists are searched again, now for neighbours outside their group, which joins groups that belong
together, until no link leads out of a group. Then the links of all grouped vectors are counted over
their whole group, compared in blocks. An audit compares some vectors with all others; where too many
links are missing, the search goes on with longer lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.common import linked_groups, stored

#: Neighbours in a list at first, and first random groupings.
NEIGHBOURS, GROUPINGS = 8, 8
#: Vectors that are compared with each other at a time.
BLOCK = 256
#: Vectors in groups, and as many outside, that an audit compares with all others; and the share of a vector's links that must have been found, on average.
AUDITED, RECALL = 200, 0.98
#: Rounds end when the mean similarity in lists grows by less than this.
GAIN, ROUNDS = 5e-4, 8
#: Stand for the similarity within a group, which is not searched, and for one below all others.
OWN, LEAST = -3.0, -2.0


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by `key` in tables that cut no group, with each group's first row and the end."""
    held, count = [], 0

    def edges(table: pa.Table) -> np.ndarray:
        keys = table.column(key).to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            last = edges(table)[-2]
            if last:
                yield table.slice(0, last), edges(table.slice(0, last))
                held = table.slice(last).to_batches()
                count = table.num_rows - last
    if count:
        table = pa.Table.from_batches(held)
        yield table, edges(table)


def _by_group(df: DataFrame, key: str, work: Callable[[pa.Table, np.ndarray], Iterator[dict]], schema: str) -> DataFrame:
    """Apply `work` to rows brought together and sorted by `key`; groups must be bounded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_groups(batches, key):
            for columns in work(table.combine_chunks(), edges):
                yield pa.RecordBatch.from_pydict(columns)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _blocks(rows: DataFrame, group: str) -> DataFrame:
    """Split groups into blocks of about BLOCK rows by a hash of row and group: adds block and blocks (how many the group has)."""
    sizes = rows.groupBy(group).agg((F.count("*") / BLOCK + 1).cast("long").alias("blocks"))
    return rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("row", group), "blocks"))


def _first_lists(points: DataFrame, size: int, dimension: int, total: int, floor: float, seed: int) -> DataFrame:
    """Neighbours in other groups among vectors on the same side of random planes, for several sets of planes: a, b, near."""
    planes = np.random.default_rng([size, seed]).normal(size=(GROUPINGS, dimension, max(0, int(np.log2(max(1, total / BLOCK))))))

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"))
            for number, normal in enumerate(planes):
                sides = (v @ normal > 0) @ (1 << np.arange(normal.shape[1], dtype=np.int64)) * GROUPINGS + number
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides.astype(np.int64))], names=["row", "component", "v", "side"])

    def nearest(table: pa.Table, edges: np.ndarray) -> Iterator[dict]:
        ids, group, v = table.column("row").to_numpy(), table.column("component").to_numpy(), _matrix(table.column("v").combine_chunks())
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            near = v[a:b] @ v[a:b].T
            near[group[a:b, None] == group[a:b]] = OWN
            count = min(size, b - a - 1)
            if count:
                best = np.argpartition(-near, count - 1, 1)[:, :count]
                found = np.take_along_axis(near, best, 1)
                kept = found > floor
                yield {"a": np.repeat(ids[a:b], kept.sum(1)), "b": ids[a:b][best][kept], "near": found[kept]}

    sided = _blocks(points.select("row", "component", "v").mapInArrow(side, "row long, component long, v array<double>, side long"), "side")
    return _by_group(sided.select("row", "component", "v", F.xxhash64("side", "block").alias("place")), "place", nearest, "a long, b long, near double")


def _best(lists: DataFrame, size: int) -> DataFrame:
    """The `size` nearest of each list, each neighbour once."""
    order = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    once = lists.groupBy("a", "b").agg(F.max("near").alias("near"))
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")


def _closer(lists: DataFrame, points: DataFrame, size: int, floor: float, inner: DataFrame | None) -> DataFrame:
    """Pairs of each vector's neighbours, either way, that are of two groups and nearer than the last in one's list."""
    back = lists.select(F.col("b").alias("pivot"), F.col("a").alias("row"), "near")
    order = Window.partitionBy("pivot").orderBy(F.desc("near"), "row")
    back = back.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).select("pivot", "row")
    members = lists.select(F.col("a").alias("pivot"), F.col("b").alias("row")).union(back)
    if inner is not None:
        members = members.union(inner.select(F.col("a").alias("pivot"), F.col("b").alias("row")).join(members.select("pivot").distinct(), "pivot", "left_semi"))
        members = members.union(members.select("pivot", F.col("pivot").alias("row")))
    last = lists.groupBy(F.col("a").alias("row")).agg(F.when(F.count("*") >= size, F.min("near")).alias("last"))
    known = points.select("row", "component", "v").join(last, "row", "left").fillna(floor, ["last"])

    def pairs(table: pa.Table, edges: np.ndarray) -> Iterator[dict]:
        ids, own, last = (table.column(name).to_numpy() for name in ("row", "component", "last"))
        v = _matrix(table.column("v").combine_chunks())
        sizes, found = np.diff(edges), []
        for n in np.unique(sizes):
            for starts in np.array_split(edges[:-1][sizes == n], 1 + (sizes == n).sum() * n * n // 1_000_000):
                rows = starts[:, None] + np.arange(n)
                near = v[rows] @ v[rows].transpose(0, 2, 1)
                near[own[rows][:, :, None] == own[rows][:, None]] = OWN
                group, x, y = np.nonzero(near > last[rows][:, :, None] + 1e-12)
                found.append((ids[rows[group, x]], ids[rows[group, y]], near[group, x, y]))
        a, b, near = map(np.concatenate, zip(*found, strict=True))
        _, once = np.unique(np.stack([a, b]), axis=1, return_index=True)
        yield {"a": a[once], "b": b[once], "near": near[once]}

    return _by_group(members.distinct().join(known, "row"), "pivot", pairs, "a long, b long, near double")


def _search(points: DataFrame, size: int, dimension: int, floor: float = LEAST, inner: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Lists of each vector's `size` nearest in other groups (column component), if nearer than `floor`: a, b, near.

    `inner` are neighbours within groups, over which the search gets from one vector of a group to the next.
    """
    def state() -> tuple[float, int]:
        return lists.agg(F.coalesce(F.sum(F.col("near") - LEAST), F.lit(0.0)), F.count("*")).first()

    lists = stored(_best(_first_lists(points, size, dimension, points.count(), floor, seed), size))
    before, count = state()
    for _ in range(ROUNDS if count else 0):
        lists = stored(_best(lists.union(_closer(lists, points, size, floor, inner)), size))
        now, count = state()
        if now - before < GAIN * count:
            break
        before = now
    return lists


def _joined(points: DataFrame, lists: DataFrame, groups: DataFrame, size: int, dimension: int, least: float) -> DataFrame:
    """Groups joined where links lead from one to another: node, component.

    Both ends of a link that is in no list have lists full of links, so only such vectors are searched. All in
    such a list are within the threshold's angle, so the way to a link leads over vectors within twice that angle.
    """
    full = lists.groupBy(F.col("a").alias("row")).agg(F.count("*").alias("count"), F.min("near").alias("last")).where((F.col("count") >= size) & (F.col("last") >= least))
    dense = stored(points.select("row", "v").join(full.select("row"), "row"))
    floor, seed = 2 * least**2 - 1 - 1e-9 if least > 0 else LEAST, 0
    while True:
        seed += 1
        placed = stored(dense.join(groups.withColumnRenamed("node", "row"), "row"))
        out = _search(placed, size, dimension, floor, lists, seed).where(F.col("near") >= least)
        group = placed.select("row", "component")
        pairs = out.join(group.toDF("a", "x"), "a").join(group.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
        pairs = stored(pairs)
        if pairs.isEmpty():
            return groups
        larger = linked_groups(pairs).toDF("component", "larger")
        groups = stored(groups.join(larger, "component", "left").select("node", F.coalesce("larger", "component").alias("component")))


def _links(points: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """For each grouped vector the number of others in its group at the threshold or above: row, links.

    A group is cut into blocks; every two blocks meet in one place, so no place holds more than two.
    """
    grouped = _blocks(points.join(groups.withColumnRenamed("node", "row"), "row"), "component")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = grouped.select("row", "v", "copies", "component", "block", other)
    met = met.select("row", "v", "copies", "block", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("place"))

    def count(table: pa.Table, edges: np.ndarray) -> Iterator[dict]:
        ids, copies, block, v = table.column("row").to_numpy(), table.column("copies").to_numpy(), table.column("block").to_numpy(), _matrix(table.column("v").combine_chunks())
        links = np.zeros(len(ids), np.int64)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            near = v[a:b] @ v[a:b].T >= least
            np.fill_diagonal(near, False)
            if (block[a:b] != block[a]).any():
                near &= block[a:b, None] != block[a:b]
            links[a:b] = near @ copies[a:b]
        yield {"row": ids, "links": links}

    return _by_group(met, "place", count, "row long, links long").groupBy("row").agg(F.sum("links").alias("links"))


def _recall(points: DataFrame, groups: DataFrame, links: DataFrame, least: float) -> float:
    """The share of a vector's links that were found, on average over vectors with links.

    About AUDITED vectors in groups, one of a group, and as many outside are compared with all others. So a
    large group counts no more than a small one, and links missed altogether count, too.
    """
    def some(rows: DataFrame) -> tuple[DataFrame, int]:
        count = rows.count()
        return rows.where(F.pmod(F.xxhash64("row", F.lit(9)), F.lit(1_000_000)) < int(1e6 * min(1, AUDITED / max(1, count)))), count

    leaders, grouped = some(groups.where("node = component").select(F.col("node").alias("row")))
    others, alone = some(points.select("row").join(groups.select(F.col("node").alias("row")), "row", "left_anti"))
    drawn = leaders.withColumn("grouped", F.lit(True)).union(others.withColumn("grouped", F.lit(False)))
    chosen = points.select("row", "v").join(drawn, "row").join(links, "row", "left").fillna(0, ["links"]).toPandas()
    if not len(chosen):
        return 1.0
    queries, ids = np.stack(chosen["v"].to_numpy()), chosen["row"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = np.zeros(len(ids), np.int64)
        for batch in batches:
            near = (_matrix(batch.column("v")) @ queries.T >= least) & (batch.column("row").to_numpy()[:, None] != ids)
            true += batch.column("copies").to_numpy() @ near
        yield pa.RecordBatch.from_pydict({"row": ids, "true": true})

    true = points.select("row", "v", "copies").mapInArrow(count, "row long, true long").groupBy("row").agg(F.sum("true").alias("true")).toPandas()
    chosen = chosen.merge(true, on="row")
    inside, outside = chosen[chosen["grouped"] & (chosen["true"] > 0)], chosen[~chosen["grouped"]]
    found = grouped * (inside["links"] / inside["true"]).mean() if len(inside) else 0.0
    missed = alone * (outside["true"] > 0).mean() if len(outside) else 0.0
    return found / (grouped * bool(len(inside)) + missed) if len(inside) or missed else 1.0


def near_duplicates(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of `least` or more: vec_id, n_links, component_id, kept.

    n_links counts the other vectors linked directly, component_id is the smallest vec_id that links reach,
    and kept marks it. Null and zero vectors, and those with a null or non-finite component, link with
    nothing. All vectors must have one length. Equal vectors are searched once, and each row is returned.
    """
    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            vectors = []
            for value in batch.column("embedding").to_pylist():
                x = np.array([np.nan if part is None else part for part in value or []], np.float64)
                size = np.abs(x).max(initial=0)
                x = x / size if np.isfinite(size) and size else x[:0]
                vectors.append((x / np.linalg.norm(x) + 0.0).tolist() if len(x) else None)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + batch.num_rows)), batch.column("vec_id"), pa.array(vectors, pa.list_(pa.float64()))], names=["row", "vec_id", "v"])
            number += batch.num_rows

    rows = stored(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(unit, "row long, vec_id long, v array<double>"))
    points = stored(rows.where("v is not null").groupBy("v").agg(F.min("row").alias("row"), F.count("*").alias("copies")))
    total, dimension = points.agg(F.count("*"), F.max(F.size("v"))).first()
    links = groups = None
    size = NEIGHBOURS
    while total > 1:
        lists = _search(points.withColumn("component", F.col("row")), size, dimension)
        groups = stored(linked_groups(lists.where(F.col("near") >= least).select("a", "b")))
        groups = _joined(points, lists, groups, size, dimension, least)
        links = stored(_links(points, groups, least))
        if size >= total or _recall(points, groups, links, least) >= RECALL:
            break
        size *= 2

    nodes = points.select("v", F.col("row").alias("node"), "copies")
    if groups is None:
        nodes = nodes.select("v", "node", "copies", F.lit(0).alias("links"), F.col("node").alias("component"))
    else:
        nodes = nodes.join(groups, "node", "left").join(links.withColumnRenamed("row", "node"), "node", "left").select("v", "node", "copies", "links", F.coalesce("component", "node").alias("component"))
    placed = stored(rows.join(nodes, "v", "left").select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"), "component"))
    names = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = placed.join(names, "component", "left").select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
    return named.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
