"""Near-duplicate vectors by a forest of random-projection trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import mix64, stage
from farebox.llm.components import connected_components

SIMILARITY = 0.98
TREES = 8
LEAF_ROWS = 512
SPILL = 0.02
TILE_ROWS = 1_500


def _signs(nodes: np.ndarray, size: int) -> np.ndarray:
    """Each node's random direction: a row of +1 and -1, the same wherever it is made."""
    words = [mix64(nodes + np.uint64(0x9E3779B97F4A7C15) * np.uint64(i + 1)) for i in range(-(-size // 64))]
    bits = np.unpackbits(np.stack(words, axis=1).view(np.uint8), axis=1)[:, :size]
    return bits.astype(np.float64) * 2 - 1


def leaves(units: np.ndarray, centre: np.ndarray, tree: int, depth: int, spill: float = SPILL) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) of unit vectors in one tree.

    Every node splits at the centre along its own random direction. A vector
    within ``spill`` of the split goes to both sides.
    """
    rows = np.arange(len(units))
    nodes = mix64(np.full(len(units), tree + 1, np.uint64))
    for _ in range(depth):
        along = ((units[rows] - centre) * _signs(nodes, units.shape[1])).sum(axis=1) / np.sqrt(units.shape[1])
        low, high = along <= spill, along >= -spill
        rows, nodes = np.r_[rows[low], rows[high]], np.r_[mix64(nodes[low] ^ np.uint64(1)), mix64(nodes[high] ^ np.uint64(2))]
    return rows, nodes


def _units(column: pa.Array) -> np.ndarray:
    values = np.array(column.to_pylist(), np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a label whose vector is finite, complete and not zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0)
    return vectors.where("vec_id is not null and label is not null and embedding is not null").where(good)


def _plant(forest: int, depth: int, centres: dict[int, np.ndarray]):
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 2_000) for i in range(0, batch.num_rows, 2_000)):
                sizes = np.array([len(v) for v in part["embedding"]])
                for size in np.unique(sizes):
                    own = part.filter(pa.array(sizes == size))
                    units = _units(own["embedding"])
                    placed = [leaves(units, centres[int(size)], tree, depth) for tree in range(forest)]
                    rows, nodes = (np.concatenate(x) for x in zip(*placed))
                    order = np.lexsort((nodes, rows))
                    rows, nodes = rows[order], nodes[order].view(np.int64)
                    bounds = np.searchsorted(rows, np.arange(own.num_rows + 1)).astype(np.int32)
                    yield own.append_column("leaves", pa.ListArray.from_arrays(bounds, nodes))

    return run


def _compare(similarity: float):
    """Links within one leaf, or between two tiles of a crowded one."""

    def run(key, table):
        leaf, _, _, first, second = (k.as_py() for k in key)
        units, ids, copies = _units(table["embedding"]), table["vec_id"].to_numpy(), table["copies"].to_numpy()
        linked = units @ units.T >= similarity
        np.fill_diagonal(linked, False)
        if first != second:
            tile = table["tile"].to_numpy()
            linked &= tile[:, None] != tile[None, :]
        any_link = np.flatnonzero(linked.any(axis=1))
        linked, ids, copies = linked[np.ix_(any_link, any_link)], ids[any_link], copies[any_link]
        # A pair that meets in several leaves counts in the one with the smallest number.
        lists = [[x for x in own if x < leaf] for own in table["leaves"].take(pa.array(any_link)).to_pylist()]
        number = {x: i for i, x in enumerate({x for own in lists for x in own})}
        member = np.zeros((len(ids), len(number)), np.float32)
        for row, own in enumerate(lists):
            member[row, [number[x] for x in own]] = 1
        counted = linked & (member @ member.T == 0)
        root = np.arange(len(ids))
        while len(ids):
            least = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pa.table({"vec_id": ids, "links": (counted @ copies).astype(np.int64), "root": ids[root]})

    return run


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector with an id.

    Vectors with equal labels and a cosine of at least ``similarity`` link,
    where a tree puts them in one leaf. Rows without a label, and null, zero,
    incomplete or non-finite vectors, link with nothing. Vectors of different
    lengths never meet. Equal vectors of a label are compared as one.

    Nodes are made from random numbers alone, so trees need no shared index and
    any row finds its leaves by itself; the depth grows with the table. Leaves
    larger than a tile are compared tile by tile in separate tasks. Only counts
    and one edge for each vector and leaf come out of a comparison.
    """
    ids = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    usable = usable_vectors(ids)
    distinct = stage(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    sample = distinct.select(F.size("embedding").alias("size"), F.posexplode("embedding")).groupBy("size", "pos").agg(F.avg(F.col("col")).alias("mean"), F.count("*").alias("rows"))
    norms = {r["size"]: r["norm"] for r in distinct.groupBy(F.size("embedding").alias("size")).agg(F.avg(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).alias("norm")).collect()}
    means = sample.orderBy("size", "pos").collect()
    centres = {size: np.array([r["mean"] for r in means if r["size"] == size]) / norm for size, norm in norms.items()}
    total = max([r["rows"] for r in means if r["pos"] == 0], default=0)
    depth = max(0, int(np.ceil(np.log2(max(1, total) / leaf_rows))))

    planted = distinct.mapInArrow(_plant(trees, depth, centres), f"label {dict(distinct.dtypes)['label']}, embedding array<double>, vec_id long, copies long, leaves array<long>")
    spread = planted.select("*", F.size("embedding").alias("size"), F.explode("leaves").alias("leaf"))
    place = ["leaf", "label", "size"]
    crowded = stage(spread.groupBy(*place).count().where(F.col("count") > TILE_ROWS).withColumn("tiles", F.ceil(F.col("count") / TILE_ROWS).cast("long")).drop("count"), "crowded-leaves")
    tiled = spread.join(crowded, place, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    tiled = tiled.withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")})
    links = stage(tiled.groupBy(*place, "first", "second").applyInArrow(_compare(similarity), "vec_id long, links long, root long"), "vector-links")

    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left")
    groups = groups.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    found = usable.join(groups, ["label", "embedding"]).select(F.col("vec_id").alias("found_id"), "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return ids.join(found, ids["vec_id"] == found["found_id"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
