"""Groups of nearly equal vectors, found by range search on a robust-pruned graph.

Each vector belongs to the clusters of its nearest centers, so clusters overlap. A graph is built in each: a vector
points to close ones, except where a closer neighbour leads there anyway, and to a few far ones. The neighbour lists
of a vector are united over its clusters. Searches start from the medoid of a cluster, move towards their vector and
then spread through everything near it. What they link forms groups, inside which every pair is compared, so
missed links count too. A sample of vectors is compared with all others; if links are missing, the clusters are
made to overlap more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.groups import linked_groups, runs, stored
from aerolake.llm.vectors import complete, matrix
from aerolake.sources.tables import read_table

SIMILARITY = 0.95
#: Vectors to a center, most centers, and clusters to a vector at first and at most.
CLUSTER_ROWS, CENTERS = 2000, 16_384
OVERLAP, MOST_OVERLAP = 2, 8
#: Near and far candidates for a vector's neighbours, the number kept, and how much farther a detour may be.
NEAR, FAR, DEGREE, ALPHA = 32, 16, 16, 1.2
#: Searches also pass through vectors that are a little too far away.
PASSING = 0.9
BLOCK_ROWS = 4096
AUDITED, LEAST_RECALL = 1024, 0.99

_UNIT = "id long, copies long, unit binary"


def _units(column: pa.Array, size: int) -> np.ndarray:
    """Vectors stored as bytes, one row each."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, size)


def pruned_graph(units: np.ndarray, seed: int = 0) -> np.ndarray:
    """Up to `DEGREE` neighbours of each vector, -1 where there are fewer.

    Of the candidates, nearest first, one is dropped if a kept neighbour is closer to it by the factor `ALPHA`.
    """
    n = len(units)
    near = min(NEAR, n - 1)
    kept = np.full((n, DEGREE), -1)
    far = np.random.default_rng(seed).integers(0, n, (n, FAR))
    single = units.astype(np.float32)
    for low in range(0, n, 256):
        rows = np.arange(low, min(low + 256, n))
        away = 1 - single[rows] @ single.T
        away[np.arange(len(rows)), rows] = 3
        closest = np.argpartition(away, near - 1, axis=1)[:, :near] if near else np.empty((len(rows), 0), np.int64)
        some = np.concatenate([closest, far[rows]], axis=1)
        some = np.take_along_axis(some, np.argsort(np.take_along_axis(away, some, 1), axis=1, kind="stable"), 1)
        distance = np.take_along_axis(away, some, 1)
        open_ = (some != rows[:, None]) & (np.diff(some, axis=1, prepend=-1) != 0)
        points = single[some]
        filled = np.zeros(len(rows), np.int64)
        for at in range(some.shape[1]):
            take = np.flatnonzero(open_[:, at] & (filled < DEGREE))
            kept[rows[take], filled[take]] = some[take, at]
            filled[take] += 1
            between = 1 - np.einsum("ijk,ik->ij", points[take], points[take, at])
            # Distances are squared here, up to a factor, and so is the detour.
            open_[take] &= ALPHA * ALPHA * between > distance[take]
    return kept


def range_search(units: np.ndarray, graph: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in `asked`, found vector) that are similar enough, searched from the medoid and the own vector."""
    n = len(units)
    medoid = int((units @ units.mean(0)).argmax())
    seen = np.zeros(len(asked) * n, dtype=bool)
    best = units[asked] @ units[medoid]
    query = np.tile(np.arange(len(asked)), 2)
    place = np.concatenate([np.full(len(asked), medoid), asked])
    seen[query * n + place] = True
    found = [(query[:len(asked)][best >= SIMILARITY], place[:len(asked)][best >= SIMILARITY])]
    while len(query):
        after = graph[place]
        keys = (query[:, None] * n + after)[after >= 0]
        keys = np.unique(keys[~seen[keys]])
        seen[keys] = True
        query, place = keys // n, keys % n
        close = np.einsum("ij,ij->i", units[asked[query]], units[place])
        found.append((query[close >= SIMILARITY], place[close >= SIMILARITY]))
        onward = (close >= PASSING) | (close > best[query])
        np.maximum.at(best, query, close)
        query, place = query[onward], place[onward]
    return np.concatenate([q for q, _ in found]), np.concatenate([p for _, p in found])


def _spanning(units: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Links that hold together all vectors that the searches link, without listing every pair."""
    label, links = np.arange(len(units)), []
    for low in range(0, len(units), 256):
        asked = np.arange(low, min(low + 256, len(units)))
        query, place = range_search(units, graph, asked)
        order = np.argsort(query, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(query[order])) + 1):
            if len(group):
                members = np.append(place[group], asked[query[group[0]]])
                labels = np.unique(label[members])
                links += [(labels[0], other) for other in labels[1:]]
                label[members] = labels[0]
    return np.array(links, dtype=np.int64).reshape(-1, 2)


def _links(classes: DataFrame, size: int, centers: np.ndarray, overlap: int) -> DataFrame:
    """Links (`a`, `b`) that connect the groups."""
    width = min(overlap, len(centers))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = _units(batch.column("unit"), size) @ centers.T
            nearest = np.argpartition(-close, width - 1, axis=1)[:, :width].ravel()
            rows = np.repeat(np.arange(len(batch)), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest.astype(np.int32)), batch.column("id").take(pa.array(rows)), batch.column("unit").take(pa.array(rows))],
                names=["cluster", "id", "unit"])

    def ordered(table: pa.Table) -> pa.Table:
        return table.sort_by("id")

    def build(table: pa.Table) -> pa.Table:
        table = ordered(table)
        ids = table["id"].to_numpy()
        graph = pruned_graph(_units(table["unit"], size))
        lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum((graph >= 0).sum(1))).astype(np.int32), ids[graph[graph >= 0]])
        return pa.table({"id": ids, "after": lists})

    def search(table: pa.Table) -> pa.Table:
        table = ordered(table)
        ids, units = table["id"].to_numpy(), _units(table["unit"], size)
        after = table["after"].combine_chunks()
        lengths = after.value_lengths().to_numpy()
        targets = after.flatten().to_numpy()
        places = np.minimum(np.searchsorted(ids, targets), len(ids) - 1)
        graph = np.full((len(ids), max(1, lengths.max(initial=0))), -1)
        # Neighbours in other clusters are searched there.
        graph[np.arange(graph.shape[1]) < lengths[:, None]] = np.where(ids[places] == targets, places, -1)
        links = ids[_spanning(units, graph)]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    members = stored(classes.select("id", "unit").mapInArrow(assign, "cluster int, id long, unit binary"), "clusters")
    lists = members.groupBy("cluster").applyInArrow(build, "id long, after array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("after"))).alias("after"))
    return members.join(united, "id").groupBy("cluster").applyInArrow(search, "a long, b long")


def _counted(groups: DataFrame, size: int) -> DataFrame:
    """`id` and `near` (vectors similar enough, itself and its copies included), every pair of a group compared.

    Large groups are cut into blocks, and each pair of blocks is compared on its own.
    """
    sizes = groups.groupBy("group_id").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = groups.join(sizes, "group_id").withColumn("own", own).select("*", every.alias("other"))
    asked = dealt.select(F.xxhash64("group_id", "own", "other").alias("cell"), F.lit(True).alias("asked"), "id", "copies", "unit")
    given = dealt.select(F.xxhash64("group_id", "other", "own").alias("cell"), F.lit(False).alias("asked"), "id", "copies", "unit")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            side = cell["asked"].to_numpy()
            ids, copies, units = cell["id"].to_numpy(), cell["copies"].to_numpy(), _units(cell["unit"], size)
            left, right = np.flatnonzero(side), np.flatnonzero(~side)
            for part in np.array_split(left, len(left) // 512 + 1):
                near = (units[part] @ units[right].T >= SIMILARITY) | (ids[part][:, None] == ids[right])
                yield pa.RecordBatch.from_arrays([pa.array(ids[part]), pa.array(near @ copies[right])], names=["id", "near"])

    return (
        asked.unionAll(given).repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(compare, "id long, near long").groupBy("id").agg(F.sum("near").alias("near"))
    )


def recall(classes: DataFrame, counts: DataFrame, size: int) -> float:
    """The share of links found, over a sample of vectors that is compared with all others."""
    sample = classes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDITED).toArrow()
    ids, units = sample["id"].to_numpy(), _units(sample["unit"], size)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for low in range(0, len(batch), 2048):
                part = batch.slice(low, 2048)
                near = units @ _units(part.column("unit"), size).T >= SIMILARITY
                near |= ids[:, None] == part.column("id").to_numpy()
                total += near @ part.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["id", "true"])

    true = classes.mapInArrow(compare, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    found = true.join(classes.select("id", "copies"), "id").join(counts, "id", "left").agg(
        F.sum(F.coalesce("near", "copies") - 1).alias("found"), F.sum(F.col("true") - 1).alias("true")).first()
    return found["found"] / found["true"] if found["true"] else 1.0


def near_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every `vec_id` with its `embedding`.

    Vectors are linked if their cosine is at least 0.95. `component_id` is the smallest id reachable through links,
    and only that row is `kept`. Null and zero vectors, and those with null, NaN or infinite components, link with
    nothing. Shorter vectors count as padded with zeros. Null ids are left out; repeated rows count once, and of an
    id with several vectors the smallest vector counts. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = stored(rows, "vectors")
    usable = rows.where(complete("embedding") & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are searched once, under their smallest id.
    same = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    shape = usable.agg(F.max(F.size("embedding")).alias("size"), F.count("*").alias("rows")).first()
    size = shape["size"] or 0

    def unit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("embedding"), size)
            values /= np.abs(values).max(axis=1, keepdims=True)
            values /= np.sqrt((values * values).sum(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array([v.tobytes() for v in values], pa.binary())],
                names=["id", "copies", "unit"])

    classes = stored(same.mapInArrow(unit, _UNIT), "classes")
    # Drawn from the vectors themselves, so crowded regions get more centers and clusters stay of similar size.
    wanted = min(CENTERS, shape["rows"] // CLUSTER_ROWS + 1)
    centers = _units(classes.orderBy(F.xxhash64("id"), "id").limit(wanted).toArrow()["unit"], size) if size else np.zeros((0, 0))
    groups, counts = None, None
    overlap = OVERLAP
    while len(centers):
        groups = linked_groups(stored(_links(classes, size, centers, overlap), "links"))
        counts = stored(_counted(classes.join(groups, "id"), size), "counts")
        if overlap >= min(MOST_OVERLAP, len(centers)) or recall(classes, counts, size) >= LEAST_RECALL:
            break
        overlap *= 2
    if groups is None:
        groups = spark.createDataFrame([], "id long, group_id long")
        counts = spark.createDataFrame([], "id long, near long")

    members = usable.join(same.select("embedding", "id", "copies"), "embedding").select("vec_id", "id", "copies")
    linked = members.join(groups, "id", "left").join(counts, "id", "left").select(
        "vec_id", (F.coalesce("near", "copies") - 1).alias("links"), F.coalesce("group_id", "id").alias("group"))
    component = F.coalesce("group", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_vectors(read_table(spark, source_dir, "embeddings"))
