"""Hard negatives for contrastive training, mined by a secondary sort.

Anchors and vectors meet in blocks. Each block passes on only those scores that can matter: its best rows of an
anchor's own label, then, once the positives are known, its best rows of other labels under each of them. These
scores are keyed by anchor, descending score and id, and sorted during the shuffle. One pass over the sorted
stream opens a window at each positive and fills all open windows as the negatives come by.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.groups import stored
from aerolake.llm.vectors import complete, unpack, vector_blocks, whole_products

SCALE = 256
BLOCK_ROWS, ANCHOR_ROWS = 8192, 512
POSITIVES = NEGATIVES = 5
#: A negative scores at least this share (in percent) of its positive, and no more than the positive.
LEAST_SHARE = 80

_SCORES = "anchor_id long, vec_id long, score long"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id."""
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


def _under_positives(scores: np.ndarray, ids: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Places of the rows that are among the first negatives of some positive."""
    near = np.flatnonzero((scores <= positives.max()) & (100 * scores >= LEAST_SHARE * positives.min()))
    near = near[np.lexsort((ids[near], -scores[near]))]
    falling, taken = -scores[near], np.zeros(len(near), dtype=bool)
    for positive in np.unique(positives):
        start = np.searchsorted(falling, -positive)
        first = slice(start, start + NEGATIVES)
        taken[first] |= 100 * scores[near[first]] >= LEAST_SHARE * positive
    return near[taken]


def _scores(pairs: DataFrame, size: int) -> DataFrame:
    """What each block of vectors adds for each block of anchors: positives, or negatives where positives are given."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                anchors, own, wanted = unpack(batch, row, size, "anchor_")
                ids, labels, vectors = unpack(batch, row, size)
                given = None
                if "positives" in batch.schema.names:
                    found = batch.column("positives")[row].values
                    given = found.field("anchor_id").to_numpy(), found.field("score").to_numpy()
                products = whole_products(wanted, vectors)
                for anchor, label, scores in zip(anchors, own, products, strict=True):
                    if given is None:
                        kept = np.flatnonzero((labels == label) & (ids != anchor))
                    else:
                        positives = given[1][given[0] == anchor]
                        kept = np.flatnonzero(labels != label) if len(positives) else []
                    if not len(kept):
                        continue
                    scores = scores[kept].astype(np.int64)
                    best = (_best(scores, ids[kept], POSITIVES) if given is None
                            else _under_positives(scores, ids[kept], positives))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), anchor)), pa.array(ids[kept][best]), pa.array(scores[best])],
                        names=["anchor_id", "vec_id", "score"])

    return pairs.mapInArrow(score, _SCORES)


def paired(anchors: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Every block of anchors beside every block of vectors.

    Spark takes the anchors for as small as their file, though each is repeated for every block, so both sides are
    shuffled: collected for a broadcast, the copies would outgrow the driver.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    return anchors.select("*", every).join(blocks.hint("merge"), "block")


def fill_windows(ordered: Iterable[tuple[tuple[int, int, int, int], None]]) -> Iterator[tuple]:
    """Mined rows from keys (anchor, -score, 0 for a positive or 1 for a negative, id) in ascending order."""
    current, windows = None, []
    for (anchor, falling, negative, vec_id), _ in ordered:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([vec_id, -falling, 0])
            continue
        # Scores only fall, so a window that is full or out of reach stays closed.
        windows = [w for w in windows if w[2] < NEGATIVES and LEAST_SHARE * w[1] <= -100 * falling]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], vec_id, window[1], -falling


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to five negatives for each of an anchor's five nearest rows of its own label.

    `vectors` has `vec_id`, a whole-number `label` and `embedding`; components count as floor(256 * x) and scores
    are integer inner products. A negative has another label and scores between 80 % and 100 % of the positive.
    Higher scores come first, ties go to the smaller id. Rows with a null id or label, or an incomplete vector,
    take no part; repeated ids count once; shorter vectors are padded with zeros. An anchor without positives or
    without negatives in reach has no rows, and an empty table gives none.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete("embedding"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"),
                      F.max(F.size("embedding")).alias("size")).first()
    size = counts["size"] or 0
    n_blocks, n_anchors = counts["rows"] // BLOCK_ROWS + 1, counts["anchors"] // ANCHOR_ROWS + 1

    def whole(rows: np.ndarray) -> np.ndarray:
        return np.floor(rows * SCALE)

    blocks = stored(vector_blocks(rows, size, n_blocks, whole), "vectors")
    anchors = stored(vector_blocks(rows.where(is_anchor), size, n_anchors, whole), "anchors").select(
        F.col("block").alias("anchor_block"), *(F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors")))

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = stored(
        _scores(paired(anchors, blocks, n_blocks), size)
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= POSITIVES).drop("rank"), "positives")
    per_block = positives.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(n_anchors)).cast("int").alias("anchor_block")).agg(
        F.collect_list(F.struct("anchor_id", "score")).alias("positives"))
    negatives = _scores(paired(anchors.join(per_block, "anchor_block"), blocks, n_blocks), size)

    keyed = positives.withColumn("negative", F.lit(0)).unionAll(negatives.withColumn("negative", F.lit(1)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.rdd.map(lambda r: ((r.anchor_id, -r.score, r.negative, r.vec_id), None)).repartitionAndSortWithinPartitions(
        tasks, lambda key: hash((key[0], 0)))
    return spark.createDataFrame(ordered.mapPartitions(fill_windows), _MINED, verifySchema=False)
