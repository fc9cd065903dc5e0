"""Hard negatives for contrastive training, found through angles to reference directions.

A hard negative of an anchor and one of its positives is a vector of another label
that scores a little below the positive. Every vector's angles to a few reference
directions are stored with it. By the triangle inequality they bound the angle
between any two vectors, and with both norms the inner product. Vectors in similar
directions lie together, so one bound serves a whole group of them, and only the
groups whose bounds reach into the wanted range of scores are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import stored
from adpulse.session import job_dir

SCALE = 256
REFERENCES = 16
# Vectors bounded together.
GROUP = 128
# Components of the anchors that are compared in one pass over the vectors (8 MB).
BLOCK_COMPONENTS = 1 << 20
# Angles from arc cosines are off by less.
ANGLE_ERROR = 1e-6
NONE = np.iinfo(np.int64).min
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def labelled_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id, label and ``v``, each component x as floor(256 * x).

    Rows without an id or a label, and vectors that are null, empty or hold a null
    or non-finite component, are left out. Of rows that share a vec_id the one with
    the smallest label, then the smallest vector, counts.
    """
    wide = F.transform(vector, lambda x: x.cast("double"))
    whole = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & F.coalesce(whole, F.lit(False)))
        .select(F.col("vec_id").cast("long"), F.struct("label", F.transform(wide, lambda x: F.floor(x * SCALE)).alias("v")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle between every vector and every reference; a zero vector is at a right angle to all."""
    norms = np.outer(np.linalg.norm(vectors, axis=1), np.linalg.norm(references, axis=1))
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1), -1, 1))


def measured(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their length (size), angles and place, stored with similar directions side by side.

    The references are a few vectors of each length, chosen by the hash of their id.
    """
    sized = stored(vectors.withColumn("size", F.size("v")), "labelled-vectors")
    chosen = sized.withColumn("n", F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id"))).where(F.col("n") <= REFERENCES)
    references = {}
    for row in chosen.select("size", "v").collect():  # REFERENCES rows for each length
        references.setdefault(row["size"], []).append(row["v"])
    references = {size: np.array(rows, np.float64) for size, rows in references.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                found = angles(_matrix(rows.column("v"), size), references[int(size)])
                nearest = found.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(list(found), pa.list_(pa.float64())), pa.array(nearest, pa.int64()), pa.array(found[np.arange(len(found)), nearest])],
                    [*rows.schema.names, "angles", "cell", "angle"],
                )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sized.schema)
    placed = sized.mapInArrow(measure, f"{kinds}, angles array<double>, cell bigint, angle double")
    order = ["size", "cell", "angle", "vec_id"]
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order), "measured-vectors")


class Anchors:
    """The anchors of one length in a block: ids, labels, exact vectors and angles."""

    def __init__(self, rows: pa.Table, size: int):
        rows = rows.combine_chunks()
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["v"].combine_chunks(), size)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.angles = _matrix(rows["angles"].combine_chunks(), len(rows["angles"][0]))


def score_bounds(anchors: Anchors, group_angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with any vector of a group."""
    low, high = group_angles.min(axis=0), group_angles.max(axis=0)
    least = np.maximum(anchors.angles - high, low - anchors.angles).max(axis=1) - ANGLE_ERROR
    most = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1) + ANGLE_ERROR
    near, far = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
    upper = anchors.norms * np.where(near > 0, norms.max(), norms.min()) * near
    lower = anchors.norms * np.where(far > 0, norms.min(), norms.max()) * far
    slack = 1 + 1e-9 * anchors.norms * norms.max()
    return np.floor(lower - slack), np.ceil(upper + slack)


def exact_scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Integer inner products. Doubles hold them exactly while no norm product passes 2**53."""
    if largest < 2.0**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_in_windows(batches: Iterator[pa.RecordBatch], anchors: dict[int, Anchors], windows: dict[int, tuple[np.ndarray, np.ndarray]], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The ``k`` best vectors for every anchor and window of scores, among those of a partition.

    ``windows`` has the lowest and highest score of each (anchor, window). An
    anchor meets vectors of its own label, or only those of other labels.
    """
    best = {size: (np.full((*low.shape, k), NONE), np.zeros((*low.shape, k), np.int64)) for size, (low, _) in windows.items()}
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            if size not in anchors:
                continue
            own, (low, high), (scores, ids) = anchors[size], windows[size], best[size]
            rows = batch.filter(pa.array(sizes == size))
            vectors, every_id, labels = _matrix(rows.column("v"), size), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(zero_copy_only=False)
            every_angle, norms = _matrix(rows.column("angles"), own.angles.shape[1]), np.linalg.norm(vectors, axis=1)
            if own.norms.max() * norms.max() >= 2.0**63:
                raise OverflowError("inner products of these vectors do not fit into 64 bits")
            for at in range(0, len(vectors), GROUP):
                part = slice(at, at + GROUP)
                lower, upper = score_bounds(own, every_angle[part], norms[part])
                floor = np.maximum(low, scores[:, :, -1])
                reach = np.flatnonzero(((lower[:, None] <= high) & (upper[:, None] >= floor)).any(axis=1))
                if not len(reach):
                    continue
                found = exact_scores(own.vectors[reach], vectors[part], own.norms.max() * norms[part].max())
                fits = (own.labels[reach, None] == labels[part]) == same_label
                fits &= own.ids[reach, None] != every_id[part]
                for w in range(low.shape[1]):
                    inside = fits & (found >= floor[reach, w, None]) & (found <= high[reach, w, None])
                    better = np.flatnonzero(inside.any(axis=1))
                    if len(better):
                        to = reach[better]
                        all_scores = np.concatenate([scores[to, w], np.where(inside[better], found[better], NONE)], axis=1)
                        all_ids = np.concatenate([ids[to, w], np.broadcast_to(every_id[part], (len(to), len(every_id[part])))], axis=1)
                        # Scores above NONE can be negated; equal ones go to the smaller id.
                        order = np.lexsort((all_ids, -np.maximum(all_scores, NONE + 1)), axis=-1)[:, :k]
                        scores[to, w], ids[to, w] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
    for size, (scores, ids) in best.items():
        anchor, window, place = np.nonzero(scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[size].ids[anchor]), pa.array(window), pa.array(ids[anchor, window, place]), pa.array(scores[anchor, window, place])],
            ["anchor_id", "window", "vec_id", "score"],
        )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """Vectors of other labels that score a little below an anchor's positives.

    ``vectors`` comes from :func:`labelled_vectors`, scores are integer inner
    products, and equal ones go to the smaller vec_id. An anchor's positives are
    the ``positives`` best other vectors of its label. For each, the ``negatives``
    best vectors of other labels are returned whose score lies between
    ``low_percent`` and ``high_percent`` of the positive's. Fewer are returned if
    there are fewer, none for an anchor alone in its label. Only vectors of the
    same length are compared. Scores beyond 64 bits raise an error.

    The anchors are compared in blocks of bounded size, each with all vectors
    where those lie, so the vectors are never copied or moved for a block.
    """
    spark = vectors.sparkSession
    table = measured(vectors)
    asked = stored(table.where(is_anchor).select("vec_id", "label", "v", "size", "angles"), "anchors")
    components = asked.agg(F.sum("size")).first()[0] or 0
    blocks = -(-components // BLOCK_COMPONENTS)
    folders = []

    def search(anchors, windows, k, same_label):
        shared = spark.sparkContext.broadcast((anchors, windows))
        found = table.select("vec_id", "label", "v", "size", "angles").mapInArrow(
            lambda batches: best_in_windows(batches, *shared.value, k, same_label), "anchor_id bigint, window bigint, vec_id bigint, score bigint"
        )
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        sizes = rows["size"].to_numpy()
        anchors = {int(size): Anchors(rows.filter(pa.array(sizes == size)), size) for size in np.unique(sizes)}
        every = {size: (np.full((len(own.ids), 1), NONE + 1), np.full((len(own.ids), 1), np.iinfo(np.int64).max)) for size, own in anchors.items()}
        best = stored(search(anchors, every, positives, True).select("anchor_id", F.col("rank").alias("place"), "vec_id", "score"), "positives")
        known = best.toPandas()  # at most ``positives`` rows for each anchor of the block
        windows = {}
        for size, own in anchors.items():
            # Without a positive the window stays empty.
            low, high = np.ones((2, len(own.ids), positives), np.int64) * np.array([1, 0])[:, None, None]
            order = np.argsort(own.ids)
            at = np.searchsorted(own.ids, known["anchor_id"], sorter=order).clip(max=len(order) - 1)
            mine = own.ids[order[at]] == known["anchor_id"]
            row, place, score = order[at][mine], known["place"][mine].to_numpy() - 1, known["score"][mine].to_numpy()
            low[row, place], high[row, place] = -(-low_percent * score // 100), high_percent * score // 100
            windows[size] = low, high
        found = search(anchors, windows, negatives, False).withColumn("place", F.col("window") + 1).drop("window")
        named = best.select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        folders.append(job_dir(spark, "hard-negatives"))
        found.join(named, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(folders[-1])
    return spark.read.schema(RESULT).parquet(*folders) if folders else spark.createDataFrame([], RESULT)
