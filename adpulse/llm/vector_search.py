"""Exact nearest vectors by inner product, found through quantised approximations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import stored

SCALE = 256
# Integers per quantised cell of a component.
CELL = 4
CANDIDATES_PER_TILE = 20_000
QUERIES_PER_TILE = 1_000


def integer_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and ``v``, each component x as floor(256 * x).

    Vectors that are null or hold a null or non-finite component are left out;
    rows equal in id and vector count once.
    """
    wide = F.transform(vector, lambda x: x.cast("double"))
    whole = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(vector).isNotNull() & F.coalesce(whole, F.lit(False)))
        .select("vec_id", F.transform(wide, lambda x: F.floor(x * SCALE)).alias("v"))
        .distinct()
    )


def stored_vectors(vectors: DataFrame) -> DataFrame:
    """:func:`integer_vectors` written once, for use as queries and as candidates."""
    return stored(integer_vectors(vectors), "integer-vectors")


def best_of_tile(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, base: np.ndarray, k: int):
    """The ``k`` best (score, id) for one query among a tile's vectors.

    ``base`` holds the products with the lower ends of the cells. A component
    lies up to CELL - 1 above that, which bounds every product from both sides.
    Exact vectors are read from the highest upper bound down, until no unread
    one can reach the k-th best score.
    """
    slack = CELL - 1
    upper = base + slack * query[query > 0].sum()
    other = np.flatnonzero(ids != query_id)
    if len(other) > k:
        lower = base[other] + slack * query[query < 0].sum()
        other = other[upper[other] >= np.partition(lower, -k)[-k]]
    other = other[np.argsort(-upper[other], kind="stable")]
    scores, at, step = np.empty(0, np.int64), 0, 64
    while at < len(other):
        if len(scores) >= k and upper[other[at]] < np.partition(scores, -k)[-k]:
            break
        scores = np.concatenate([scores, vectors[other[at:at + step]] @ query])
        at, step = at + step, 2 * step
    read = other[:len(scores)]
    best = np.lexsort((ids[read], -scores))[:k]
    return ids[read[best]], scores[best]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both inputs come from :func:`integer_vectors`. Queries and vectors are dealt
    into tiles of bounded size, every tile gives its best ``k`` for each query,
    and the best of those remain. Only vectors of a query's own length are
    compared. Equal scores go to the smaller vec_id, and a query never finds its
    own id. Returns query_id, rank (from 1), vec_id and score; a query with fewer
    than ``k`` others has fewer rows.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    columns, rows = -(-n_vectors // CANDIDATES_PER_TILE) or 1, -(-n_queries // QUERIES_PER_TILE) or 1

    def dealt(df, own, n_own, other, n_other):
        return df.withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)),
            other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))),
            "size": F.size("v"),
        })

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            ids = found["vec_id"].to_numpy(np.int64)
            exact = np.stack(found["v"].to_numpy()).astype(np.int64)
            cells = (exact // CELL * CELL).astype(np.float64)
            asked_ids, asked_vectors = asked["vec_id"].to_numpy(np.int64), np.stack(asked["v"].to_numpy()).astype(np.int64)
            for at in range(0, len(asked), 100):
                bases = asked_vectors[at:at + 100].astype(np.float64) @ cells.T
                for query_id, query, base in zip(asked_ids[at:at + 100], asked_vectors[at:at + 100], bases):
                    best, scores = best_of_tile(ids, exact, query_id, query, base, k)
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    key = ["column", "row", "size"]
    tiles = dealt(vectors, "column", columns, "row", rows).groupBy(key).cogroup(dealt(queries, "row", rows, "column", columns).groupBy(key))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
        .distinct()  # a query id with two vectors may meet a neighbour twice
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
