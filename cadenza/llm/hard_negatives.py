"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of vectors in fixed-point numbers, so all results are exact.

The search reads vectors by column.  For each anchor the dimensions are taken in descending order of
the anchor's magnitude, because these move the inner product most.  What the remaining dimensions can still
add lies between two sums, made from the least and the greatest value of each column.  So after every
few dimensions each row has bounds, and a row leaves the set of candidates as soon as it can neither
reach the wanted window of scores nor displace the best rows already sure to lie in it.
Whatever is left after the last dimension has its exact score.

Anchors and rows are dealt into blocks of bounded size by hashes of their ids, and every block of anchors meets every block of
rows in a task of its own.  Each returns a few rows for each anchor, of which the best are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import checkpoint_root

#: Rows and anchors that meet in one task, about.
ROWS, ANCHORS = 1 << 13, 1 << 10
#: Dimensions read between two looks at the bounds.
STRIDE = 8
FAR = 1 << 62


def vectors(df: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``id, label, vector`` with each component multiplied by ``scale`` and rounded down.

    Rows with a null id, label or vector, or with any null or non-finite component, are left out.
    """
    values = F.col(vector).cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    whole = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(~odd, F.lit(False)))
    return whole.select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


def columns_of(table: pa.Table) -> np.ndarray:
    """The vectors of a table with one row for each dimension; short vectors are filled up with 0."""
    lists = table["vector"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(found.T)


def scan(columns: np.ndarray, least: np.ndarray, greatest: np.ndarray, anchor: np.ndarray, rows: np.ndarray, windows: list, keep: int):
    """Rows that may be among the ``keep`` best of a window of scores, and their scores.

    ``least`` and ``greatest`` hold the extremes of each column, ``rows`` the candidates, and
    ``windows`` pairs of the lowest and highest score wanted.
    """
    size = min(len(anchor), len(columns))
    order = np.argsort(-np.abs(anchor[:size]), kind="stable")
    ends = anchor[order] * np.stack([least[order], greatest[order]])
    rest = np.zeros((2, size + 1), np.int64)  # what the dimensions from each place on add at least and at most
    rest[:, :-1] = np.stack([ends.min(0), ends.max(0)])[:, ::-1].cumsum(1)[:, ::-1]
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, size, STRIDE):
        stop = min(start + STRIDE, size)
        for d in order[start:stop]:
            scores += anchor[d] * columns[d][rows]
        low, high = scores + rest[0, stop], scores + rest[1, stop]
        alive = np.zeros(len(rows), bool)
        for bottom, top in windows:
            sure = low[(low >= bottom) & (high <= top)]
            if len(sure) >= keep:
                bottom = np.partition(sure, len(sure) - keep)[len(sure) - keep]
            alive |= (high >= bottom) & (low <= top)
        rows, scores = rows[alive], scores[alive]
    return rows, scores


def best(ids: np.ndarray, scores: np.ndarray, bottom: int, top: int, keep: int) -> np.ndarray:
    """Places of the ``keep`` best scores in a window, ties by the smaller id."""
    inside = np.flatnonzero((scores >= bottom) & (scores <= top))
    return inside[np.lexsort((ids[inside], -scores[inside]))[:keep]]


def _meet(rows: DataFrame, anchors: DataFrame, tiles: int, groups: int, work, schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of rows."""

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)), other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))})

    key = [F.col("tile").cast("int"), F.col("group").cast("int")]
    left = dealt(rows, "tile", tiles, "group", groups).groupBy(*key)
    return left.cogroup(dealt(anchors, "group", groups, "tile", tiles).groupBy(*key)).applyInArrow(work, schema)


def _searched(rows: pa.Table, anchors: pa.Table, same_label: bool, windows_of, keep: int):
    """For each anchor: its place, its windows, and the ids and exact scores of the rows that may be in them."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    columns, asked = columns_of(rows), columns_of(anchors).T
    least, greatest = columns.min(1), columns.max(1)
    names, own = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    for i, anchor in enumerate(asked):
        fits = (labels == own[i]) & (ids != names[i]) if same_label else labels != own[i]
        windows = windows_of(i)
        found, scores = scan(columns, least, greatest, anchor, np.flatnonzero(fits), windows, keep)
        yield names[i], windows, ids[found], scores


def _table(names: list[str], parts: list[tuple]) -> pa.Table:
    return pa.table({n: pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64()) for k, n in enumerate(names)})


def hard_negatives(
    df: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    An anchor's positives are the closest other rows of its label.  The negatives of a positive are the closest rows of other
    labels whose score is between ``low`` and ``high`` percent of the positive's.  Ties go to the smaller id.

    Ids and labels are whole numbers.  Rows that ``vectors`` leaves out take no part, and missing dimensions count as 0.  If
    several rows share an anchor's id, the smallest by label and vector asks, and none of them is its positive.  Inner
    products must fit into 63 bits.
    """
    checkpoint_root(df.sparkSession)
    rows = vectors(df, key, label, vector, scale).select(F.col("id").cast("long"), F.col("label").cast("long"), "vector")
    anchors = vectors(df.where(is_anchor), key, label, vector, scale).groupBy(F.col("id").cast("long").alias("id"))
    anchors = anchors.agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("a")).select("id", "a.*").checkpoint()
    tiles, groups = -(-rows.count() // ROWS) or 1, -(-anchors.count() // ANCHORS) or 1

    def nearest(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        parts = []
        if rows.num_rows and anchors.num_rows:
            for name, _, ids, scores in _searched(rows, anchors, True, lambda i: [(-FAR, FAR)], positives):
                top = best(ids, scores, -FAR, FAR, positives)
                parts.append((np.full(len(top), name), ids[top], scores[top]))
        return _table(["anchor_id", "positive_id", "positive_score"], parts)

    def within(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        parts = []
        if rows.num_rows and anchors.num_rows:
            near = anchors["near"].to_pylist()

            def windows(i: int) -> list:
                return [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in near[i]]

            for i, (name, wanted, ids, scores) in enumerate(_searched(rows, anchors, False, windows, negatives)):
                for p, (bottom, top) in zip(near[i], wanted):
                    at = best(ids, scores, bottom, top, negatives)
                    parts.append((*(np.full(len(at), x) for x in (name, p["positive_id"], p["positive_score"])), ids[at], scores[at]))
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], parts)

    def ranked(found: DataFrame, by: list[str], what: str, keep: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{what}_score"), f"{what}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    close = _meet(rows, anchors, tiles, groups, nearest, "anchor_id long, positive_id long, positive_score long")
    close = ranked(close, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
    close = close.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    asking = anchors.join(close, "id").checkpoint()
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = ranked(_meet(rows, asking, tiles, groups, within, schema), ["anchor_id", "positive_id"], "negative", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
