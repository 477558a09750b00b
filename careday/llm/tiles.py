"""Exact comparison of large groups, tile against tile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_tiles(tiles: DataFrame, near: Column | None = None) -> DataFrame:
    """Every unordered pair of tiles of one ``run``, each tile also with itself.

    ``tiles`` has ``run`` (any groupable type), ``tile`` (unique within the run)
    and the tile's contents.  ``near``, over the aliases ``a`` and ``b``, keeps
    only pairs that can hold a match.  Returns the structs ``a`` and ``b``.
    Pairs are formed from the tiles' headers; the contents join them by tile,
    so that a single large run is spread over many tasks.
    """
    contents = [c for c in tiles.columns if tiles.schema[c].dataType.typeName() in ("binary", "array")]
    header = tiles.drop(*contents)
    wanted = F.col("a.tile") <= F.col("b.tile")
    if near is not None:
        wanted = wanted & near
    pairs = (header.alias("a").join(header.alias("b"), (F.col("a.run") == F.col("b.run")) & wanted)
             .select(F.col("a.run").alias("run"), F.col("a.tile").alias("first"), F.col("b.tile").alias("second")))
    whole = F.struct(*tiles.columns)
    first = tiles.select("run", F.col("tile").alias("first"), whole.alias("a"))
    second = tiles.select("run", F.col("tile").alias("second"), whole.alias("b"))
    return pairs.join(first, ["run", "first"]).join(second, ["run", "second"]).select("a", "b")


def smallest_reachable(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of matches between rows and columns, the smallest index that
    each row and each column reaches; rows count from 0, columns after them."""
    rows = np.arange(near.shape[0])
    columns = near.shape[0] + np.arange(near.shape[1])
    top = near.shape[0] + near.shape[1]
    while True:
        down = np.minimum(columns, np.where(near, rows[:, None], top).min(axis=0, initial=top))
        across = np.minimum(rows, np.where(near, down[None, :], top).min(axis=1, initial=top))
        if np.array_equal(down, columns) and np.array_equal(across, rows):
            return rows, columns
        rows, columns = across, down
