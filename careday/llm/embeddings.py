"""Near-duplicate embeddings by randomly rotated binary codes.

Every vector is normalised, rotated at random and reduced to the signs of its
components.  The code of a vector, scaled to length one, has the inner product
``factor`` with the rotated vector.  For another vector q, the inner product of
q with the code, divided by the factor, is an unbiased estimate of the cosine.
How far it can be off follows from the factor and the cosine itself: no more than
sqrt(1 - factor^2) / factor * sqrt(1 - cosine^2).  A pair whose estimate stays
below the threshold by more than that cannot be a link; all others are computed
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.llm.components import connected_components
from careday.llm.tiles import pair_tiles, smallest_reachable
from careday.session import checkpoint_root

THRESHOLD = 0.98
#: Vectors compared at once.
TILE = 2048
SEED = 7


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    matrix, upper = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return matrix * np.sign(np.diag(upper))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign codes of unit vectors after rotation, and the correction factor of each."""
    rotated = unit @ rotation(unit.shape[1])
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(unit.shape[1])


def candidates(codes: np.ndarray, factors: np.ndarray, unit: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of coded vectors (rows) and unit vectors (columns) can reach the threshold."""
    size = unit.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    estimate = signs @ (unit @ rotation(size)).astype(np.float32).T / factors[:, None].astype(np.float32)
    margin = np.sqrt(np.maximum(0, 1 - factors**2)) / factors * np.sqrt(max(0.0, 1 - threshold**2))
    return estimate >= (threshold - margin - 1e-4)[:, None]


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision, safe for very large and very small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _cut_tiles(tile: int):
    """Store the vectors of each run in a partition as tiles, with their codes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            runs = np.array(batch.column("run").to_pylist(), dtype=object)
            ids, copies = (batch.column(name).to_numpy() for name in ("id", "copies"))
            for run in dict.fromkeys(runs.tolist()):
                own = np.flatnonzero(runs == run)
                for at in range(0, len(own), tile):
                    rows = own[at:at + tile]
                    flat = batch.column("vector").take(pa.array(rows)).flatten().to_numpy()
                    unit = _units(flat.reshape(len(rows), -1))
                    codes, factors = encode(unit)
                    held = [ids[rows], copies[rows], unit, codes, factors]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([run]), pa.array([number]), pa.array([len(rows)], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in held]],
                        names=["run", "tile", "size", "ids", "copies", "unit", "codes", "factors"])
                    number += 1
    return cut


def _compare(threshold: float):
    """Links between two tiles: for each linked vector, how many vectors it is linked
    with, and one node that it reaches."""
    def read(side: dict) -> tuple:
        size = side["size"]
        unit = np.frombuffer(side["unit"]).reshape(size, -1)
        return (np.frombuffer(side["ids"], np.int64), np.frombuffer(side["copies"], np.int64), unit,
                np.frombuffer(side["codes"], np.uint8).reshape(size, -1), np.frombuffer(side["factors"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, copies, unit, codes, factors = read(pair["a"])
                other_ids, other_copies, other_unit, _, _ = read(pair["b"])
                left, right = np.nonzero(candidates(codes, factors, other_unit, threshold))
                near = np.zeros((len(ids), len(other_ids)), bool)
                for at in range(0, len(left), 100_000):
                    i, j = left[at:at + 100_000], right[at:at + 100_000]
                    near[i, j] = np.einsum("ij,ij->i", unit[i], other_unit[j]) >= threshold
                if pair["a"]["tile"] == pair["b"]["tile"]:
                    np.fill_diagonal(near, True)  # rows and columns are the same vectors
                    links = near @ copies - copies
                    nodes, reach = ids, ids[smallest_reachable(near)[0]]
                else:
                    links = np.concatenate((near @ other_copies, copies @ near))
                    nodes = np.concatenate((ids, other_ids))
                    reach = nodes[np.concatenate(smallest_reachable(near))] if near.any() else nodes
                linked = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (nodes, reach, links)], names=["id", "reach", "links"])
    return compare


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Every row's number of links, group and whether it stays.

    Vectors with the same label and length are linked if their cosine, in double
    precision, reaches ``threshold`` (which must be positive).  Returns the id,
    ``n_links`` (rows linked directly), ``component_id`` (the smallest id
    reachable by links, itself included) and ``kept`` (whether that is its own).
    Ids are whole numbers; null ids do not count for a group that has others, and
    rows of a group without any other are all kept.  Vectors without a label, and those that are null,
    empty or zero or hold null or non-finite components, are linked with nothing.

    Equal vectors are compared once.  Each label's vectors are dealt into tiles
    over all tasks, and every pair of tiles is a unit of work of its own, so a
    label with a large share of the rows is spread as well.
    """
    checkpoint_root(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    sound = F.col(label_column).isNotNull() & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"), vector.alias("vector"),
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    # Equal vectors share 128 bits; -0.0 is made 0.0 first.
    plain = F.transform("vector", lambda x: x + 0.0)
    keyed = rows.withColumn("key", F.when(F.col("sound"), F.struct(
        F.concat_ws("/", F.size("vector"), "label").alias("run"), F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b"))))
    distinct = (keyed.where("sound").groupBy("key").agg(F.min("id").cast("long").alias("id"), F.count("*").alias("copies"),
                                                        F.first("vector").alias("vector"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    dealt = distinct.select("key.run", F.col("node").alias("id"), "copies", "vector").repartitionByRange("run", "id").sortWithinPartitions("run", "id")
    tiles = dealt.mapInArrow(_cut_tiles(tile), "run string, tile long, size int, ids binary, copies binary, unit binary, codes binary, factors binary").checkpoint()
    found = pair_tiles(tiles).mapInArrow(_compare(threshold), "id long, reach long, links long").checkpoint()
    groups = connected_components(found.select("id", "reach"))
    counts = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "node", "left").join(groups, "node", "left")
             .select("key", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    known = named.join(least, "component").select("key", "n_links", "component_id")
    out = keyed.select("id", "key").join(known, "key", "left")
    component = F.coalesce("component_id", F.col("id").cast("long"))
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
