"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; similar texts differ in few of them.  All
pairs of fingerprints within ``radius`` bits are found exactly: the 64 bits are
cut into ``radius + 2`` blocks, and two fingerprints that differ in at most
``radius`` bits agree on two whole blocks at least.  Fingerprints that share two
blocks form a run.  A run is compared tile by tile with exclusive-or and bit
counts, ordered by the number of set bits, and pairs of tiles whose numbers of
set bits lie further apart than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from careday.llm.arrow import map_texts
from careday.llm.components import connected_components
from careday.llm.tiles import pair_tiles, smallest_reachable
from careday.session import checkpoint_root

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints compared at once; a run with more is split into tiles for separate tasks.
TILE = 4096
#: Runs up to this size are compared by shifting the whole batch against itself.
SMALL = 48

_FOUND = ("a long, b long, run long, tile long, low int, high int, prints binary, ids binary")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number.

    ASCII letters are lower-cased and words split at ASCII white space.  Each bit
    is set if more than half of the shingles' hashes set it.  A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, stops)), np.uint64, len(stops))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's id and ``fingerprint`` (long); null texts count as empty."""
    return map_texts(docs, id_column, text_column, StructType([StructField("fingerprint", LongType())]),
                     lambda: lambda text: (fingerprint(text, shingle_words),))


def _block_masks(radius: int) -> list[int]:
    """One mask for every two of ``radius + 2`` blocks of bits, as signed numbers."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in (a | b for a, b in combinations(blocks, 2))]


def _links_in_small_runs(run: np.ndarray, prints: np.ndarray, ids: np.ndarray, radius: int):
    at, shift = np.arange(len(run)), 0
    while len(at):
        shift += 1
        at = at[at + shift < len(run)]
        at = at[run[at] == run[at + shift]]
        hit = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= radius]
        if len(hit):
            yield ids[hit], ids[hit + shift]


def _links_between(prints: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, radius: int):
    """Links that join whatever is linked between two tiles, one per fingerprint at most."""
    for at in range(0, len(prints), 1024):
        near = np.bitwise_count(prints[at:at + 1024, None] ^ others[None, :]) <= radius
        if near.any():
            nodes = np.concatenate((ids[at:at + 1024], other_ids))
            yield nodes, nodes[np.concatenate(smallest_reachable(near))]


def _batch(links, tiles=()) -> pa.RecordBatch:
    """Links and tiles in the columns of ``_FOUND``."""
    pairs = [np.concatenate(side) for side in zip(*links)] or [np.empty(0, np.int64)] * 2
    keep = pairs[0] != pairs[1]
    a, b = pairs[0][keep], pairs[1][keep]
    table = {"a": [*a.tolist(), *[None] * len(tiles)], "b": [*b.tolist(), *[None] * len(tiles)]}
    for k, name in enumerate(("run", "tile", "low", "high", "prints", "ids")):
        table[name] = [*[None] * len(a), *[tile[k] for tile in tiles]]
    kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()] * 2
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(table.values(), kinds)], names=list(table))


def _compare_runs(radius: int, most: int, few: int):
    """Compare the runs of a partition sorted by run and number of set bits.

    Runs of up to ``most`` fingerprints are settled here, those of up to ``few``
    all at once.  A larger run is only
    cut into tiles, which are compared pair by pair in tasks of their own.
    """
    def settle(run, prints, ids) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
        sizes = np.diff(np.concatenate((starts, [len(run)])))
        small = np.repeat((sizes > 1) & (sizes <= few), sizes)
        yield _batch(_links_in_small_runs(run[small], prints[small], ids[small], radius))
        for start, size in zip(starts[sizes > few], sizes[sizes > few]):
            part = slice(start, start + size)
            yield _batch(_links_between(prints[part], ids[part], prints[part], ids[part], radius))

    def tile(number, run, prints, ids) -> tuple:
        bits = np.bitwise_count(prints)
        return int(run[0]), number, int(bits[0]), int(bits[-1]), prints.tobytes(), ids.tobytes()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tiles = [np.empty(0, np.int64)] * 3, 0
        for batch in batches:
            held = [np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if last and tiles:  # the run that was being tiled ends in this batch
                end = int(np.searchsorted(held[0], held[0][0], "right"))
                yield _batch((), [tile(tiles, *(x[:end] for x in held))])
                held, last, tiles = [x[end:] for x in held], last - end, 0
            if last:
                yield from settle(*(x[:last] for x in held))
                held = [x[last:] for x in held]
            while len(held[0]) > most:
                yield _batch((), [tile(tiles, *(x[:most] for x in held))])
                held, tiles = [x[most:] for x in held], tiles + 1
        if tiles:
            yield _batch((), [tile(tiles, *held)])
        elif len(held[0]):
            yield from settle(*held)

    return compare


def _compare_tiles(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = [np.frombuffer(row[side][name], np.int64) for side in "ab" for name in ("prints", "ids")]
                yield _batch(_links_between(*sides, radius)).select(["a", "b"])

    return compare


def similar_fingerprints(prints: DataFrame, radius: int = RADIUS, tile: int = TILE, small: int = SMALL) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has the distinct ``fingerprint`` values and an ``id`` (long) for
    each.  Two ids end up connected exactly if a chain of fingerprints within the
    radius leads from one to the other.  Inside one comparison, a dense group
    yields one link per member, not one per pair.
    """
    spark: SparkSession = prints.sparkSession
    checkpoint_root(spark)
    runs = F.explode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in _block_masks(radius)]))
    members = prints.select(runs.alias("run"), F.col("fingerprint"), F.col("id"))
    ordered = members.repartition("run").sortWithinPartitions("run", F.bit_count("fingerprint"))
    found = ordered.mapInArrow(_compare_runs(radius, tile, small), _FOUND).checkpoint()
    tiles = found.where("prints is not null").select("run", "tile", "low", "high", "prints", "ids")
    within = (F.col("b.low") - F.col("a.high") <= radius) & (F.col("a.low") - F.col("b.high") <= radius)
    between = pair_tiles(tiles, within).mapInArrow(_compare_tiles(radius), "a long, b long")
    return found.where("a is not null").select("a", "b").union(between)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that the document reaches over links
    between fingerprints at most ``radius`` bits apart, itself included.  Ids are
    of any type that can be ordered; null ids do not count, so only a group without
    any other has a null ``component_id``.  Null and empty texts have fingerprint 0 and are linked like
    any other; documents with equal fingerprints are one node of the graph, so
    large groups of copies cost no more than one text.  Repeated ids are kept.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(F.col(id_column)).alias("first")).checkpoint()
    groups = connected_components(similar_fingerprints(nodes.select("fingerprint", F.col("fingerprint").alias("id")), radius))
    named = (nodes.join(groups, nodes["fingerprint"] == groups["node"], "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(id_column, "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
