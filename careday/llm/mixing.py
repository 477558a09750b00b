"""Mix sources to target weights: which words of which documents a training run takes, and how often.

Every source is cut into blocks of about equally many words.  Blocks are seats that the
sources compete for: each next one goes to the source with the highest quotient of its
claim and an odd number (Sainte-Laguë), first among the sources, then among the shards
of each source.  A shard spreads its seats evenly over its blocks from a seeded start,
and the documents lie in a seeded order, so the choice is random but repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careday.operators.codes import bounded_broadcast
from careday.session import checkpoint_root

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words that the mix takes, as a share of all words.
SHARE = 1.5
#: The most often that a block is taken.
MOST_TIMES = 2
BLOCK_WORDS = 64

_BLANKS = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    parts = F.split(text, _BLANKS)  # blanks at either end leave an empty part there
    empty = F.when(parts[0] == "", 1).otherwise(0) + F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.when(text.isNull(), 0).otherwise(F.size(parts) - empty).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_times: int = MOST_TIMES) -> DataFrame:
    """Adds ``place`` (from 0, by name, null last) and ``target`` to a table of ``source`` and ``source_size``.

    The sources divide ``share`` of all words by weight.  A source stops at ``most_times``
    its size; what it can't take is divided among the others, until nobody exceeds that.
    The table has one row per source, so its windows are small.
    """
    whole = Window.partitionBy()
    placed = sources.withColumn("place", F.row_number().over(whole.orderBy(F.col("source").isNull(), "source")) - 1)
    placed = placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most_times
    # In this order the sources that reach their limit come first; with all earlier ones at their
    # limit, ``level`` is what is left for each unit of weight.  It peaks at the first that stays below.
    order = whole.orderBy(limit / F.col("weight"), "place")
    earlier = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * share - earlier) / weight_left
    levels = placed.withColumn("level", level)
    return levels.withColumn("target", F.least(limit.cast("double"), F.max("level").over(whole) * F.col("weight"))).drop("level", "weight")


def apportion(parties: DataFrame, claim: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Adds ``quota``: how many of the ``seats`` of its group each party gets by the highest quotients.

    The quotients are claim / 1, claim / 3, claim / 5 and so on; equal ones go by
    ``order``.  The result differs from a proportional share by at most half the number
    of parties, spread in proportion, so only the quotients around that share are ranked.
    """
    group = Window.partitionBy(*within)
    own, total = F.col(claim), F.sum(claim).over(group)
    fair = F.when(total > 0, own / total * F.col("_seats")).otherwise(0.0)
    spread = fair * F.count("*").over(group) / (2 * F.greatest("_seats", F.lit(1)))
    sure = F.greatest(F.floor(fair - spread - 0.5), F.lit(0)).cast("long")
    known = (parties.withColumn("_seats", seats.cast("long")).withColumn("_sure", sure)
             .withColumn("_most", F.ceil(fair + spread + 0.5).cast("long")))
    known = known.withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    tried = known.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))))
    ranked = tried.withColumn("_rank", F.row_number().over(group.orderBy(F.desc(own / (2 * F.col("_seat") - 1)), *order)))
    won = F.count_if((F.col("_rank") <= F.col("_left")) & (own > 0))
    return (ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota")))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_times: int = MOST_TIMES,
        block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """One row per document: its id, ``source``, ``size`` (words), ``source_size``, ``target`` and ``passages``.

    ``passages`` lists what the mix takes of the document: ``first`` (word, from 0),
    ``words`` and ``times``.  A source's words taken, repeats counted, differ from its
    ``target`` by about a block at most.  No word is taken more than ``most_times``.

    Documents without text or words are returned with no passages.  A null source is a
    source like any other and comes last.  Repeated ids are documents of their own.  The
    result depends on ids, texts and ``seed`` alone, not on how the rows are stored.

    A source is dealt over shards, as many as each has blocks, so that shards stay small
    and even whatever share of the rows a source holds.  The documents' sizes are stored
    once in the checkpoint folder; texts are read once.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_column).cast("string")
    sizes = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_column), text).alias("draw")).checkpoint()
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_times).checkpoint()
    shards = F.ceil(F.sqrt(F.col("source_size") / block_words))
    named = bounded_broadcast(sources.select(F.col("source").alias("_source"), "place", "source_size", "target",
                                             F.greatest(shards, F.lit(1)).alias("_shards")))
    placed = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("shard", F.pmod(F.col("draw"), F.col("_shards")))

    # A shard's claim is its number of blocks times how often its source is to be taken.
    blocks = F.greatest(F.round(F.sum("size") / block_words), F.least(F.sum("size"), F.lit(1))).cast("long")
    shard_table = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), blocks.alias("blocks"),
                                                       F.first(F.col("target") / F.greatest("source_size", F.lit(1))).alias("rate"))
    claims = shard_table.withColumn("claim", F.col("blocks") * F.col("rate")).checkpoint()
    by_source = claims.groupBy("place").agg(F.sum("claim").alias("source_claim"))
    all_seats = F.round(F.sum("source_claim").over(Window.partitionBy()))
    by_source = apportion(by_source, "source_claim", all_seats, [], ["place"]).select("place", F.col("quota").alias("seats"))
    quotas = apportion(claims.join(by_source, "place"), "claim", F.col("seats"), ["place"], ["shard"])
    quotas = quotas.select("place", "shard", "shard_size", "blocks", F.least("quota", F.col("blocks") * most_times).alias("quota"),
                           F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), F.greatest("blocks", F.lit(1))).alias("start"))

    laid = placed.withColumn("end", F.sum("size").over(Window.partitionBy("place", "shard").orderBy("draw", "id", "size")
                                                       .rowsBetween(Window.unboundedPreceding, 0)))
    begin, end, length, count = F.col("end") - F.col("size"), F.col("end"), F.col("shard_size"), F.col("blocks")
    whole = lambda top, bottom: F.call_function("div", top, bottom)
    edge = lambda block: whole(block * length, count)  # the block's first word in the shard
    taken_before = lambda block: whole(block * F.col("quota") + F.col("start"), count)

    def passage(block: Column) -> Column:
        first = F.greatest(edge(block), begin)
        return F.struct((first - begin).alias("first"), (F.least(edge(block + 1), end) - first).alias("words"),
                        (taken_before(block + 1) - taken_before(block)).alias("times"))

    touched = F.sequence(whole((begin + 1) * count - 1, length), whole(end * count - 1, length))
    passages = F.when(F.col("size") > 0, F.filter(F.transform(touched, passage), lambda x: x.times > 0))
    nothing = F.array().cast("array<struct<first:bigint,words:bigint,times:bigint>>")
    return laid.join(quotas, ["place", "shard"]).select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target", F.coalesce(passages, nothing).alias("passages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = F.aggregate("passages", F.lit(0).cast("long"), lambda total, x: total + x.words * x.times)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("source"))
