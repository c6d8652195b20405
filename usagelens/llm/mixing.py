"""Mixing sources to target weights, block by block.

The words of a source's documents form one stream, cut into blocks of fixed length. A mix is a set
of slots, each filled with one block: every source has as many slots as its target asks for, and
each slot draws the output shard that it goes to, so that the sources' counts in a shard are
multinomial while their totals stay exact. A pseudorandom permutation of the source's block
numbers says which block fills a slot, and a join by block number brings in the documents. No
block is used twice before all of its source have been used once.

Only Spark expressions are used. Positions in a stream are running sums inside buckets of bounded
size plus the bases of these buckets, so one large source is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .staging import staged
from .text import WORD_PATTERN

#: Rounds of the block permutation.
ROUNDS = 12
#: Rows of a bucket, slots that one task makes from one row, and slots of an output shard.
BUCKET_ROWS, SLOT_RUN, SHARD_SLOTS = 50_000, 10_000, 4_096
#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (3, 1, 2)


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1.

    A swap-or-not shuffle: each round pairs every index with another and swaps the two or not, by
    a hash of the larger one. That is a permutation for any size.
    """
    def swap(x: Column, k: Column) -> Column:
        other = F.pmod(F.xxhash64(k, *seed) - x, size)
        chosen = F.xxhash64(F.greatest(x, other), k, *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(chosen, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, share: float, most: float,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` and a number to the table of sources ``(source, source_size)``.

    Sources take their ``weights`` in the order of their names' code points, null last, and share
    ``share`` times the size of all. A target ends at ``most`` times its source's size, and the
    rest is shared again by weight. In the order of the sizes at which they fill up, the first
    sources are full, and the others' targets are in proportion to their weights.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sizes.withColumn("number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("number") % len(weights) + 1).cast("int")).cast("double")
    full = ranked.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * float(share)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = full.withColumn("level", level)
    # The first source that its share does not fill sets the level for all that follow.
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                           F.struct(F.col("limit") / F.col("weight"), "number", "level"))) \
        .over(everything)["level"]
    return leveled.withColumn("target", F.coalesce(
        F.least("limit", reached * F.col("weight")), "limit")) \
        .select("source", "source_size", "number", "target")


def _placed(docs: DataFrame, share: float, most: float) -> tuple[DataFrame, DataFrame]:
    """Rows with ``number`` of their source and ``start`` in its stream; and the sources."""
    rows = docs.count()
    buckets = -(-rows // BUCKET_ROWS) or 1
    bucketed = docs.withColumn("bucket", F.pmod(F.xxhash64("id", "text_key"), F.lit(buckets)))
    sums = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = staged(sums.withColumn("base", F.coalesce(F.sum("bucket_size").over(earlier),
                                                     F.lit(0))), "source-buckets")
    sources = staged(source_targets(
        sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), share, most),
        "sources")
    bases = sums.join(sources, sums["source"].eqNullSafe(sources["source"])).select(
        sums["source"].alias("_source"), F.col("bucket").alias("_bucket"), "base", "number",
        "source_size", "target")
    inside = Window.partitionBy("source", "bucket").orderBy("id", "text_key").rowsBetween(
        Window.unboundedPreceding, -1)
    local = bucketed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = local.join(bases, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("bucket") == F.col("_bucket"))) \
        .withColumn("start", F.col("start") + F.col("base")) \
        .drop("_source", "_bucket", "bucket", "base")
    return placed, sources


def mix_slots(sources: DataFrame, block: int, seed: int) -> DataFrame:
    """The slots of a mix: ``number``, ``round``, ``block``, ``words`` taken of it, and ``shard``.

    A round uses each block of its source at most once. The last round is a partial one and ends
    with a block of which only the first words are taken, so a target is met to the word.
    """
    goal = F.round("target").cast("long")
    size = F.col("source_size")
    rounds = sources.where("source_size > 0").withColumn("goal", goal).withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.floor(F.col("goal") / size)))) \
        .withColumn("left", F.least(size, F.col("goal") - F.col("round") * size)) \
        .where("left > 0").withColumn("whole", F.floor(size / block))
    runs = rounds.withColumn("slots", F.ceil(F.col("left") / block)).withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOT_RUN))))
    slots = runs.repartition("number", "round", "run").withColumn("slot", F.explode(F.sequence(
        F.col("run") * SLOT_RUN,
        F.least(F.col("slots"), (F.col("run") + 1) * SLOT_RUN) - 1)))
    seeds = F.lit(seed), F.col("number"), F.col("round")
    chosen = F.when(F.col("slot") < F.col("whole"), permuted(
        F.col("slot"), F.greatest(F.col("whole"), F.lit(1)), *seeds)).otherwise(F.col("whole"))
    total = rounds.agg(F.sum(F.ceil(F.col("left") / block)).alias("slots")).first()["slots"] or 0
    shards = F.lit(-(-total // SHARD_SLOTS) or 1)
    return slots.select(
        "number", "round", chosen.alias("block"),
        F.least(F.lit(block), F.col("left") - F.col("slot") * block).alias("words"),
        F.pmod(F.xxhash64("slot", *seeds, F.lit("shard")), shards).alias("shard"))


def _parts(placed: DataFrame, sources: DataFrame, block: int, seed: int) -> DataFrame:
    """What the mix takes of each row: its source's ``number``, its ``start``, and spans of it."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    blocks = placed.where("size > 0").select("number", "start", "size", F.explode(
        F.sequence(F.floor(F.col("start") / block), last)).alias("block"))
    begin = F.greatest(F.lit(0), F.col("block") * block - F.col("start"))
    end = F.least(F.col("size"), F.col("block") * block + F.col("words") - F.col("start"))
    # Slots are made from the small table of sources, by whose size Spark would broadcast them.
    slots = mix_slots(sources, block, seed).hint("merge")
    return blocks.join(slots, ["number", "block"]).select(
        "number", "start", "round", "shard", begin.alias("first"), (end - begin).alias("n")) \
        .where("n > 0")


def _prepared(docs: DataFrame, id_col: str, text_col: str, source_col: str,
              *more: Column) -> DataFrame:
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.xxhash64(text).alias("text_key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        *more)


def mixed_sizes(docs: DataFrame, share: float = 1.5, most: float = 2.0, block: int = 256,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """What a mix takes of each document.

    Returns per row its id, ``size`` (words), ``source_size``, its source's ``target`` and
    ``taken`` (words that the mix takes, repeats counted). A null source is one of its own, and a
    null text has no words. Reruns with one ``seed`` agree; rows with equal ids stay apart.
    """
    sized = staged(_prepared(docs, id_col, text_col, source_col), "document-sizes")
    placed, sources = _placed(sized, share, most)
    placed = staged(placed, "document-places")
    taken = _parts(placed, sources, block, seed).groupBy("number", "start") \
        .agg(F.sum("n").alias("words"))
    empty = placed.where("size = 0").withColumn("words", F.lit(0).cast("long"))
    full = placed.where("size > 0").join(taken, ["number", "start"], "left")
    return full.unionByName(empty).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.coalesce("words", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, block: int = 256,
                    seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often, and with as much of their text, as a mix takes of them.

    A document that the mix takes whole stays as it is and may come twice. Where the mix takes
    only some blocks of a document, the text has their words, with the white space before each.
    Documents without words are in no block. See ``mixed_sizes`` for the shares.
    """
    rows = _prepared(docs, id_col, text_col, source_col, F.struct(*docs.columns).alias("row"))
    placed, sources = _placed(rows, share, most)
    taken = _parts(placed, sources, block, seed).groupBy("number", "start", "round").agg(
        F.array_sort(F.collect_list(F.struct("first", "n"))).alias("spans"),
        F.sum("n").alias("words"))
    text = F.col(f"row.{text_col}")
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    part = F.get(F.transform(F.array(pieces), lambda own: F.array_join(F.flatten(F.transform(
        "spans", lambda x: F.slice(own, (x["first"] + 1).cast("int"), x["n"].cast("int")))), "")), 0)
    used = placed.where("size > 0").join(taken, ["number", "start"])
    return used.select(*[
        F.when(F.col("words") == F.col("size"), text).otherwise(part).alias(name)
        if name == text_col else F.col(f"row.`{name}`") for name in docs.columns])
