"""Near-duplicate documents by an inverted join over MinHash signatures.

A document is the set of its word shingles, and its signature has a number of coordinates. Each
coordinate joins several minima of hashed shingles into one value, so unrelated documents seldom
agree on one. Documents are posted under each coordinate and value:

1. Documents with equal sets become one entry before anything is posted.
2. A short posting list gives all its pairs. In a long one each entry is paired with one entry
   drawn for that list, so an entry meets a different partner for every coordinate.
3. Pairs keep what their signatures have in common. Since a pair must agree on a minimum number
   of coordinates, the last ones need not be posted (prefix), and agreement is counted on the
   two signatures instead of by reading the other lists (skip).
4. Pairs that agree often enough are compared on their full sets.
5. Entries joined by long lists may still lie in different groups. They are posted once more,
   each under its rarest shingles: sets that are alike share one of those, and documents that
   only have a template in common do not. Short lists give their pairs across groups.
6. Where even a rare shingle has a long list, entries outside the largest group are compared
   with the others in blocks of bounded size, and only links that join groups leave a block.
   No link between groups is lost, and copies are never paired with each other once they are
   in one group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import components
from .shipping import importable
from .staging import staged
from .text import WORD_PATTERN, by_bytes, mix, utf8, words

#: Coordinates of a signature, and minima in each. Two sets that share four fifths agree on a
#: coordinate with a probability of 0.51, sets that share a tenth with one of 0.001.
COORDINATES, MINIMA = 28, 3
#: Agreements that a pair needs. Sets that share four fifths have fewer once in a million times.
AGREEMENTS = 3
#: Posting lists up to this length give all their pairs.
SHORT_LIST = 12
#: Partners from long lists that are compared first.
BEST = 3
#: Lists of rare shingles up to this length give all their pairs across groups.
RARE_LIST = 64
#: Entries of a block: those compared with, and those that look for links.
MEMBERS, ASKING = 512, 256

_FACTORS = mix(np.arange(1, COORDINATES * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_ROWS = 4096


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of one text from its word hashes, sorted."""
    if not len(hashes):
        return hashes
    n = max(len(hashes) - size + 1, 1)
    out = np.full(n, len(hashes) if len(hashes) < size else size, np.uint64)
    for k in range(min(size, len(hashes))):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n])
    return np.unique(out)


def signature(items: np.ndarray) -> np.ndarray:
    """The coordinates of a non-empty set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), _ROWS):
        np.minimum(low, (items[at:at + _ROWS, None] * _FACTORS).min(0), out=low)
    joined = np.zeros(COORDINATES, np.uint64)
    for part in low.reshape(MINIMA, COORDINATES):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + part)
    return joined


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    found = words(*utf8(batch.column("text")), fold=True)
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        yield shingles(found.hashes[a:b], size)


def _signed(rows: DataFrame, size: int) -> DataFrame:
    """Per row: its set's size, its entry (a hash of the set) and signature; null if empty."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            counts, entries, signs = [], [], []
            for items in _sets(batch, size):
                counts.append(len(items))
                empty = not len(items)
                entries.append(None if empty else int(
                    mix(items + np.uint64(len(items))).sum(dtype=np.uint64).view(np.int64)))
                signs.append(None if empty else signature(items).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(entries, pa.int64()), pa.array(signs, pa.list_(pa.int64()))],
                ["id", "text_key", "n_shingles", "entry", "signature"])

    kind = rows.schema["id"].dataType.simpleString()
    return importable(rows).mapInArrow(sign, f"id {kind}, text_key long, n_shingles long, entry long, "
                                 "signature array<long>")


def _full_sets(rows: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            items = [x.view(np.int64) for x in _sets(batch, size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("entry"), pa.array(items, pa.list_(pa.int64()))],
                ["entry", "items"])

    return importable(rows).mapInArrow(collect, "entry long, items array<long>")


def _agreeing(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` whose signatures agree often enough, with the number of agreements."""
    left = entries.select(F.col("entry").alias("a"), F.col("signature").alias("sa"))
    right = entries.select(F.col("entry").alias("b"), F.col("signature").alias("sb"))
    same = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0),
                       lambda total, x: total + x)
    return (pairs.join(left, "a").join(right, "b").withColumn("agreements", same)
            .where(F.col("agreements") >= AGREEMENTS).drop("sa", "sb"))


def _sets_of(needed: DataFrame, entries: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``(entry, items)`` for the entries in ``needed``, from one text of each."""
    wanted = entries.select("entry", F.col("id").alias("own"), F.col("text_key").alias("key")) \
        .join(needed.distinct(), "entry")
    rows = texts.join(wanted, (F.col("text_key") == F.col("key"))
                      & F.col("id").eqNullSafe(F.col("own"))).select("entry", "text")
    return staged(_full_sets(rows, size), "shingle-sets").dropDuplicates(["entry"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    left = sets.select(F.col("entry").alias("a"), F.col("items").alias("ia"))
    right = sets.select(F.col("entry").alias("b"), F.col("items").alias("ib"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("shared", F.size(F.array_intersect("ia", "ib")))
            .where(100 * F.col("shared")
                   >= percent * (F.size("ia") + F.size("ib") - F.col("shared")))
            .select("a", "b"))


def _links_between(block: pa.Table, percent: int) -> pa.Table:
    """Links from the asking entries of a block to its members, one for each group they reach."""
    entry, root = block["entry"].to_numpy(), block["root"].to_numpy()
    asks = block["asks"].to_numpy()
    lists = block["items"].combine_chunks()
    sizes, values = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy()
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(entry)), sizes)
    posted = ~asks[owner]
    order = np.argsort(values[posted], kind="stable")
    items, owners = values[posted][order], owner[posted][order]
    links = [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(asks):
        own = values[ends[i] - sizes[i]:ends[i]]
        low, high = np.searchsorted(items, own, "left"), np.searchsorted(items, own, "right")
        n = high - low
        at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(owners[at], minlength=len(entry))
        near = np.flatnonzero(~asks & (root != root[i])
                              & (100 * shared >= percent * (sizes + sizes[i] - shared)))
        one = near[np.unique(root[near], return_index=True)[1]]
        links.append(np.stack([np.full(len(one), entry[i]), entry[one]], 1))
    found = np.concatenate(links)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``(entry, root, size, item)`` for the shingles under which each set has to be posted.

    Two sets that share ``percent`` of their union share one of the first few shingles of each, in
    any order that is the same for both. Shingles of one group alone come first: they lead to no
    other group, so they are left out and only shorten what is posted. The rarest others follow.
    """
    each = sets.select("entry", "root", F.size("items").alias("size"),
                       F.explode("items").alias("item"))
    across = each.groupBy("item").agg(F.count("*").alias("n"), F.min("root").alias("low"),
                                      F.max("root").alias("high")).where("low != high")
    found = each.join(across.select("item", "n"), "item").groupBy("entry", "root", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "item"))).alias("common"))
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    posted = (first - F.col("size") + F.size("common")).cast("int")
    return found.withColumn("posted", posted).where("posted > 0").select(
        "entry", "root", "size", F.explode(F.slice("common", 1, F.col("posted"))["item"])
        .alias("item"))


def _remaining_links(long: DataFrame, groups: DataFrame, entries: DataFrame, texts: DataFrame,
                     size: int, percent: int) -> DataFrame:
    """Links between different ``groups`` among entries that ``long`` posting lists join."""
    roots = groups.withColumnRenamed("node", "entry")
    placed = staged(components(long).withColumnsRenamed({"node": "entry", "root": "cluster"})
                    .join(roots, "entry", "left")
                    .withColumn("root", F.coalesce("root", "entry")), "clusters")
    several = placed.groupBy("cluster").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low != high").select("cluster")
    mixed = staged(placed.join(several, "cluster").select("entry", "root"), "mixed-clusters")
    sets = _sets_of(mixed.select("entry"), entries, texts, size)

    posted = staged(_rarest(mixed.join(sets, "entry"), percent), "rare-shingles")
    lists = posted.groupBy("item").agg(
        F.count("*").alias("n"), F.min("entry").alias("first"), F.min("root").alias("low"),
        F.max("root").alias("high")).where("low != high").select("item", "n", "first")
    listed = staged(posted.join(lists, "item"), "rare-lists")
    few = listed.where(F.col("n") <= RARE_LIST)
    a = few.select("item", *[F.col(c).alias(f"{c}_a") for c in ("entry", "root", "size")])
    b = few.select("item", *[F.col(c).alias(f"{c}_b") for c in ("entry", "root", "size")])
    pairs = a.join(b, "item").where(
        (F.col("entry_a") < F.col("entry_b")) & (F.col("root_a") != F.col("root_b"))
        & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))) \
        .select(F.col("entry_a").alias("a"), F.col("entry_b").alias("b")).distinct()
    near = staged(_agreeing(pairs, entries), "rare-pairs")
    crowded = listed.where(F.col("n") > RARE_LIST).select(
        F.col("entry").alias("a"), F.col("first").alias("b"))
    return _confirmed(near, sets, percent).union(_crowded_links(crowded, mixed, sets, percent))


def _crowded_links(long: DataFrame, placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups among entries that long lists of rare shingles join, by blocks."""
    near = components(long).withColumnsRenamed({"node": "entry", "root": "cluster"})
    placed = staged(near.join(placed, "entry"), "crowded-clusters")
    sizes = placed.groupBy("cluster", "root").agg(F.count("*").alias("n")).groupBy("cluster") \
        .agg(F.max_by("root", "n").alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")) \
        .where("n > most").select(
            "cluster", "main", F.ceil(F.col("n") / MEMBERS).alias("member_blocks"),
            F.ceil((F.col("n") - F.col("most")) / ASKING).alias("asking_blocks"))

    def block(column: str, salt: int) -> F.Column:
        return F.pmod(F.xxhash64("entry", F.lit(salt)), column)

    def every(column: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(column) - 1))

    full = placed.join(sizes, "cluster").join(sets, "entry")
    columns = ["cluster", "entry", "root", "items"]
    members = full.withColumn("m", block("member_blocks", 1)).select(
        *columns, "m", every("asking_blocks").alias("k"), F.lit(False).alias("asks"))
    asking = full.where("root != main").withColumn("k", block("asking_blocks", 2)).select(
        *columns, every("member_blocks").alias("m"), "k", F.lit(True).alias("asks"))
    return importable(members.unionByName(asking)).groupBy("cluster", "m", "k").applyInArrow(
        lambda table: _links_between(table, percent), "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, percent: int, id_col: str,
             text_col: str) -> DataFrame:
    """``(id, text_key, n_shingles, root)`` per row; rows of one group share a root, which is null
    for texts without words."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    signed = staged(_signed(texts, shingle_words), "signatures")
    entries = staged(
        signed.where("entry is not null").groupBy("entry")
        .agg(F.first(F.struct("id", "text_key", "signature")).alias("one"))
        .select("entry", "one.*"), "entries")

    posted = entries.select("entry", F.posexplode(
        F.slice("signature", 1, COORDINATES - AGREEMENTS + 1)).alias("coordinate", "value"))
    lists = posted.groupBy("coordinate", "value").agg(
        F.count("*").alias("n"),
        F.min_by("entry", F.xxhash64("entry", "coordinate")).alias("drawn")).where("n > 1")
    shared = staged(posted.join(lists, ["coordinate", "value"]), "posting-lists")
    short = shared.where(F.col("n") <= SHORT_LIST).groupBy("coordinate", "value") \
        .agg(F.collect_list("entry").alias("all")) \
        .select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")) \
        .where("a < b").distinct()
    long = shared.where((F.col("n") > SHORT_LIST) & (F.col("entry") != F.col("drawn")))
    drawn = _agreeing(long.select(F.col("entry").alias("a"), F.col("drawn").alias("b"))
                      .distinct(), entries)
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("agreements"), "b"))
    best = drawn.withColumn("rank", rank).where(F.col("rank") <= BEST)
    pairs = staged(_agreeing(short, entries).select("a", "b")
                   .union(best.select(F.least("a", "b"), F.greatest("a", "b"))).distinct(),
                   "candidate-pairs")
    sets = _sets_of(pairs.select(F.col("a").alias("entry")).union(pairs.select("b")), entries,
                    texts, shingle_words)
    links = staged(_confirmed(pairs, sets, percent), "confirmed-links")
    late = staged(_remaining_links(long.select(F.col("entry").alias("a"), F.col("drawn").alias("b")),
                                   components(links), entries, texts, shingle_words, percent),
                  "remaining-links")
    groups = components(links.union(late))

    return signed.join(groups.withColumnRenamed("node", "entry"), "entry", "left").select(
        "id", "text_key", "n_shingles", F.coalesce("root", "entry").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by shingle sets that share at least ``percent`` of their union.

    Words are runs of anything but ASCII white space, with A-Z read as a-z. A text shorter than a
    shingle is one shingle; one without words has none and links with nothing. Returns per row
    its id, ``n_shingles``, ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether that is its own). Rows with equal ids count as documents of
    their own; a null id never names a group that has others.
    """
    rooted = _grouped(docs, shingle_words, percent, id_col, text_col)
    named = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return rooted.join(named, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("smallest", "id").alias("component_id")) \
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, that of smallest id.

    Texts without words link with nothing and all stay. See ``near_duplicates`` for the groups.
    """
    rooted = staged(_grouped(docs, shingle_words, percent, id_col, text_col), "grouped")
    smallest = rooted.where("root is not null").groupBy("root").agg(
        F.min_by(F.struct("id", "text_key"), F.struct(F.col("id").isNull(), "id", "text_key"))
        .alias("one")).select(F.col("one.id").alias("_kept_id"), F.col("one.text_key").alias("_kept_key"))
    wordless = ~F.coalesce(F.col(text_col).rlike(WORD_PATTERN), F.lit(False))
    key = F.xxhash64(F.col(text_col))
    one = docs.where(~wordless).withColumn("_text_key", key).join(
        smallest, (F.col("_text_key") == F.col("_kept_key"))
        & F.col(id_col).eqNullSafe(F.col("_kept_id"))).dropDuplicates(["_kept_id", "_kept_key"])
    return one.select(docs.columns).union(docs.where(wordless))
