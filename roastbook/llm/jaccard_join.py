"""Exact Jaccard self-join of documents on word shingles.

Texts with equal shingle sets form one class, and one row stands for it. Two
classes can only reach the threshold if they share a shingle among the first
few of each set, in one common order that puts frequent shingles last. Classes
that share such a shingle and lie in the same or the next size band meet in a
tile. There the bit counts of hashed bitmaps bound their overlap from above;
pairs that may reach the threshold are checked on the sorted shingle arrays.

A family of near copies would fill its tiles with links between all its
members. So each class is first checked against an anchor, a member of its tiles
that other classes are checked against too. Groups that this leaves apart are
checked by one pair of each two that share other anchors, and tiles then compare
only classes that are not yet connected. Large tiles are cut into blocks that are
compared pair by pair in separate tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.llm.components import connected_components
from roastbook.llm.shingles import shingle_sets
from roastbook.llm.staging import staged

#: A shingle in more than this share of a batch of documents counts as frequent there.
FREQUENT_SHARE = 0.001
#: At most so many frequent shingles are put last; more would only cost memory, fewer only speed.
MOST_FREQUENT = 1 << 18
#: Classes of one tile that one task compares with each other.
BLOCK_ROWS = 4000
#: Up to so many ids are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Numbers that turn row ids, by exclusive or, into orders in which anchors are chosen.
ORDERS = tuple(np.random.Generator(np.random.PCG64(13)).integers(0, 1 << 62, 8).tolist())
#: Pairs whose bitmaps are compared in one go.
PAIRS_AT_ONCE = 1 << 18
#: Tiles, the lowest ones, that a class names wherever it goes, so that tiles do not report the same pair again.
NAMED_TILES = 8


def _frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Hashes of frequent shingles, rarest first. They set an order only; results never depend on them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), words))
            if not sets:
                continue
            flat = np.sort(np.concatenate(sets))
            least = max(8, math.ceil(FREQUENT_SHARE * len(sets)))
            # A value that fills `least` places of the sorted array equals the one `least - 1` places on.
            found = np.unique(flat[: len(flat) - least + 1][flat[: len(flat) - least + 1] == flat[least - 1 :]])
            times = np.searchsorted(flat, found, side="right") - np.searchsorted(flat, found)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["shingle", "times"])

    found = (
        texts.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "shingle").limit(MOST_FREQUENT).toPandas()
    )
    return found["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]


def _bitmap_words(band: int, percent: int, bits: int = 1) -> int:
    """64-bit words of the bitmaps compared in a size band: a power of two with ``bits`` or more for each shingle.

    One bit for each does for the members of tiles, which are many. It lets pairs down to a similarity of 0.75 pass for 0.8,
    so the pairs found are compared again with four bits for each.
    """
    largest = (100 / percent) ** (band + 1)
    return 1 << max(0, math.ceil(math.log2(max(1.0, largest * bits / 64))))


def _signatures(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """One row per document: set size, size band, digest of the set, its first shingles and its bitmap."""
    order = np.argsort(frequent, kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))
    step = math.log(100 / percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, places = shared.value
        for batch in batches:
            sizes, bands, digests, firsts, bitmaps, sketches = [], [], [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                n = len(found)
                sizes.append(n)
                if not n:
                    bands.append(None), digests.append(None), firsts.append(None), bitmaps.append(None), sketches.append(None)
                    continue
                band = int(math.log(n) / step)
                length = n - -(-percent * n // 100) + 1
                at = np.searchsorted(common, found)
                last = np.zeros(n, bool)
                inside = at < len(common)
                last[inside] = common[at[inside]] == found[inside]
                first = found[~last][:length]
                if len(first) < length:
                    late = found[last][np.argsort(places[at[last]], kind="stable")]
                    first = np.concatenate([first, late[: length - len(first)]])
                bits, few = 64 * _bitmap_words(band + 1, percent, 4), 64 * _bitmap_words(band + 1, percent)
                parity = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                bands.append(band)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                firsts.append(first.view(np.int64))
                bitmaps.append(np.packbits(parity.astype(np.uint8), bitorder="little").tobytes())
                folded = np.bitwise_xor.reduce(parity.astype(np.uint8).reshape(-1, few), axis=0)
                sketches.append(np.packbits(folded, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bands, pa.int32()), pa.array(digests, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary()), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "band", "digest", "firsts", "bitmap", "sketch"],
            )

    schema = "id long, n_shingles long, band int, digest binary, firsts array<long>, bitmap binary, sketch binary"
    return staged(docs.mapInArrow(sign, schema).withColumn("row", F.monotonically_increasing_id()), "signatures")


def _tiles(classes: DataFrame) -> DataFrame:
    """(tile, row, band, weight, anchor_0, ...): classes that share a first shingle.

    Shingles that the same classes share make one tile, whose weight is their number. The anchors are members of the
    tile, each the first one in an order of its own that is common to all tiles.
    """
    # Dealt out once: the totals and the join use the same columns, so both read the same exchange.
    keys = classes.select(F.explode("firsts").alias("tile"), "row", "band").filter("tile is not null and row is not null").repartition("tile")
    anchors = {f"anchor_{k}": F.min(F.col("row").bitwiseXOR(F.lit(order))) for k, order in enumerate(ORDERS)}
    shared = keys.groupBy("tile").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("row", "band")).alias("who"), *(a.alias(c) for c, a in anchors.items())
    ).filter("members > 1")
    tiles = shared.groupBy("members", "who", *anchors).agg(F.min("tile").alias("tile"), F.count("*").alias("weight"))
    return staged(keys.join(tiles.drop("members", "who"), "tile"), "tiles")


def _anchors(tiles: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(row, anchor, votes): each class with the anchors, one for each order, that it meets in most of its tiles.

    Anchors whose size rules the threshold out are left away.
    """
    anchors = [F.struct(F.lit(k).alias("k"), F.col(f"anchor_{k}").bitwiseXOR(F.lit(order)).alias("anchor")) for k, order in enumerate(ORDERS)]
    met = tiles.select("row", "weight", F.inline(F.array(*anchors))).filter("anchor <> row")
    votes = met.groupBy("row", "k", "anchor").agg(F.sum("weight").alias("votes"))
    best = votes.groupBy("row", "k").agg(F.max(F.struct("votes", "anchor")).alias("best"))
    sizes = classes.select("row", "n_shingles")
    sized = best.select("row", "best.anchor", "best.votes").distinct().join(sizes.toDF("row", "n"), "row").join(sizes.toDF("anchor", "m"), "anchor")
    fits = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return staged(sized.filter(fits).select("row", "anchor", "votes"), "anchors")


def _bridges(anchors: DataFrame, components: DataFrame) -> DataFrame:
    """(a, b): of the classes and anchors in different components, one pair for any two components."""
    sides = anchors.join(components.toDF("row", "c"), "row", "left").join(components.toDF("anchor", "d"), "anchor", "left")
    sides = sides.withColumns({"c": F.coalesce("c", "row"), "d": F.coalesce("d", "anchor")}).filter("c <> d")
    best = sides.groupBy(F.least("c", "d").alias("c"), F.greatest("c", "d").alias("d")).agg(F.max(F.struct("votes", "row", "anchor")).alias("best"))
    return best.select(F.col("best.row").alias("a"), F.col("best.anchor").alias("b"))


def _with_room(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bitmaps leave room for the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                width = min(len(x), len(y))
                x, y = (np.bitwise_xor.reduce(z.reshape(-1, width), axis=0) for z in (x, y))
                keep.append((100 + percent) * ((n - int(np.bitwise_count(x ^ y).sum())) // 2) >= percent * n)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda k: classes.select(F.col("row").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("bitmap").alias(f"bits_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "bits_a", "bits_b").mapInArrow(compare, "a long, b long")


def _may_link(percent: int):
    """Comparison of tile members: pairs of unconnected classes whose bitmaps leave room for the threshold."""

    def met_before(named: np.ndarray, tiles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether both classes of a pair name a lower tile. Never so in the lowest tile that they share."""
        found = np.zeros(len(a), bool)
        theirs = named[b]
        for mine in named[a].T:
            found |= (mine < tiles[a]) & (theirs == mine[:, None]).any(1)
        return found

    def within(tile: dict[str, np.ndarray], bitmaps: list[bytes], named: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n = len(tile["row"])
        change = np.zeros(n, bool)
        change[0] = True
        for c in ("tile", "level", "part"):
            change[1:] |= tile[c][1:] != tile[c][:-1]
        first = np.flatnonzero(change)
        end = np.repeat(np.append(first[1:], n), np.diff(np.append(first, n)))
        partners = end - np.arange(n) - 1
        upto = np.cumsum(partners)
        at = 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
            times = partners[at:to]
            i = np.repeat(np.arange(at, to), times)
            j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(times) - times, times)
            at = to
            small, large = np.minimum(tile["n"][i], tile["n"][j]), np.maximum(tile["n"][i], tile["n"][j])
            fits = (
                (tile["component"][i] != tile["component"][j])
                & (100 * small >= percent * large)
                & (tile["home"][i] | tile["home"][j])
                & ((tile["block"][i] != tile["block"][j]) | tile["diagonal"][i])
            )
            i, j = i[fits], j[fits]
            for level in np.unique(tile["level"][i]):
                here = tile["level"][i] == level
                a, b = i[here], j[here]
                width = _bitmap_words(int(level), percent)
                used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                bits = np.zeros((len(used), width), np.uint64)
                for k, x in enumerate(used.tolist()):
                    words = np.frombuffer(bitmaps[x], np.uint64)
                    bits[k] = np.bitwise_xor.reduce(words.reshape(-1, width), axis=0)
                p, q = place[: len(a)], place[len(a) :]
                apart = np.zeros(len(a), np.int64)
                for w in range(width):
                    apart += np.bitwise_count(bits[p, w] ^ bits[q, w])
                total = tile["n"][a] + tile["n"][b]
                room = (100 + percent) * ((total - apart) // 2) >= percent * total
                a, b = a[room], b[room]
                new = ~met_before(named, tile["tile"], a, b)
                yield tile["row"][a[new]], tile["row"][b[new]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: pa.Table | None = None
        for batch in chain(batches, [None]):
            table = left if batch is None else pa.Table.from_batches([batch])
            if batch is not None and left is not None:
                table = pa.concat_tables([left, table])
            left = None
            if table is None or not len(table):
                continue
            if batch is not None:  # the last tile may go on in the next batch
                keys = [table[c].to_numpy() for c in ("tile", "level", "part")]
                same = np.logical_and.reduce([k == k[-1] for k in keys])
                cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
                table, left = table.slice(0, cut), table.slice(cut)
                if not len(table):
                    continue
            columns = {c: table[c].to_numpy() for c in table.column_names if c not in ("bitmap", "named")}
            named = table["named"].combine_chunks().flatten().to_numpy().reshape(-1, NAMED_TILES)
            for a, b in within(columns, table["bitmap"].to_pylist(), named):
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return compare


def _candidates(tiles: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of classes in different components that share a tile and may reach the threshold."""
    members = tiles.select("tile", "row", "band").join(components.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row")
    )
    # Both the band of a class and the next one are levels of its tiles: adjacent bands meet at the upper one.
    levels = members.select("*", F.explode(F.array("band", F.col("band") + 1)).alias("level")).withColumn("home", F.col("level") == F.col("band"))
    mixed = levels.groupBy("tile", "level").agg(
        F.count("*").alias("rows"), F.min("component").alias("least"), F.max("component").alias("most"), F.max("home").alias("any_home")
    ).filter("least < most and any_home")
    levels = (
        levels.join(mixed.select("tile", "level", "rows"), ["tile", "level"])
        .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .withColumn("diagonal", F.col("part") % (F.col("blocks") + 1) == 0)
    )
    filler = F.array_repeat(F.lit((1 << 63) - 1), NAMED_TILES)
    named = tiles.groupBy("row").agg(F.slice(F.concat(F.sort_array(F.collect_list("tile")), filler), 1, NAMED_TILES).alias("named"))
    sides = classes.select("row", F.col("n_shingles").alias("n"), F.col("sketch").alias("bitmap")).join(named, "row")
    rows = levels.join(sides, "row").select(
        "tile", "level", "part", "block", "diagonal", "home", "row", "component", "n", "bitmap", "named"
    )
    rows = rows.repartition("tile", "level", "part").sortWithinPartitions("tile", "level", "part")
    return rows.mapInArrow(_may_link(percent), "a long, b long").distinct()


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that reach the threshold, by intersecting their sorted shingle arrays.

    Texts travel to the pairs, not shingles: they take a fraction of the room once compressed, and are quick to cut again. Those of
    ``a`` are read together with their pairs and go straight to ``b``, which many pairs share.
    """
    pairs = staged(pairs, "pairs")
    keys = classes.select("row", "id", "digest")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], ["id", "text", "digest"])

    def with_text(wanted: DataFrame) -> DataFrame:
        wanted = staged(wanted, "wanted")
        ids = staged(wanted.select("id").distinct(), "ids")
        if ids.count() <= BROADCAST_ROWS:  # spares a shuffle of all texts
            ids = F.broadcast(ids)
        texts = docs.join(ids, "id", "left_semi").select("id", "text")
        # Repeated rows give the same text again; one of them is enough.
        return texts.mapInArrow(digest, "id long, text string, digest binary").join(wanted, ["id", "digest"]).drop("id", "digest")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append((100 + percent) * common >= percent * (len(x) + len(y)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = with_text(pairs.join(keys.withColumnRenamed("row", "a"), "a")).withColumnRenamed("text", "x")
    right = with_text(pairs.select("b").distinct().join(keys.withColumnRenamed("row", "b"), "b")).withColumnRenamed("text", "y")
    both = left.join(right, "b").select("a", "b", "x", "y")
    return both.mapInArrow(check, "a long, b long")


def ngram_jaccard_join(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Two documents link when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest id that a document reaches by links, itself included. Words are runs
    without ASCII white space, with A-Z as a-z; a shorter text is one shingle. No
    link is missed.

    Null and empty texts have no shingles and link with nothing. Rows that share
    an id are compared as separate documents. A null id stays null; such a row only
    links with rows that have the same shingles. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(docs, words, percent, _frequent_shingles(docs.select("text"), words))
    narrow = signed.select("row", "id", "n_shingles", "digest")
    # A row with an id stands for its class, as links are checked on the text found by that id.
    representatives = staged(narrow.filter("digest is not null").groupBy("digest").agg(
        F.coalesce(F.min(F.when(F.col("id").isNotNull(), F.col("row"))), F.min("row")).alias("class"), F.count("*").alias("members")
    ), "representatives")
    # Copies are fewer than classes; while their list is small enough to be broadcast, signatures are not shuffled to tell them apart.
    copies = narrow.join(representatives.filter("members > 1"), "digest").filter("row <> class").select("row")
    classes = signed.join(staged(copies, "copies"), "row", "left_anti").filter("id is not null and digest is not null")
    tiles = _tiles(classes)
    anchors = _anchors(tiles, classes, percent)
    first = anchors.groupBy(F.col("row").alias("a")).agg(F.max(F.struct("votes", "anchor")).getField("anchor").alias("b"))
    near = staged(_linked(_with_room(first, classes, percent), classes, docs, words, percent), "near")
    bridges = _with_room(_bridges(anchors, connected_components(near)), classes, percent)
    near = near.union(staged(_linked(bridges, classes, docs, words, percent), "near"))
    candidates = _candidates(tiles, classes, connected_components(near), percent)
    rest = _linked(_with_room(candidates, classes, percent), classes, docs, words, percent)
    components = connected_components(near.union(rest))
    labelled = (
        narrow.join(representatives.drop("members"), "digest", "left").join(components.toDF("class", "component"), "class", "left")
        .withColumn("component", F.coalesce("component", "class", "row"))
    )
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "component").select(F.col("id").alias(id_col), "n_shingles", "component_id")


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return ngram_jaccard_join(spark.read.parquet(f"{data_dir}/documents.parquet"))
