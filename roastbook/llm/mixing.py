"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key whose rate is its quality weight, and a
source's documents are taken in the order of their keys as long as they fit in what is
left of the source's word budget. A budget larger than the source gives complete
epochs first; only the rest is selected.

A source may hold a large part of all documents, so its running total is made in
two steps: keys fall into buckets of limited size, and bucket totals are summed up
per source. Only in the bucket in which the budget runs out are documents looked
at one by one. What is left then goes on to later buckets, to documents that are
small enough, until none is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastbook.llm.quality_rules import SYMBOLS
from roastbook.llm.staging import staged
from roastbook.llm.words import n_words

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source is repeated at most so many times.
MOST_EPOCHS = 3
#: Documents of a source that are sorted together, about.
BUCKET_ROWS = 1000
#: Weights are counted in steps of this ratio, to tell how keys are distributed.
WEIGHT_STEP = 1.25


def quality_weight(text: Column) -> Column:
    """Sampling weight of a text, from 0.1 to 1: the share of its characters that are no markup symbols, to the 4th power."""
    plain = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.coalesce(F.pow(plain, F.lit(4)), F.lit(0.1)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """(source, number, documents, source_size, target) from rows with ``source``, ``size`` and ``rows``.

    Sources share the total size by weight; none gets more than ``most`` times
    its own size, and what is above goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    # The sources that reach their limit are those with the least limit per weight. Taking them out one by one raises
    # what a unit of weight gets as long as they are below it, so the share sought is the largest one.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
    unit = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("unit", unit).withColumn("unit", F.max("unit").over(everything))
    target = F.least(F.col("most").cast("double"), F.col("unit") * F.col("weight"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", number.alias("number"), "documents", "source_size", target.alias("target"))


def _with_levels(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``levels``: how many documents of the source have a weight near each power of ``WEIGHT_STEP``."""
    step = F.round(F.log(F.col("weight")) / F.log(F.lit(WEIGHT_STEP))).cast("int")
    levels = (
        sizes.groupBy("source", step.alias("step")).agg(F.count("*").alias("n"))
        .groupBy(F.col("source").alias("of")).agg(F.array_sort(F.collect_list(F.struct("step", "n"))).alias("levels"))
    )
    return targets.join(levels, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _keyed(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """``sizes`` with what their source gets, their sampling key and its bucket.

    Buckets follow the distribution that the source's weights give its keys, so they hold about equally many documents.
    """
    sources = sources.withColumnRenamed("source", "of")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_hash"), 11) + 1) / F.lit(float(1 << 53))
    below = F.aggregate(
        "levels", F.lit(0.0), lambda total, at: total + at["n"] * (1 - F.exp(-F.col("key") * F.pow(F.lit(WEIGHT_STEP), at["step"])))
    )
    keyed = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("key", -F.log(draw) / F.col("weight"))
    return keyed.withColumn("bucket", F.floor(below / BUCKET_ROWS).cast("long")).drop("of", "levels", "documents", "weight")


def _selected(keyed: DataFrame, budgets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that fill the budgets (``number``, ``left``), in two parts.

    (number, runs): in buckets between ``after`` and ``upto``, all documents of at most ``size`` words are taken. (number,
    id, text_hash, rows, more): so many of these rows are taken in the buckets where a budget ran out.
    """
    state = staged(budgets.select("number", F.lit(-1).cast("long").alias("after"), "left"), "budgets")
    runs = filled = None
    while not state.isEmpty():
        fits = keyed.filter("size > 0").join(state, "number").filter("bucket > after and size <= left")
        upto = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        totals = fits.groupBy("number", "after", "left", "bucket").agg(F.sum(F.col("size") * F.col("rows")).alias("total"))
        full = totals.withColumn("running", F.sum("total").over(upto)).filter("running > left")
        full = full.groupBy("number").agg(F.min(F.struct("bucket", (F.col("left") - F.col("running") + F.col("total")).alias("left"))).alias("full"))
        ends = staged(state.join(full, "number", "left").select("number", "after", F.col("full.bucket").alias("upto"), F.col("left").alias("size"), F.col("full.left").alias("left")), "ends")
        runs = ends if runs is None else runs.union(ends)

        # One bucket of each source, in the order of the keys: of each document as many rows as still fit.
        order = F.array_sort(F.collect_list(F.struct("key", "id", "text_hash", "size", "rows")))
        rows = fits.select("number", "bucket", "key", "id", "text_hash", "size", "rows").join(
            ends.select("number", F.col("upto").alias("bucket"), "left"), ["number", "bucket"]
        ).groupBy("number", "bucket", "left").agg(order.alias("rows"))
        kind = keyed.schema["id"].dataType.simpleString()
        none = F.array().cast(f"array<struct<id:{kind},text_hash:bigint,rows:bigint,more:bigint>>")

        def take(state: Column, row: Column) -> Column:
            more = F.least(row["rows"], F.floor(state["left"] / row["size"])).cast("long")
            one = F.array(F.struct(row["id"].alias("id"), row["text_hash"].alias("text_hash"), row["rows"].alias("rows"), more.alias("more")))
            return F.struct((state["left"] - more * row["size"]).alias("left"), F.when(more > 0, F.concat(state["taken"], one)).otherwise(state["taken"]).alias("taken"))

        last = staged(rows.select("number", "bucket", F.aggregate("rows", F.struct("left", none.alias("taken")), take).alias("end")), "filled")
        taken = last.select("number", F.inline("end.taken"))
        filled = taken if filled is None else filled.union(taken)
        state = last.select("number", F.col("bucket").alias("after"), F.col("end.left").alias("left")).filter("left >= 1")
    if runs is None:
        runs, filled = state.selectExpr("number", "after", "after as upto", "left as size"), keyed.selectExpr("number", "id", "text_hash", "rows", "rows as more").limit(0)
    return runs.groupBy("number").agg(F.collect_list(F.struct("after", "upto", "size")).alias("runs")), filled


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, quality: Column | None, *more: Column) -> DataFrame:
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text).alias("text_hash"), n_words(text).alias("size"),
        (quality_weight(text) if quality is None else quality).cast("double").alias("weight"), *more,
    )


def _mix(measured: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What the mix takes: the keyed entries, one for all rows that are alike; the sources; and the two parts of ``_selected``."""
    sizes = staged(measured.groupBy("id", "source", "text_hash").agg(
        F.count("*").alias("rows"), F.max("size").alias("size"), F.max("weight").alias("weight")
    ), "sizes")
    targets = staged(source_targets(sizes), "targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = staged(_with_levels(sizes, targets.withColumn("epochs", epochs)), "sources")
    keyed = staged(_keyed(sizes, sources, seed), "keys")
    left = F.col("target") - F.col("epochs") * F.col("source_size")
    return keyed, sources, *_selected(keyed, sources.select("number", left.alias("left")).filter("left >= 1"))


def _taken(keyed: DataFrame, runs: DataFrame, filled: DataFrame) -> DataFrame:
    """``keyed`` with ``epochs``, ``in_run`` (all rows alike are taken once more) and else ``more`` of ``of_rows`` (so many of them are)."""
    filled = filled.select(
        F.col("number").alias("in_source"), F.col("id").alias("of"), F.col("text_hash").alias("of_text"), F.col("rows").alias("of_rows"), "more"
    )
    same = (F.col("number") == F.col("in_source")) & F.col("id").eqNullSafe(F.col("of")) & F.col("text_hash").eqNullSafe(F.col("of_text"))
    in_run = F.exists("runs", lambda r: (F.col("bucket") > r["after"]) & (F.col("bucket") < F.coalesce(r["upto"], F.lit((1 << 63) - 1))) & (F.col("size") <= r["size"]))
    return keyed.join(runs, "number", "left").join(filled, same, "left").withColumns({
        "epochs": F.when(F.col("size") > 0, F.col("epochs")).otherwise(0), "in_run": (F.col("size") > 0) & F.coalesce(in_run, F.lit(False)),
        "more": F.coalesce("more", F.lit(0)), "of_rows": F.coalesce("of_rows", F.lit(0)),
    }).drop("in_source", "of", "of_text", "runs")


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """How often each document is taken: (id, source, text_hash, rows, size, source_size, target, copies).

    ``size`` counts words; ``copies`` is 0 to 3. Equal input gives an equal plan, however it is partitioned. Rows
    that are alike in id, source and text form one entry (``rows``), or two if only some of them are taken once more.
    What a source's budget leaves unused is less than its smallest text that could be taken once more. Null texts have
    size 0 and are never taken; null sources form a source of their own, the last one in order.
    """
    parts = F.array(
        F.struct(F.col("more").alias("rows"), (F.col("epochs") + 1).alias("copies")), F.struct((F.col("rows") - F.col("more")).alias("rows"), F.col("epochs").alias("copies"))
    )
    keyed, _, runs, filled = _mix(_measured(docs, id_col, text_col, source_col, quality), seed)
    entries = _taken(keyed, runs, filled).withColumn("more", F.when(F.col("in_run"), F.col("rows")).otherwise(F.col("more")))
    entries = entries.withColumn("part", F.explode(parts)).filter("part.rows > 0")
    return entries.select("id", "source", "text_hash", "part.rows", "size", "source_size", "target", "part.copies")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with the columns of ``docs``, whatever their names.

    What is taken follows from a document and its source's row, so texts stay where they are and are not joined with a plan of their size.
    """
    measured = lambda *more: _measured(docs, id_col, text_col, source_col, None, *more)
    _, sources, runs, filled = _mix(measured(), seed)
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    chosen = _taken(_keyed(measured(doc), sources, seed), runs, filled)
    some = "not in_run and more > 0 and more < of_rows"
    once_more = (F.col("in_run") | (F.col("more") > 0)).cast("int")
    taken = chosen.filter(f"not ({some})").select("doc", (F.col("epochs") + once_more).alias("copies")).filter("copies > 0")
    if not filled.filter("more > 0 and more < rows").isEmpty():
        # Rows alike are numbered in runs of limited length, as there may be any number of them.
        entry = ["id", "source", "text_hash"]
        rows = chosen.filter(some).withColumn("row", F.monotonically_increasing_id())
        rows = staged(rows.withColumn("run", F.shiftright("row", 13)), "rows")
        before = Window.partitionBy(*entry).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        runs = rows.groupBy(*entry, "run").agg(F.count("*").alias("n")).select("run", F.xxhash64(*entry).alias("entry"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
        number = F.col("before") + F.row_number().over(Window.partitionBy("entry", "run").orderBy("row"))
        rows = rows.withColumn("entry", F.xxhash64(*entry)).join(runs, ["entry", "run"]).withColumn("number", number)
        taken = taken.union(rows.select("doc", (F.col("epochs") + (F.col("number") <= F.col("more")).cast("int")).alias("copies")).filter("copies > 0"))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mixture(spark, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    plan = mixing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    rows = plan.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return rows.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
