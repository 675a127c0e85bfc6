"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions and each projection is cut
into steps; vectors that agree in all projections of a table share a bucket.
Buckets of several tables propose pairs, and each pair is checked by its exact
cosine. Equal vectors are collapsed first. A bucket is compared as a matrix, in
blocks, and gives link counts and one link per member, never all its pairs. A
pair that meets in several tables counts in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.llm.components import connected_components
from roastbook.llm.staging import staged

#: Width of a step on a projection of unit vectors.
STEP = 2.0
#: Chance to find a pair right at the threshold; closer pairs have a higher one.
RECALL = 0.98
#: Vectors of one bucket that a task compares with each other.
BLOCK_ROWS = 1000


def _meet(distance: float) -> float:
    """Chance that two points at a distance fall in the same step of a random projection."""
    r = STEP / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def hash_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """(projections in a table, tables) so that unrelated vectors rarely meet and pairs at the threshold are found."""
    projections = max(4, math.ceil(math.log(max(vectors, 2)) / -math.log(_meet(math.sqrt(2)))))
    found = _meet(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - found))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes of doubles; null for null, zero and non-finite vectors."""
    for batch in batches:
        units = []
        for values in batch.column(2).to_pylist():
            unit = None
            if values and None not in values:
                v = np.array(values, np.float64)
                largest = np.abs(v).max()
                if np.isfinite(largest) and largest > 0:
                    v = v / largest
                    unit = (v / np.sqrt((v * v).sum())).tobytes()
            units.append(unit)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())], ["id", "label", "unit"])


def _buckets(projections: int, tables: int):
    """Adds the bucket of each vector in each table."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        rng = np.random.Generator(np.random.PCG64(5))
        shifts = rng.uniform(0, 1, projections * tables)
        mix = rng.integers(1, 1 << 62, projections, dtype=np.int64) * 2 + 1
        for batch in batches:
            units, keys = batch.column(2).to_pylist(), []
            for unit in units:
                v = np.frombuffer(unit)
                if len(v) not in directions:
                    directions[len(v)] = np.random.Generator(np.random.PCG64(len(v))).normal(size=(len(v), projections * tables))
                steps = np.floor(v @ directions[len(v)] / STEP + shifts).astype(np.int64)
                keys.append((steps.reshape(tables, projections) * mix).sum(1) + len(v))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    return project


def _compare(cosine: float):
    """Links inside buckets: (row, links, to), where ``to`` connects a row with another of its component, or itself."""

    def block(rows: pa.Table) -> pa.RecordBatch | None:
        turn, part = rows["turn"][0].as_py(), rows["block"].to_numpy()
        units = np.stack([np.frombuffer(x) for x in rows["unit"].to_pylist()])
        keys, row, times = np.array(rows["keys"].to_pylist()), rows["row"].to_numpy(), rows["times"].to_numpy()
        linked = units @ units.T >= cosine
        np.fill_diagonal(linked, False)
        if not rows["diagonal"][0].as_py():
            linked &= part[:, None] != part[None, :]
        if not linked.any():
            return None
        new = linked.copy()
        for t in range(turn):
            new &= keys[:, t][:, None] != keys[:, t][None, :]
        to, seen = row.copy(), np.zeros(len(row), bool)
        for i in np.flatnonzero(linked.any(1)):
            edge = np.zeros(len(row), bool)
            edge[i] = not seen[i]
            while edge.any():
                seen |= edge
                to[edge] = row[i]
                edge = linked[edge].any(0) & ~seen
        return pa.RecordBatch.from_arrays([pa.array(row), pa.array((new * times[None, :]).sum(1)), pa.array(to)], ["row", "links", "to"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: pa.Table | None = None
        for batch in chain(batches, [None]):
            table = left if batch is None else pa.concat_tables([*([left] if left is not None else []), pa.Table.from_batches([batch])])
            left = None
            if table is None or not len(table):
                continue
            same = np.ones(len(table) - 1, bool)
            for c in ("turn", "bucket", "label", "part"):
                values = table[c].to_numpy()
                same &= values[1:] == values[:-1]
            starts = np.append(0, np.flatnonzero(~same) + 1)
            ends = np.append(starts[1:], len(table))
            if batch is not None:  # the last bucket may go on in the next batch
                left, starts, ends = table.slice(starts[-1]), starts[:-1], ends[:-1]
            for a, b in zip(starts.tolist(), ends.tolist()):
                if b - a > 1 and (found := block(table.slice(a, b - a))) is not None:
                    yield found

    return compare


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    Two vectors link when their labels are equal and their cosine, in double precision, is ``cosine`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the rows with that id. No pair below the threshold links; a pair right at it is found with a chance
    of 0.98, and closer ones more surely.

    Null labels, null, empty and zero vectors, and vectors with null or non-finite parts link with nothing. Repeated
    rows link with each other. Vectors of different lengths never link.
    """
    chosen = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"))
    units = staged(chosen.mapInArrow(_units, "id long, label long, unit binary").withColumn("row_id", F.monotonically_increasing_id()), "units")
    usable = units.filter("label is not null and unit is not null")
    classes = staged(usable.groupBy("label", "unit").agg(F.min("row_id").alias("row"), F.count("*").alias("times")), "classes")

    projections, tables = hash_plan(classes.count(), cosine)
    hashed = staged(
        classes.select("row", "label", "unit", "times").mapInArrow(
            _buckets(projections, tables), "row long, label long, unit binary, times long, keys array<long>"
        ),
        "hashed",
    )
    places = hashed.select("row", "label", F.posexplode("keys").alias("turn", "bucket"))
    shared = places.groupBy("turn", "bucket", "label").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = (
        places.join(shared, ["turn", "bucket", "label"])
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .withColumn("diagonal", F.col("part") % (F.col("blocks") + 1) == 0)
        .select("turn", "bucket", "label", "part", "block", "diagonal", "row")
    )
    order = ["turn", "bucket", "label", "part"]
    rows = blocks.join(hashed.drop("label"), "row").repartition(*order).sortWithinPartitions(*order)
    links = staged(rows.mapInArrow(_compare(cosine), "row long, links long, to long"), "vector-links")

    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("row").alias("a"), F.col("to").alias("b")))
    grouped = classes.join(counts, "row", "left").join(components.withColumnRenamed("node", "row"), "row", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "row").alias("component")
    )
    found = units.join(grouped, ["label", "unit"], "left").withColumn("component", F.coalesce("component", "row_id"))
    smallest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(smallest, "component").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_vectors(spark, data_dir: str) -> DataFrame:
    """Every embedding with its direct links and its group of near duplicates."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
