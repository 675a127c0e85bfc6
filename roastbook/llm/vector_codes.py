"""Vectors compressed to a few bytes by product quantisation, exact in whole numbers.

A vector is cut into parts, and each part is coded by the nearest entry of a codebook that a few rounds of k-means learn
from all vectors. Between rounds a part keeps lower bounds on its distance to groups of entries, each stamped with the
round that measured it. The history of codebooks tells how far an entry has moved since that round, start to end: less
than the sum of its single moves. Only where a bound less that distance can't rule a group out is the group measured again.
All distances, sums and averages are exact, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastbook.llm.staging import shared_folder

#: Whole steps in a unit of a component.
SCALE = 1024
#: Components are held within this many steps, so that squared distances fit in 64 bits.
MOST_STEPS = 1 << 28
#: Up to this size, squared distances are exact in doubles.
_EXACT = 1 << 22
#: Neighbouring entries that share a lower bound.
GROUP = 64


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to entries."""
    if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) <= _EXACT:
        a, b = x.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - e) ** 2).sum(1) for e in entries], axis=1)


class PartCoder:
    """Finds the nearest entry of one part position for many rows, given all codebooks so far."""

    def __init__(self, history: list[np.ndarray]):
        self.entries, self.round = history[-1], len(history) - 1
        self.starts = np.arange(0, len(self.entries), GROUP)
        moved = [np.sqrt(((self.entries - old).astype(np.float64) ** 2).sum(1)) for old in history]
        #: By round and group, how far any of its entries now is from where it was in that round.
        self.moved = np.stack([np.maximum.reduceat(m, self.starts) for m in moved])

    def assign(self, x: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> np.ndarray:
        """Brings codes, bounds and stamps up to date in place; returns the exact squared distances.

        Equal distances go to the lower index. New rows have code, bounds and stamps of 0.
        """
        best = ((x - self.entries[code]) ** 2).sum(1)
        for g, start in enumerate(self.starts):
            reach = np.sqrt(best.astype(np.float64)) * (1 + 1e-6)
            rows = np.flatnonzero(bound[:, g] - self.moved[stamp[:, g], g] * (1 + 1e-6) <= reach)
            d = _squares(x[rows], self.entries[start : start + GROUP])
            k = d.argmin(1)
            least = d[np.arange(len(rows)), k]
            better = (least < best[rows]) | ((least == best[rows]) & (start + k < code[rows]))
            best[rows[better]], code[rows[better]] = least[better], start + k[better]
            bound[rows, g], stamp[rows, g] = np.sqrt(least.astype(np.float64)) * (1 - 1e-6), self.round
        return best


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as whole steps in bytes; null for null vectors and those with null or non-finite components."""
    for batch in batches:
        steps = []
        for values in batch.column(2).to_pylist():
            whole = None
            if values and None not in values:
                v = np.array(values, np.float64)
                if np.isfinite(v).all():
                    whole = np.clip(np.floor(v * SCALE), -MOST_STEPS, MOST_STEPS).astype("<i4").tobytes()
            steps.append(whole)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(steps, pa.binary())], ["id", "label", "steps"])


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """Equally long binary values as the rows of a matrix that can be changed."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width).copy()


def _rows(matrix: np.ndarray) -> pa.Array:
    data, size = matrix.tobytes(), matrix.itemsize * matrix.shape[1]
    return pa.array([data[k : k + size] for k in range(0, len(data), size)], pa.binary())


_STATE = "code binary, bounds binary, stamps binary"


def _round(history: list[np.ndarray], last: bool):
    """One pass over the vectors: codes by the newest codebooks, and, unless it is the last, the sums that move them.

    ``history`` holds all codebooks so far, each of the shape (parts, entries, components of a part).
    """
    parts, entries, width = history[-1].shape
    groups = -(-entries // GROUP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [PartCoder([books[p] for books in history]) for p in range(parts)]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        key_types = None
        for batch in batches:
            key_types = key_types or [c.type for c in batch.columns[:2]]
            if not len(batch):
                continue
            x = _matrix(batch.column(2), "<i4", parts * width).astype(np.int64).reshape(-1, parts, width)
            code, bounds, stamps = (
                _matrix(batch.column(k), kind, n)
                for k, kind, n in ((3, np.uint8, parts), (4, "<f4", parts * groups), (5, np.uint8, parts * groups))
            )
            error = np.zeros(len(x), np.int64)
            for p, coder in enumerate(coders):
                chosen, own = code[:, p].astype(np.int64), slice(p * groups, (p + 1) * groups)
                error += coder.assign(x[:, p], chosen, bounds[:, own], stamps[:, own])
                code[:, p] = chosen
                np.add.at(sums[p], chosen, np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
            if last:
                codes = [c.hex() for c in _rows(code).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes), pa.array(error)], ["id", "label", "code", "error"])
            else:
                columns = [*batch.columns[:3], _rows(code), _rows(bounds), _rows(stamps), pa.nulls(len(x), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "steps", "code", "bounds", "stamps", "sums"])
        if not last and key_types:
            columns = [pa.nulls(1, t) for t in key_types] + [pa.nulls(1, pa.binary())] * 4 + [pa.array([sums.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "steps", "code", "bounds", "stamps", "sums"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for sums in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
        total = np.frombuffer(sums, np.int64) + (0 if total is None else total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])


class _Table:
    """A table in the shared folder that the job makes anew each round and removes once the next one is whole."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, None

    def write(self, df: DataFrame) -> DataFrame:
        path, old = shared_folder(self.spark, "vector-codes"), self.path
        df.write.option("compression", "zstd").parquet(f"{path}/table")
        self.path = path
        if old:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(df.schema).parquet(f"{path}/table")


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = 4,
    entries: int = 256, rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that give the vectors back roughly.

    The frame has the columns ``id``, ``label``, ``code`` (the entry of each part, two hex digits each) and ``error`` (the
    squared distance to the entries, in steps of 1 / 1024). The codebooks have the shape (parts, entries, components).
    They start as the parts of the vectors with the smallest ids and are moved ``rounds`` times.

    Vectors that are null, empty, or hold null or non-finite components are left out, and so are those whose length differs
    from that of the vector with the smallest id. Components beyond 262144 count as 262144. Repeated rows are coded each;
    among equal ids the start takes vectors by their bytes; null ids come last. An empty table gives no rows and no
    entries. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook holds 1 to 256 entries")
    keys = [vectors.schema[c].dataType.simpleString() for c in (id_col, label_col)]
    columns = f"id {keys[0]}, label {keys[1]}, steps binary"
    table = _Table(vectors.sparkSession)
    whole = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector_col).mapInArrow(_steps, columns)
    rows = table.write(whole.filter("steps is not null"))
    order = [F.col("id").asc_nulls_last(), "steps"]
    first = rows.orderBy(*order).limit(1).collect()
    if not first:
        return rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    size = len(first[0].steps)
    if size // 4 % parts:
        raise ValueError(f"vectors of {size // 4} components can't be cut into {parts} equal parts")
    rows = rows.filter(F.length("steps") == size)
    start = [np.frombuffer(r.steps, "<i4").astype(np.int64) for r in rows.orderBy(*order).limit(entries).collect()]
    history = [np.stack(start).reshape(len(start), parts, -1).swapaxes(0, 1)]
    groups = parts * -(-len(start) // GROUP)
    zeros = [F.lit(bytes(n)).alias(c) for c, n in (("code", parts), ("bounds", 4 * groups), ("stamps", groups))]
    rows = rows.select("id", "label", "steps", *zeros)
    for _ in range(rounds):
        done = table.write(rows.mapInArrow(_round(history, last=False), f"{columns}, {_STATE}, sums binary"))
        # A task's sums are small and of fixed size; they are added up in a few tasks, so few reach this process.
        sums = done.filter("sums is not null").select("sums").repartition(16).mapInArrow(_add_up, "sums binary").collect()
        total = sum(np.frombuffer(r.sums, np.int64) for r in sums).reshape(parts, len(start), -1)
        used, count = total[..., -1:] > 0, np.maximum(total[..., -1:], 1)
        history.append(np.where(used, total[..., :-1] // count, history[-1]))
        rows = done.filter("steps is not null").drop("sums")
    codes = rows.mapInArrow(_round(history, last=True), f"id {keys[0]}, label {keys[1]}, code string, error long")
    return table.write(codes), history[-1]


def vector_codes(spark, data_dir: str) -> DataFrame:
    """The four-byte code of every embedding with its error, the error of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    rows = codes.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return rows.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
