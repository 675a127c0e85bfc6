"""Vector codes against plain k-means in whole numbers. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from roastbook.llm.vector_codes import PartCoder, compress_vectors, vector_codes

ROWS = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, entries=256, rounds=4, parts=4):
    kept = [r for r in rows if r[1] and None not in r[1] and all(map(math.isfinite, r[1]))]
    kept.sort(key=lambda r: r[0])
    x = np.array([[math.floor(1024 * c) for c in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()

    def nearest(p):
        return np.array([[((v - e) ** 2).sum() for e in books[p]] for v in x[:, p]])

    for _ in range(rounds):
        for p in range(parts):
            a = nearest(p).argmin(1)
            for k in set(a.tolist()):
                books[p, k] = np.floor_divide(x[a == k, p].sum(0), (a == k).sum())
    codes = [""] * len(x)
    errors = np.zeros(len(x), int)
    for p in range(parts):
        d = nearest(p)
        codes = [c + f"{k:02x}" for c, k in zip(codes, d.argmin(1))]
        errors += d.min(1)
    by_label = {}
    for r, e in zip(kept, errors.tolist()):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(kept, codes, errors.tolist())]


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(1)
    centres = r.normal(0, 0.3, (12, 8))
    out = []
    for k in range(900):
        v = (centres[k % 12] + r.normal(0, 0.05, 8)).astype(np.float32).tolist()
        out.append((k, v, [None, 1, 2][k % 3], "clash"))
    out += [(1000 + k, out[5][1], 1, None) for k in range(40)]  # copies
    out += [(-k, out[k][1], 1, None) for k in range(1, 30)]  # equal entries in the first codebook
    odd = [None, [], [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7]
    return out + [(2000 + k, v, 3, None) for k, v in enumerate(odd)] + [(3000, [5000.0, -5000.0] * 4, 3, None), (3001, [0.0] * 8, 3, None)]


def test_equals_plain_k_means(spark, rows, tmp_path):
    spark.createDataFrame(rows, ROWS).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, vector_codes(spark, str(tmp_path)).collect())) == plain(rows)


@pytest.mark.parametrize("n", [1, 3, 70])
def test_fewer_vectors_than_entries(spark, rows, n):
    codes, books = compress_vectors(spark.createDataFrame(rows[:n], ROWS))
    assert books.shape == (4, n, 2)
    assert sorted((r.id, r.code, r.error) for r in codes.collect()) == [r[:3] for r in plain(rows[:n])]


def test_odd_tables(spark, rows):
    codes, books = compress_vectors(spark.createDataFrame(rows[:0], ROWS))
    assert codes.count() == 0 and books.size == 0
    mixed = [(1, [1.0] * 8, 1, None), (1, [1.0] * 8, 1, None), (None, [1e30] * 8, None, None), (4, [1.0] * 4, 1, None)]
    codes, _ = compress_vectors(spark.createDataFrame(mixed, ROWS))
    assert sorted((r.id or 0, r.code) for r in codes.collect()) == [(0, "02020202"), (1, "00000000"), (1, "00000000")]


def test_bounds_spare_most_groups():
    """Rows far from a group of entries are not compared with it again after the entries moved a little."""
    r = np.random.default_rng(2)
    centres = np.repeat(r.normal(0, 3000, (4, 16)), 64, axis=0)
    books = [(centres + r.normal(0, 50, centres.shape)).astype(np.int64)]
    x = (centres[r.integers(0, 256, 500)] + r.normal(0, 50, (500, 16))).astype(np.int64)
    code, bound, stamp = np.zeros(500, np.int64), np.zeros((500, 4), np.float32), np.zeros((500, 4), np.uint8)
    PartCoder(books).assign(x, code, bound, stamp)
    books.append(books[0] + r.integers(-20, 20, books[0].shape))
    PartCoder(books).assign(x, code, bound, stamp)
    assert (stamp == 1).sum() == 500
    assert (code == ((x[:, None] - books[1]) ** 2).sum(2).argmin(1)).all()
