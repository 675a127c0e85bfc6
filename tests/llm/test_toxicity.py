"""The toxicity classifier on invented words, and its filters against a loop over words. All rows are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from roastbook.llm import toxicity
from roastbook.llm.toxicity import Network, Words, document_toxicity

RUDE = ["blargon", "snorvik", "quidled"]


def text(r: random.Random, rude: bool) -> str:
    words = ["".join(r.choice("abcdeilmnorst") for _ in range(r.randint(2, 7))) for _ in range(r.randint(1, 60))]
    if rude:
        words.insert(r.randint(0, len(words)), r.choice(RUDE) + r.choice(["", "", "a", "ing", "s!"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(3)
    docs = [(k, text(r, k % 4 == 0), ["en", "fr", None][k % 3], 0.5, k % 4 == 0) for k in range(1200)]
    labels = [(k, None if k % 50 == 7 else int(row[4])) for k, row in enumerate(docs)]
    odd = [(2000, None, "en"), (2001, "", None), (None, "no id", "en"), (2002, "word " * 400_000 + "blargon", "en"), (4, docs[4][1], "en")]
    docs = [d[:4] for d in docs] + [(*o, None) for o in odd]
    path = tmp_path_factory.mktemp("toxic")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, score double").repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*labels, (4, 1), (None, 1), (9999, 0)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_unseen_documents_are_judged_well_and_reruns_agree(spark, folder):
    rows = document_toxicity(spark, folder).collect()
    assert len(rows) == 1205
    judged = [r for r in rows if r.held_out and r.doc_id < 1200]
    assert len(judged) > 200 and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in judged)
    right = [r.predicted == (r.doc_id % 4 == 0) for r in judged]
    assert sum(right) / len(right) > 0.95
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2002].predicted == 1 and by_id[2000].predicted == by_id[2001].predicted == 0
    again = document_toxicity(spark, folder).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_every_part_and_long_texts_are_learned_from(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_DOCUMENTS", 900)
    r = random.Random(8)
    docs = [(k, text(r, k % 3 == 0) + " plain words" * (1800 if k % 3 == 0 else 1), "en") for k in range(2400)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(2400).selectExpr("id as doc_id", "int(id % 3 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    judged = document_toxicity(spark, str(tmp_path)).filter("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in judged) / len(judged) > 0.95


def test_thresholds_balance_precision_and_recall_over_all_judged_documents(spark):
    r = random.Random(4)
    rows = [(k, ["en", None][k % 2], r.randint(0, 99) / 100) for k in range(400)]
    toxic = [int(score + r.uniform(-0.3, 0.3) > 0.6) for _, _, score in rows]
    got = toxicity._thresholds(spark.createDataFrame([(*row, t) for row, t in zip(rows, toxic)], "id long, lang string, score double, toxic int"))
    assert set(got) == {"", "en"}

    def both(cut: float, own: list[int]) -> float:
        found = [k for k in own if rows[k][2] >= cut]
        return 2 * sum(toxic[k] for k in found) / max(1, len(found) + sum(toxic[k] for k in own))

    for lang, own in {"": range(400), "en": range(0, 400, 2)}.items():
        assert both(got[lang], own) == pytest.approx(max(both(cut / 100, own) for cut in range(101)))


def test_filters_equal_a_loop_over_words(monkeypatch):
    monkeypatch.setattr(toxicity, "CHUNK_WORDS", 7)
    r = random.Random(5)
    texts = [text(r, True) for _ in range(6)] + ["", "one", "two words", "É-là; 3x"]
    network = Network.start(np.random.default_rng(1).normal(size=toxicity.BUCKETS), 0.5)
    got = network.responses(Words.of(pa.array(texts)))
    for t, row in zip(texts, got):
        words = Words.of(pa.array([t]))
        vectors = [network.vectors[words.pieces[k]].sum(0) for k in words.tokens]
        n = 1 + len(re.findall(r"[^\W_]+", t.lower()))
        for w, f in enumerate(network.filters):
            best = np.max([sum(vectors[at + o] @ f[o] for o in range(len(f))) for at in range(max(n, 2))], axis=0)
            assert np.allclose(best, row[w * toxicity.FILTERS : (w + 1) * toxicity.FILTERS], atol=1e-4)


def test_no_labels_and_no_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(20)
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    for name in "ab":
        spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert {r.score for r in document_toxicity(spark, f"{tmp_path}/a").collect()} == {0.0}
    assert document_toxicity(spark, f"{tmp_path}/b").count() == 0
