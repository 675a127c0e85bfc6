"""Toxic documents found by a small convolutional network over hashed word vectors.

A word's vector is the sum of the vectors of its hashed pieces: the word and its first letters, so that inflected forms of
a word share what was learned about one of them. Filters of several widths slide over the words of a text, the highest
response of each filter counts, and a logistic unit turns these into a score. All labelled documents count. They are dealt
to parts of limited size that are learned from in parallel, each by a network of its own; words are counted over all parts,
and what the networks learned is averaged. Each language gets a threshold of its own, from a fifth of the labelled
documents that is kept out of the learning and also tells how sure the scores may be.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastbook.llm.staging import staged

#: About how many labelled documents, and bytes of text, one part holds. There are as many parts as the documents need.
PART_DOCUMENTS, PART_BYTES = 8000, 32_000_000
#: One labelled document in so many sets thresholds and isn't learned from.
JUDGES = 5

BUCKETS, SIZE, FILTERS = 1 << 16, 8, 8
WIDTHS = (1, 2, 3)
#: Lengths of the word beginnings that have a vector.
STEMS = (3, 4, 5)
EPOCHS, BATCH, RATE = 6, 64, 0.05
#: Characters and word positions handled in one go.
CHUNK_CHARS, CHUNK_WORDS = 16_000_000, 500_000
#: A language with fewer toxic documents than this to calibrate by takes the threshold of all languages.
LEAST_TOXIC = 20
#: Columns for how far the weights of a row moved, in whole numbers of so many to 1, whose sum doesn't depend on the order.
MOVES, MOVE_UNITS = [f"move{k}" for k in range(SIZE)], 1 << 32

_PAD, _START = 0, 1


@dataclass
class Words:
    """Texts as numbers of words. Each text is a start mark, its words and two blanks, so that no filter crosses texts."""

    tokens: np.ndarray  # numbers of words, all texts one after the other
    starts: np.ndarray  # where each text starts
    lengths: np.ndarray  # start mark and words of each text, without the blanks
    pieces: np.ndarray  # the buckets of each word's pieces; bucket 0 is empty

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        plain = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\pL\pN]+", " ")
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain))
        words, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        coded = words.dictionary_encode()
        vocabulary = coded.dictionary
        blank = pc.binary_length(vocabulary).to_numpy(zero_copy_only=False) == 0
        pieces = np.zeros((len(vocabulary) + 2, 1 + len(STEMS)), np.int32)
        pieces[_START, 0] = 1
        pieces[2:, 0] = np.where(blank, 0, _buckets(vocabulary, ""))
        long = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False)
        for k, n in enumerate(STEMS, start=1):
            stems = pc.utf8_slice_codeunits(vocabulary, 0, n).dictionary_encode()
            pieces[2:, k] = np.where(long > n, _buckets(stems.dictionary, "*")[stems.indices.to_numpy()], 0)
        starts = np.concatenate([[0], np.cumsum(counts + 3)])
        tokens = np.full(starts[-1] + max(WIDTHS), _PAD, np.int32)
        tokens[starts[:-1]] = _START
        at = np.arange(len(words)) + np.repeat(starts[:-1] + 1 - (np.cumsum(counts) - counts), counts)
        tokens[at] = coded.indices.to_numpy() + 2
        return cls(tokens, starts[:-1], counts + 1, pieces)


def _buckets(words: pa.Array, mark: str) -> np.ndarray:
    seed = zlib.crc32(mark.encode())
    hashes = (zlib.crc32(w, seed) for w in words.cast(pa.large_binary()).to_pylist())
    return np.fromiter(hashes, np.int64, len(words)) % (BUCKETS - 2) + 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """The weights; ``filters[w]`` has the shape (width, vector size, filters)."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    shifts: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def start(cls, log_odds: np.ndarray, share: float) -> Network:
        """Before learning, the first component of a piece's vector tells how much more often toxic documents have it."""
        rng = np.random.Generator(np.random.PCG64(7))
        vectors = rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
        vectors[:, 0], vectors[0] = log_odds, 0
        filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[0, 0, 0] = 1
        output = rng.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        output[::FILTERS] = 1
        return cls(vectors, filters, np.zeros(len(output), np.float32), output, float(np.log(share / (1 - share))) - 1)

    def rows(self) -> np.ndarray:
        """All weights in rows of ``SIZE``: the vectors first, then the filters, shifts, output and bias."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.shifts, self.output, [self.bias]]).astype(np.float64)
        return np.concatenate([self.vectors, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])

    def move(self, rows: np.ndarray) -> None:
        """Adds changes, laid out like :meth:`rows`, to all weights."""
        self.vectors += rows[:BUCKETS].astype(np.float32)
        rest = rows[BUCKETS:].ravel()
        for weights in (*self.filters, self.shifts, self.output):
            weights += rest[: weights.size].reshape(weights.shape).astype(np.float32)
            rest = rest[weights.size :]
        self.bias += float(rest[0])

    def responses(self, words: Words) -> np.ndarray:
        """The highest response of each filter in each text."""
        table = self.vectors[words.pieces].sum(1)
        by_word = [[table @ f[o] for o in range(len(f))] for f in self.filters]
        best = np.full((len(words.starts), len(self.output)), -np.inf, np.float32)
        text = np.repeat(np.arange(len(words.starts)), words.lengths)
        at = np.arange(len(text)) + np.repeat(words.starts - np.cumsum(words.lengths) + words.lengths, words.lengths)
        for k in range(0, len(at), CHUNK_WORDS):
            here, owner = at[k : k + CHUNK_WORDS], text[k : k + CHUNK_WORDS]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            for w, parts in enumerate(by_word):
                value = sum(part[words.tokens[here + o]] for o, part in enumerate(parts))
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                best[owner[first], own] = np.maximum(best[owner[first], own], np.maximum.reduceat(value, first))
        return best

    def scores(self, words: Words) -> np.ndarray:
        return _sigmoid(np.maximum(self.responses(words) + self.shifts, 0) @ self.output + self.bias)

    def learn(self, words: Words, toxic: np.ndarray) -> None:
        """Adapts all weights to labelled texts, by Adagrad on the cross entropy."""
        rng = np.random.Generator(np.random.PCG64(11))
        squares = [np.full_like(a, 1e-2) for a in (self.vectors, *self.filters, self.shifts, self.output)]
        widest = max(WIDTHS) - 1

        def move(weights: np.ndarray, seen: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
            seen[rows] += slope**2
            weights[rows] -= RATE * slope / np.sqrt(seen[rows])

        for _ in range(EPOCHS):
            order = rng.permutation(len(toxic))
            for k in range(0, len(order), BATCH):
                texts = order[k : k + BATCH]
                spans = [words.tokens[words.starts[t] : words.starts[t] + words.lengths[t] + widest] for t in texts]
                used, at = np.unique(np.concatenate(spans), return_inverse=True)
                pieces = words.pieces[used]
                table = self.vectors[pieces].sum(1)
                ends = np.cumsum([len(s) for s in spans])
                best, place = np.empty((len(texts), len(self.output)), np.float32), np.empty((len(texts), len(self.output)), np.int64)
                for w, f in enumerate(self.filters):
                    own, by_word = slice(w * FILTERS, (w + 1) * FILTERS), [table @ part for part in f]
                    value = sum(part[at[o : len(at) - widest + o]] for o, part in enumerate(by_word))
                    for t, (end, span) in enumerate(zip(ends, spans)):
                        rows = value[end - len(span) : end - widest]
                        place[t, own] = rows.argmax(0)
                        best[t, own] = rows[place[t, own], np.arange(FILTERS)]
                        place[t, own] += end - len(span)
                active = best + self.shifts > 0
                pooled = np.where(active, best + self.shifts, 0)
                slope = (_sigmoid(pooled @ self.output + self.bias) - toxic[texts]) / len(texts)
                back = slope[:, None] * self.output * active
                by_piece = np.zeros_like(table)
                for w, f in enumerate(self.filters):
                    own = slice(w * FILTERS, (w + 1) * FILTERS)
                    change = np.zeros_like(f)
                    for o in range(len(f)):
                        word = at[place[:, own] + o]  # texts x filters
                        change[o] = np.einsum("tfs,tf->sf", table[word], back[:, own])
                        np.add.at(by_piece, word.ravel(), (back[:, own, None] * f[o].T).reshape(-1, SIZE))
                    move(f, squares[1 + w], change)
                move(self.output, squares[-1], pooled.T @ slope)
                move(self.shifts, squares[-2], back.sum(0))
                self.bias -= RATE * float(slope.sum())
                touched = np.flatnonzero(by_piece.any(1))
                buckets, row = np.unique(pieces[touched].ravel(), return_inverse=True)
                total = np.zeros((len(buckets), SIZE), np.float32)
                np.add.at(total, row, np.repeat(by_piece[touched], pieces.shape[1], axis=0))
                total[buckets == 0] = 0  # the empty piece stays zero
                move(self.vectors, squares[0], total, buckets)


def _occurrences(words: Words, toxic: np.ndarray) -> np.ndarray:
    """In how many texts each piece occurs: those that aren't toxic, and those that are. The start mark is in all texts."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for t, label in enumerate(toxic):
        mine = words.tokens[words.starts[t] : words.starts[t] + words.lengths[t]]
        seen[int(label), np.unique(words.pieces[np.unique(mine)])] += 1
    return seen


def _log_odds(seen: np.ndarray) -> np.ndarray:
    """How much more often each piece occurs in toxic texts than in others, in standard errors, held within limits."""
    n = seen[:, _START]
    odds = np.log((seen[1] + 0.5) / (n[1] + 1)) - np.log((seen[0] + 0.5) / (n[0] + 1))
    return np.clip(odds / np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5)), -3, 9) / 6


def _untrained(seen: np.ndarray) -> Network:
    n = seen[:, _START]
    return Network.start(_log_odds(seen), (n[1] + 1) / (n.sum() + 2))


def _learn_part(part: pa.Table) -> pa.Table:
    """What one part of the labelled texts adds: occurrences of pieces, and how far each row of weights moved in learning."""
    part = part.sort_by("id")
    words, toxic = Words.of(part["text"].combine_chunks()), part["toxic"].to_numpy().astype(np.float64)
    seen = _occurrences(words, toxic)
    network = _untrained(seen)
    before = network.rows()
    network.learn(words, toxic)
    moves = np.rint((network.rows() - before) * MOVE_UNITS).astype(np.int64)
    counts = np.zeros((2, len(moves)), np.int64)
    counts[:, :BUCKETS] = seen
    used = np.flatnonzero(counts.any(0) | (np.arange(len(moves)) >= BUCKETS))
    columns = [used, *counts[:, used], *moves[used].T]
    return pa.table(dict(zip(["row", "clean", "toxic", *MOVES], columns)))


def _joined(sums: pa.Table) -> Network:
    """The network of all parts: started from the occurrences in all of them, then moved as they moved on average.

    A piece's vector moves by the average of the parts that have the piece.
    """
    column = {name: sums[name].to_numpy() for name in sums.column_names}
    seen = np.zeros((2, BUCKETS), np.int64)
    pieces = column["row"] < BUCKETS
    seen[:, column["row"][pieces]] = column["clean"][pieces], column["toxic"][pieces]
    network = _untrained(seen)
    moves = np.zeros_like(network.rows())
    moves[column["row"]] = np.stack([column[m] for m in MOVES], 1) / column["parts"][:, None] / MOVE_UNITS
    network.move(moves)
    return network


def _calibration(judged: DataFrame) -> tuple[float, float]:
    """Slope and shift that turn the log odds of scores into those at which so many of the judged documents are toxic.

    Documents are counted in steps of a hundredth. With few of them the scores stay about as they are.
    """
    odds = F.log(F.greatest("score", F.lit(1e-7))) - F.log(F.greatest(1 - F.col("score"), F.lit(1e-7)))
    steps = judged.groupBy(F.round(odds, 2).alias("odds")).agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).orderBy("odds").toArrow()
    x = np.stack([steps["odds"].to_numpy(), np.ones(len(steps))])
    n, hits = steps["n"].to_numpy(), steps["hits"].to_numpy()
    start = np.array([1.0, 0.0])
    line = start.copy()
    for _ in range(100):
        p = _sigmoid(line @ x)
        step = np.linalg.solve((x * n * p * (1 - p)) @ x.T + np.eye(2), x @ (n * p - hits) + line - start)
        line -= step / max(1.0, float(np.abs(step).max()))
    return max(float(line[0]), 0.01), float(line[1])


def _thresholds(judged: DataFrame) -> dict[str | None, float]:
    """For each language, and "" for all, the score from which on texts count as toxic so that precision and recall are best together.

    Scores that agree in three decimals are told apart by none of the thresholds.
    """
    each = judged.withColumn("lang", F.explode(F.array_distinct(F.array(F.lit(""), F.coalesce("lang", F.lit(""))))))
    steps = each.groupBy("lang", F.round("score", 3).alias("step")).agg(
        F.count("*").alias("n"), F.sum("toxic").alias("hits"), F.min("score").alias("low"), F.max("score").alias("high")
    )
    down = Window.partitionBy("lang").orderBy(F.desc("step"))
    both = 2 * F.sum("hits").over(down) / (F.sum("n").over(down) + F.sum("hits").over(Window.partitionBy("lang")))
    cut = (F.col("low") + F.coalesce(F.lead("high").over(down), F.lit(0.0))) / 2
    cuts = steps.select("lang", "hits", "step", both.alias("both"), cut.alias("cut"))
    best = cuts.groupBy("lang").agg(F.sum("hits").alias("toxic"), F.max_by("cut", F.struct("both", "step")).alias("cut"))
    least = F.when(F.col("lang") == "", 1).otherwise(LEAST_TOXIC)
    return {r.lang: r.cut for r in best.filter(F.col("toxic") >= least).collect()}


def _labelled(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    return known.groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).cast("int").alias("toxic"))


def train_classifier(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic",
) -> Network | None:
    """A network fitted to all labelled documents; None if no document has a label.

    Whole texts count, null ones don't. Of rows with equal ids one counts, and of their labels the higher. Parts are dealt
    by a hash of the id and moves are added up as whole numbers, so reruns agree.
    """
    known = _labelled(labels, id_col, label_col)
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    judges = F.pmod(F.xxhash64("id"), F.lit(JUDGES)) == 0
    size = texts.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text").cast("long")).alias("bytes")).first()
    labelled = known.count()
    if not size.rows or not labelled:
        return None
    parts = max(labelled / PART_DOCUMENTS, size.bytes * min(1, labelled / size.rows) / PART_BYTES)
    parts = max(1, round(parts * (JUDGES - 1) / JUDGES))

    # Labels and texts of an id meet in its part, so that texts are shuffled once.
    both = texts.select("id", F.lit(None).cast("int").alias("toxic"), "text").unionByName(known, allowMissingColumns=True).filter(~judges)
    dealt = both.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).cast("int")).repartitionById(parts, "part")
    rows = dealt.groupBy("part", "id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text")).dropna(subset=["toxic", "text"])
    learned = rows.groupBy("part").applyInArrow(_learn_part, ", ".join(f"{c} long" for c in ["row", "clean", "toxic", *MOVES]))
    sums = learned.groupBy("row").agg(F.count("*").alias("parts"), *(F.sum(c).alias(c) for c in ["clean", "toxic", *MOVES])).toArrow()
    if not len(sums):
        return None
    network = _joined(sums)
    scores = _scored(texts.filter(judges), network).groupBy("id").agg(F.min(F.struct("score", "lang")).alias("row"))
    judged = staged(scores.join(known, "id").select("row.*", "toxic"), "judged")
    slope, shift = _calibration(judged)
    cuts = _thresholds(judged)
    network.output, network.bias = network.output * np.float32(slope), network.bias * slope + shift
    network.thresholds = {lang: float(_sigmoid(slope * np.log(cut / (1 - cut)) + shift)) for lang, cut in cuts.items() if 0 < cut < 1}
    return network


def score_documents(
    docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Every document with its ``score`` from 0 to 1 and ``toxic``, whether that reaches the threshold of its language.

    The score depends on the text alone; whole texts count. Null and empty texts are scored as texts without words. Without
    a network all scores are 0. Repeated rows are scored alike. Languages without a threshold take that of all languages.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    return _scored(rows, network).select(F.col("id").alias(id_col), "score", "toxic")


def _scored(texts: DataFrame, network: Network | None) -> DataFrame:
    """The columns ``id`` and ``lang`` of all texts, with ``score`` and ``toxic``."""
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK_CHARS, side="right")))
                part = batch.slice(first, last - first)
                scores = np.zeros(len(part)) if model is None else model.scores(Words.of(part.column(1))).astype(np.float64)
                limits = {} if model is None else model.thresholds
                least = np.array([limits.get(lang, limits.get("", 0.5)) for lang in part.column(2).to_pylist()])
                columns = [part.column(0), part.column(2), pa.array(scores), pa.array(scores >= least)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "score", "toxic"])
                first = last

    kind = texts.schema["id"].dataType.simpleString()
    return texts.fillna("", ["text"]).mapInArrow(score, f"id {kind}, lang string, score double, toxic boolean")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the ids, by checksum, is never learned from and serves to judge the scores."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = train_classifier(docs.filter(~held_out), labels.filter(~held_out))
    return score_documents(docs, network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic"
    )
