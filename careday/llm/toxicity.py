"""Toxic texts by a small convolutional network.

Words are hashed to embeddings; a word too rare to learn from is represented by
its first letters, or by nothing if those are rare as well.  Filters of several widths slide over them, and
each filter's strongest response in the whole text feeds a logistic output.  The
network starts from random numbers.  It learns from every labelled text: many tasks
train it side by side, each on a share of the texts, and their networks are averaged
after each round.  Its thresholds are calibrated for each language,
which is recognised from the text; a score of one half is the threshold.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.llm.arrow import slices, texts_of
from careday.llm.decontaminate import words_of
from careday.llm.labelled import in_fold
from careday.operators.codes import bounded_broadcast
from careday.session import job_folder

#: Texts that a task learns from before the networks of all tasks are averaged.
TASK_TEXTS = 3000
#: The words and first letters that are learned: the most common ones, as far as the network has room.
VOCABULARY = 100_000
EMBEDDING = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 10
BATCH = 64
RATE = 0.02
#: Share of words hidden in each step, so that filters don't settle on the first strong ones.
HIDDEN_WORDS = 0.5
#: How much a toxic text counts in training, against a clean one.
TOXIC_WEIGHT = 3.0
#: Words and first letters in fewer of the fitted texts than this are not learned.
LEAST_TEXTS = 5
STEM_BYTES = 4
THRESHOLD = 0.5
#: Distinct words whose rows a task remembers.
KNOWN_WORDS = 300_000


def _hashes(word: bytes) -> tuple[int, int]:
    """The hash of the word and that of its first letters."""
    return zlib.crc32(word), zlib.crc32(word[:STEM_BYTES] + b"*")


class WordRows(dict):
    """The embedding's row of each word, by hash; row 0 stands for no word."""

    def __init__(self, rows: dict[int, int]):
        super().__init__()
        self.rows = rows

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        row = self[word] = next((self.rows[name] for name in _hashes(word) if name in self.rows), 0)
        return row

    def of(self, text: bytes) -> np.ndarray:
        """The rows of the text's words, padded so that the widest filter fits."""
        words = words_of(text)
        ids = np.zeros(max(1, len(words)) + max(WIDTHS) - 1, np.int64)
        ids[:len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return ids


def _names(text: bytes) -> set[int]:
    return {name for word in set(words_of(text)) for name in _hashes(word)}


def common_hashes(texts: list[bytes]) -> dict[int, int]:
    """A row for every hash that stands in enough texts to learn from."""
    counts = Counter(name for text in texts for name in _names(text))
    return {name: row for row, name in enumerate(sorted(name for name, n in counts.items() if n >= LEAST_TEXTS), 1)}


@dataclass
class ToxicityModel:
    """The network's parameters; ``taps`` holds every filter's response to every embedding, by width and position."""

    taps: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    rows: dict[int, int]
    languages: np.ndarray
    thresholds: np.ndarray

    def logit(self, ids: np.ndarray) -> float:
        strongest, tap = [], iter(self.taps)
        for width in WIDTHS:
            size = len(ids) - width + 1
            response = next(tap)[ids[:size]]
            for k in range(1, width):
                response = response + next(tap)[ids[k:k + size]]
            strongest.append(response.max(axis=0))
        return float(np.maximum(np.concatenate(strongest) + self.bias, 0) @ self.output + self.offset)

    def language(self, ids: np.ndarray) -> int:
        """The language whose words the text uses most."""
        return int(self.languages[ids].sum(axis=0).argmax())

    def score(self, ids: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.logit(ids) - self.thresholds[self.language(ids)]))))


class _Network:
    """Training by small batches with step sizes adapted to each parameter (Adam)."""

    def __init__(self, rows: int, seed: int | list[int] = 0):
        self.random = np.random.default_rng(seed)
        draw = lambda spread, *shape: self.random.normal(0, spread, shape).astype(np.float32)
        self.embedding = draw(0.1, rows, EMBEDDING)
        self.embedding[0] = 0
        self.filters = [draw(0.3, width, EMBEDDING, FILTERS) for width in WIDTHS]
        self.output = 0.3 + draw(0.1, len(WIDTHS) * FILTERS)
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.offset = np.array([-2.0], np.float32)
        self.values = [self.embedding, *self.filters, self.output, self.bias, self.offset]
        self.mean, self.square = ([np.zeros_like(x) for x in self.values] for _ in range(2))
        self.steps = 0

    def flat(self) -> np.ndarray:
        """All numbers of the network and of its steps so far, in rows as wide as the embedding."""
        numbers = np.concatenate([x.ravel() for x in (*self.values, *self.mean, *self.square)])
        return np.pad(numbers, (0, -len(numbers) % EMBEDDING)).reshape(-1, EMBEDDING)

    def load(self, rows: np.ndarray) -> None:
        """Take the numbers from ``flat``."""
        at = 0
        for x in (*self.values, *self.mean, *self.square):
            x[...] = rows.ravel()[at:at + x.size].reshape(x.shape)
            at += x.size

    def taps(self) -> list[np.ndarray]:
        return [self.embedding @ filters[k] for width, filters in zip(WIDTHS, self.filters) for k in range(width)]

    def learn(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """One step towards the labels of some texts, given as their words' rows."""
        sizes = np.array([len(x) for x in texts])
        starts, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
        ids = np.concatenate([*texts, np.zeros(max(WIDTHS), np.int64)])
        ids[self.random.random(len(ids)) < HIDDEN_WORDS] = 0
        peaks, places, tap = [], [], iter(self.taps())
        for width in WIDTHS:
            response = sum(next(tap)[ids[k:k + len(of)]] for k in range(width))
            for k in range(1, width):  # here the filter would reach into the next text
                response[starts + sizes - k] = -np.inf
            peaks.append(np.maximum.reduceat(response, starts))
            rows, columns = np.nonzero(response == peaks[-1][of])
            first = np.unique(of[rows] * FILTERS + columns, return_index=True)[1]
            places.append(rows[first].reshape(len(texts), FILTERS))
        total = np.concatenate(peaks, axis=1) + self.bias
        hidden = np.maximum(total, 0)
        chance = 1 / (1 + np.exp(-np.clip(hidden @ self.output + self.offset[0], -30, 30)))
        error = (np.where(labels == 1, TOXIC_WEIGHT, 1.0) * (chance - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.output * (total > 0)
        words, slopes = np.zeros_like(self.embedding), []
        for n, filters in enumerate(self.filters):
            own, slope = back[:, n * FILTERS:(n + 1) * FILTERS], np.empty_like(filters)
            for k in range(len(filters)):
                at = ids[places[n] + k]
                np.add.at(words, at, own[..., None] * filters[k].T)
                slope[k] = np.einsum("tfe,tf->ef", self.embedding[at], own)
            slopes.append(slope)
        words[0] = 0
        self._step([words, *slopes, error @ hidden, back.sum(axis=0), error.sum(keepdims=True)])

    def _step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for value, mean, square, slope in zip(self.values, self.mean, self.square, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= RATE * mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-7)

    def model(self, rows: dict[int, int], languages: np.ndarray) -> ToxicityModel:
        """The network as it is now."""
        return ToxicityModel(self.taps(), self.bias.copy(), self.output.copy(), float(self.offset[0]), rows, languages, np.zeros(languages.shape[1]))


def _language_words(texts: list[np.ndarray], languages: list[str], rows: int) -> tuple[np.ndarray, list[str]]:
    """How much each word speaks for each language, from labelled texts."""
    names = sorted(set(languages)) or [""]
    counts = np.full((rows, len(names)), 0.1, np.float32)
    for ids, language in zip(texts, languages):
        np.add.at(counts[:, names.index(language)], ids[ids > 0], 1)
    return _evidence(counts), names


def _evidence(counts: np.ndarray) -> np.ndarray:
    share = counts / counts.sum(axis=0)
    evidence = np.log(share / share.mean(axis=1, keepdims=True)).astype(np.float32)
    evidence[0] = 0
    return evidence


def _best_threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut in the middle of the widest gap with the fewest weighted errors."""
    order = np.argsort(logits)
    values, signs = logits[order], np.where(labels[order] == 1, weights[order], -weights[order])
    errors = np.concatenate(([0], np.cumsum(signs)))
    edges = np.concatenate(([values[0] - 2], values, [values[-1] + 2]))
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    cut = best[np.argmax(edges[best + 1] - edges[best])]
    return float(edges[cut] + edges[cut + 1]) / 2


def _calibrate(model: ToxicityModel, spoken: np.ndarray, labels: np.ndarray, logits: np.ndarray, texts: np.ndarray, toxic_share: float) -> None:
    """Set each language's threshold from judged texts; every entry stands for a number of ``texts``."""
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    weights = texts * np.where(labels == 1, share / max(1, (texts * labels).sum()), (1 - share) / max(1, (texts * (1 - labels)).sum()))
    for language in range(len(model.thresholds)):
        own = spoken == language
        if len(set(labels[own].tolist())) < 2:
            own = np.ones(len(labels), bool)
        model.thresholds[language] = _best_threshold(logits[own], labels[own], weights[own])


def fit_toxicity(rows: list[tuple[int, bytes, str]], toxic_share: float, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit the network to (label, text, language) rows; ``toxic_share`` is the share of toxic texts to expect.

    One row in five is kept from training.  These rows choose the epoch whose network
    fits them best, and calibrate the thresholds.  A language without rows of both
    classes there takes the common threshold.  Without rows of both classes at all, no
    text is toxic.
    """
    labels = np.array([label for label, _, _ in rows], int)
    fitted, held = np.array([k for k in range(len(rows)) if k % 5], int), np.arange(0, len(rows), 5)
    hashes = common_hashes([rows[k][1] for k in fitted])
    words = WordRows(hashes)
    texts = [words.of(text) for _, text, _ in rows]
    languages, _ = _language_words(texts, [language for _, _, language in rows], len(hashes) + 1)
    network = _Network(len(hashes) + 1)
    model = network.model(hashes, languages)
    if len(set(labels.tolist())) < 2:
        model.output, model.offset = np.zeros_like(model.output), -4.0
        return model

    def judged(model: ToxicityModel) -> tuple[float, np.ndarray]:
        logits = np.array([model.logit(texts[k]) for k in held])
        return float(np.logaddexp(0, np.where(labels[held] == 1, -logits, logits)).mean()), logits

    least, logits = judged(model)
    for _ in range(epochs):
        for batch in np.array_split(network.random.permutation(fitted), -(-len(fitted) // BATCH)):
            network.learn([texts[k] for k in batch], labels[batch])
        now = network.model(hashes, languages)
        loss, found = judged(now)
        if loss < least:
            model, least, logits = now, loss, found
    _calibrate(model, np.array([model.language(texts[k]) for k in held]), labels[held], logits, np.ones(len(held)), toxic_share)
    return model


def _common_in(texts: DataFrame) -> dict[int, int]:
    """``common_hashes`` of a column of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(name for batch in batches for text in texts_of(batch.column(0)) for name in _names(text or b""))
        yield pa.RecordBatch.from_pydict({"name": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    counted = texts.mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    return {name: row for row, name in enumerate(sorted(r.name for r in counted.orderBy(F.desc("n"), "name").limit(VOCABULARY).collect()), 1)}


def _ids(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's rows of the embedding, as ``_encoded`` stores them."""
    return (np.frombuffer(ids, np.int32) for ids in texts_of(column))


def _encoded(spark: SparkSession, docs: DataFrame, hashes: dict[int, int]) -> DataFrame:
    """The documents (id, text, language, label) with the embedding's rows of their words in place of the text."""
    held = spark.sparkContext.broadcast(hashes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordRows(held.value)
        for batch in (part for whole in batches for part in slices(whole)):
            ids = pa.array([words.of(text or b"").astype(np.int32).tobytes() for text in texts_of(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, *batch.columns[2:]], names=["id", "ids", "language", "label"])

    return docs.mapInArrow(encode, f"id {docs.schema['id'].dataType.simpleString()}, ids binary, language string, label int")


def _spoken(texts: DataFrame, names: list[str], rows: int) -> np.ndarray:
    """``_language_words`` of encoded texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), rows), np.int64)
        for batch in batches:
            for ids, language in zip(_ids(batch.column(0)), batch.column(1).to_pylist()):
                np.add.at(counts[names.index(language)], ids, 1)
        language, row = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"language": language, "row": row, "n": counts[language, row]})

    counts = np.full((rows, len(names)), 0.1, np.float32)
    found = texts.select("ids", "language").mapInArrow(count, "language long, row long, n long").groupBy("row", "language").agg(F.sum("n").alias("n"))
    row, language, n = (column.to_numpy() for column in found.where("row > 0").toArrow().columns)
    counts[row, language] += n
    return _evidence(counts)


def _averaged_round(spark: SparkSession, texts: DataFrame, network: _Network) -> None:
    """Every share of the texts trains a copy of the network; each number becomes the mean of the copies that changed it."""
    held = spark.sparkContext.broadcast(network.flat())
    rows, steps = len(network.embedding), network.steps

    def learn(share: pa.Table) -> pa.Table:
        share = share.sort_by([("place", "ascending"), ("label", "ascending")])
        copy = _Network(rows, seed=[steps, share["share"][0].as_py()])
        copy.load(held.value)
        copy.steps = steps
        ids, labels = [x for chunk in share["ids"].chunks for x in _ids(chunk)], share["label"].to_numpy()
        for batch in np.array_split(copy.random.permutation(len(ids)), -(-len(ids) // BATCH)):
            copy.learn([ids[k] for k in batch], labels[batch])
        values = copy.flat()
        changed = np.flatnonzero((values != held.value).any(axis=1))
        return pa.table({"row": changed, **{f"v{k}": values[changed, k].astype(float) for k in range(EMBEDDING)}})

    numbers = [f"v{k}" for k in range(EMBEDDING)]
    changed = texts.groupBy("share").applyInArrow(learn, ", ".join(["row long", *(f"{v} double" for v in numbers)]))
    means = changed.groupBy("row").agg(*[F.avg(v).cast("float").alias(v) for v in numbers]).toArrow()
    values = held.value.copy()
    for k, name in enumerate(numbers):
        values[means["row"].to_numpy(), k] = means[name].to_numpy()
    network.load(values)
    network.steps += TASK_TEXTS // BATCH
    held.unpersist()


def _judged(spark: SparkSession, texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """How many texts of each label and recognised language have which logit, in hundredths: rows of (language, label, logit, texts)."""
    held = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(held.value.language(ids), round(100 * max(-50.0, min(50.0, held.value.logit(ids))))) for ids in _ids(batch.column(0))]
            language, logit = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(language), batch.column(1).cast(pa.int64()), pa.array(logit)], names=["language", "label", "logit"])

    counted = texts.select("ids", "label").mapInArrow(judge, "language long, label long, logit long").groupBy("language", "label", "logit").count()
    found = np.array(counted.orderBy("language", "logit", "label").collect(), float).reshape(-1, 4)
    return found / (1, 1, 100, 1)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                   language_column: str = "lang") -> ToxicityModel:
    """Fit a model to all labelled documents, of which one in five is kept from training as in ``fit_toxicity``.

    Few texts are learned from several times; of many, each round takes another part, until
    all had their turn.  The driver holds the network and counts, never texts.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label IN (0, 1)").distinct()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("language")).where("text IS NOT NULL")
    share, total = known.agg(F.avg("label"), F.count("*")).first()
    texts = texts.join(bounded_broadcast(known), "id")
    hashes = _common_in(texts.select("text"))
    parts = min(EPOCHS, max(1, total // TASK_TEXTS))
    shares = parts * max(1, round(total / parts / TASK_TEXTS))
    place = F.xxhash64(F.lit("place"), "id")
    folder = f"{job_folder(spark, 'toxicity')}/texts"
    (_encoded(spark, texts, hashes).withColumn("place", place).withColumn("share", F.pmod(F.shiftright("place", 8), F.lit(shares)))
     .withColumn("part", F.when(F.pmod("place", F.lit(5)) == 0, -1).otherwise(F.col("share") % parts)).drop("id")
     .write.partitionBy("part").parquet(folder))
    stored = spark.read.schema("ids binary, language string, label int, place long, share long, part int").parquet(folder)
    fitted, held = stored.where("part >= 0"), stored.where("part < 0")
    names = sorted(r.language for r in stored.select("language").distinct().collect()) or [""]
    languages = _spoken(fitted, names, len(hashes) + 1)
    network = _Network(len(hashes) + 1)
    model = network.model(hashes, languages)
    if stored.select("label").distinct().count() < 2:
        model.output, model.offset = np.zeros_like(model.output), -4.0
        return model
    least, judged = math.inf, np.zeros((0, 4))
    for _ in range(-(-EPOCHS // parts)):
        for part in range(parts):
            _averaged_round(spark, stored.where(F.col("part") == part), network)
        now = network.model(hashes, languages)
        found = _judged(spark, held, now)
        loss = float((np.logaddexp(0, np.where(found[:, 1] == 1, -found[:, 2], found[:, 2])) * found[:, 3]).sum())
        if loss < least:
            model, least, judged = now, loss, found
    if len(judged):
        _calibrate(model, judged[:, 0], judged[:, 1].astype(int), judged[:, 2], judged[:, 3], share)
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """How toxic a text is, from 0 to 1, from the whole text alone; null counts as empty."""
    held = spark.sparkContext.broadcast(model)
    words: list[WordRows] = []

    def score(texts: pa.Array) -> pa.Array:
        scorer = held.value
        if not words:
            words.append(WordRows(scorer.rows))
        return pa.array([scorer.score(words[0].of(text or b"")) for text in texts_of(texts)], pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned without a fifth of the labels that is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    model = train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
