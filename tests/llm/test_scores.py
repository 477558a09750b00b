"""Quality and toxicity scores on held-out texts; all texts are made up for the tests."""

import random

import numpy as np

from careday.llm import quality, toxicity
from careday.llm.labelled import in_fold, labelled_sample


def texts(kind, n, seed):
    """Word salads in two invented languages: prose, shouting, repetition, or prose with insults."""
    rng = random.Random(seed)
    syllables = {"aa": ["ba", "ro", "ti", "len", "su"], "bb": ["zek", "pfu", "ach", "ung", "ei"]}
    bad = {"aa": ["vilba", "vilro"], "bb": ["grozek", "groung"]}
    for _ in range(n):
        language = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(syllables[language], k=rng.randrange(1, 5))) for _ in range(rng.choice([15, 80, 300]))]
        if kind == "loud":
            words = [w.upper() + "!!" for w in words]
        if kind == "repeated":
            words = [w for w in words[:8] for _ in range(20)]
        if kind == "toxic":
            words[::9] = rng.choices(bad[language], k=len(words[::9]))
        yield " ".join(words).encode(), language


def test_quality_of_held_out_texts():
    rows = [(label, text) for kind, label in (("plain", 1), ("loud", 0), ("repeated", 0)) for text, _ in texts(kind, 150, 1)]
    model = quality.fit_quality(rows, 0.8)
    good, loud, repeated = (model.scores([text for text, _ in texts(kind, 100, 2)]) for kind in ("plain", "loud", "repeated"))
    assert (good >= quality.THRESHOLD).mean() > 0.97
    assert (np.concatenate((loud, repeated)) < quality.THRESHOLD).mean() > 0.95


def test_toxicity_of_held_out_texts():
    rows = [(label, *row) for kind, label in (("plain", 0), ("toxic", 1)) for row in texts(kind, 300, 3)]
    model = toxicity.fit_toxicity(rows, 0.1)
    words = toxicity.WordRows(model.rows)
    clean, toxic = (np.array([model.score(words.of(text)) for text, _ in texts(kind, 150, 4)]) for kind in ("plain", "toxic"))
    assert (clean < toxicity.THRESHOLD).mean() > 0.97
    assert (toxic >= toxicity.THRESHOLD).mean() > 0.97


def test_tables_with_odd_rows(spark):
    rows = [(i, text.decode(), language, "x") for i, (text, language) in enumerate(texts("plain", 60, 5))]
    docs = spark.createDataFrame([*rows, (900, None, None, "x"), (901, "", "aa", "x"), (901, "", "aa", "x")], "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(i, i % 3 and 1, i % 2) for i in range(50)] + [(900, 1, 1), (901, None, None), (5000, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = quality.train_quality(docs, known)
        scores = docs.select(quality.quality_score(spark, model, docs.text).alias("s")).collect()
        assert len(scores) == 63 and all(0 <= r.s <= 1 for r in scores)
        model = toxicity.train_toxicity(docs, known)
        scores = docs.select(toxicity.toxicity_score(spark, model, docs.text).alias("s")).collect()
        assert len(scores) == 63 and all(0 <= r.s <= 1 for r in scores)


def test_the_sample_is_bounded_and_repeatable(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(500).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    first = labelled_sample(docs, labels, "toxic", 40)
    assert [r.label for r in first] == [0] * 40 + [1] * 40
    assert first == labelled_sample(docs.repartition(7), labels.repartition(3), "toxic", 40)


def test_labels_without_documents_do_not_shrink_the_sample(spark):
    docs = spark.range(300).selectExpr("id * 200 AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(60_000).selectExpr("id AS doc_id", "int(id % 400 = 0) AS toxic")
    assert [r.label for r in labelled_sample(docs, labels, "toxic", 100)] == [0] * 100 + [1] * 100


def test_training_finds_toxic_texts_that_the_untrained_network_misses(spark, data_root):
    """On held-out documents.  About one text in ten is labelled toxic without a word that tells."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    fitted = [(r.label, r.text.encode(), r.lang) for r in labelled_sample(docs, labels.where(~held_out), "toxic", 3000, extra=("lang",))]
    rest = docs.join(labels.where(held_out), "doc_id").select("text", "toxic").dropna().collect()

    def judged(epochs):
        model = toxicity.fit_toxicity(fitted, 0.1, epochs)
        words = toxicity.WordRows(model.rows)
        found = np.array([model.score(words.of(r.text.encode())) >= toxicity.THRESHOLD for r in rest])
        toxic = np.array([r.toxic == 1 for r in rest])
        return found[toxic].mean(), found[~toxic].mean()

    caught, wrong = judged(toxicity.EPOCHS)
    untrained, _ = judged(0)
    assert caught > 0.83 and wrong < 0.02
    assert caught > untrained + 0.3


def test_quality_of_given_held_out_texts(spark, data_root):
    scored = quality.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality IS NOT NULL")
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg({"predicted": "avg"}).collect()
    kept = dict(map(tuple, rows))
    assert kept[1] > 0.97 and kept[0] < 0.08


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    """The insults of the second language stand only in the last texts, long ones, beyond what one task learns from."""
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 150)
    rows = [(label, text.decode(), language) for kind, label in (("plain", 0), ("toxic", 1)) for text, language in texts(kind, 600, 6)]
    rows = [(i, label, text + " ." * 16_000 if language == "bb" and label else text, language) for i, (label, text, language) in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id long, toxic int, text string, lang string")
    model = toxicity.train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    words = toxicity.WordRows(model.rows)
    clean, toxic = (np.array([model.score(words.of(text)) for text, _ in texts(kind, 150, 7)]) for kind in ("plain", "toxic"))
    assert (clean < toxicity.THRESHOLD).mean() > 0.95
    assert (toxic >= toxicity.THRESHOLD).mean() > 0.95
