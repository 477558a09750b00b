"""Site-relative line removal: hand-made pages, and all documents against SQL."""

import random
from pathlib import Path

import duckdb

from careday.llm import boilerplate
from careday.llm.boilerplate import distinct_pages, documents_without_boilerplate, drop_boilerplate


def test_lines_common_on_their_own_site_go(spark):
    rows = [(i, "a", f"Menu\ntext {i}\n\n Menu \nrare" if i < 8 else f"text {i}", 7) for i in range(40)]
    rows += [(100 + i, "b", f"Menu\ntext {i}" if i == 3 else f"only {i}", 7) for i in range(40)]
    rows += [(200, "a", None, 7), (201, None, "Menu", 7), (202, "a", "", 7), (203, "a", "Menu", 7), (203, "a", "Menu", 7), (204, "small", "Menu\nx", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, site int")
    out = drop_boilerplate(docs, dropped_column="n").collect()
    assert len(out) == len(rows)
    got = {r.doc_id: (r.text, r.n) for r in out}
    assert got[0] == ("text 0\n", 3) and got[39] == ("text 39", 0)
    assert got[103] == ("Menu\ntext 3", 0)
    assert got[200] == (None, 0) and got[201] == ("Menu", 0) and got[202] == ("", 0)
    assert got[203] == ("", 1) and got[204] == ("Menu\nx", 0)
    assert drop_boilerplate(docs.limit(0)).collect() == []


def test_copies_of_a_page_keep_their_text(spark):
    """Made-up pages: a third of one site are changed copies, a third of another exact ones; a third site has nothing else."""
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choices([f"w{i}" for i in range(500)], k=n))
    article, rows = [say(30) for _ in range(8)], []
    for site in ("changed", "equal", "only copies"):
        for k in range(120):
            lines = article if k % 3 == 0 or site == "only copies" else [say(30) for _ in range(4)]
            if lines is article and site != "equal":
                at = rng.randrange(8)
                lines = [*article[:at], f"{article[at]} edit{k}", *article[at + 1:]]
            rows.append((len(rows), site, "\n".join(["Menu", *lines])))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    for i, site, text in rows:
        assert got[i] == (text if site == "only copies" else text.removeprefix("Menu\n"))


def test_documents_equal_sql_with_and_without_broadcast(spark, data_root, monkeypatch):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/sf0.01/documents.parquet')")
    sql = Path(boilerplate.__file__).with_name("boilerplate_lines_dropped.sql").read_text()
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    originals = distinct_pages(docs).withColumnRenamed("site", "source")
    page_copies = (docs.select("doc_id", "source", boilerplate._page(docs.text).alias("page")).join(originals, ["source", "page"])
                   .selectExpr("doc_id", "concat_ws('/', original.a, original.b) AS original").toPandas())
    con.register("page_copies", page_copies)
    want = dict(con.execute(sql).fetchall())
    assert any(want.values())
    for most in (boilerplate.BROADCAST_LINES, -1):
        monkeypatch.setattr(boilerplate, "BROADCAST_LINES", most)
        out = documents_without_boilerplate(spark, f"{data_root}/sf0.01").collect()
        assert {r.doc_id: r.lines_dropped for r in out} == want


def test_blank_lines_with_carriage_returns_stay(spark):
    texts = [(f"page {k}\r\n\r\nown {k}\r\nMenu\r\n \t\r\nend {k}", "site") for k in range(20)]
    kept = drop_boilerplate(spark.createDataFrame(texts, "text string, source string")).collect()
    assert {r.text for r in kept} == {f"page {k}\r\n\r\nown {k}\r\n \t\r\nend {k}" for k in range(20)}


def test_hashes_and_lines_are_not_filtered_one_by_one(spark, monkeypatch):
    """Spark interprets the condition of an array filter, which is slow for every word and line of a corpus."""
    docs = spark.createDataFrame([("a", "some words"), ("a", None), (None, "x")], "source string, text string")
    plans, store = [], type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda self: plans.append(self._jdf.queryExecution().toString()) or store(self))
    assert boilerplate.boilerplate_lines(docs).collect() == []
    assert len(plans) == 3 and not any(" filter(" in plan for plan in plans)
