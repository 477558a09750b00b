"""Spliced and word-wise token counts against the library's own encoding."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from careday.llm.tokens import TokenCounter, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    """Made-up texts: prose, runs of spaces, no spaces, rare characters, control strings."""
    rng = random.Random(2)
    words = ["the", "Straße", "ciónes,", "don't", "x", "日本語", "🙂", "1,234.50", "</s>", "<0x0A>", "▁", "a\tb", "ééé"]
    out = ["", " ", "\n", "a", " a", "a ", "a  b", "a \nb", "\n\na\n", "▁a", "   spaced   out   ", "<s>x</s>", "\r\n a", "\x00\x7f"]
    for gap in (" ", "\n", "  ", "", " \n "):
        for n in (5, 60, 700, 4000):
            out.append(gap.join(rng.choices(words, k=n)))
    return [*out, "a" * 3000, " " * 3000, "日" * 3000, "=" * 3000, "ab" * 30_000]


@pytest.mark.parametrize("chunk,overlap", [(16_384, 64), (100, 2), (37, 1)])
def test_counts_equal_the_library(chunk, overlap):
    model, counter = SentencePieceProcessor(model_file=MODEL), TokenCounter(MODEL, chunk, overlap)
    for text in texts():
        if len(text) < 20_000 or chunk > 1000:
            assert counter.count(text) == len(model.encode(text)), text[:50]
        if text and len(text) < 20_000:
            assert counter.count_spliced(text.replace("▁", " ")) == len(model.encode(text)), text[:50]


def test_table(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "é two", 5), (3, "é two", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    size = len(SentencePieceProcessor(model_file=MODEL).encode("é two"))
    assert sorted(map(tuple, token_counts(docs, MODEL).collect())) == [(1, 0, 0), (2, 0, 0), (3, 6, size), (3, 6, size)]
    assert token_counts(docs.limit(0), MODEL).collect() == []


def test_long_runs_without_a_boundary_take_time_in_proportion(monkeypatch):
    counter, encoded = TokenCounter(MODEL), []
    ends = counter._ends
    monkeypatch.setattr(counter, "_ends", lambda chunk: encoded.append(len(chunk)) or ends(chunk))
    text = "a" * 400_000
    assert counter.count(text) == len(counter.model.encode(text))
    assert sum(encoded) < 12 * len(text)
