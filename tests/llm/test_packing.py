"""Packed sequences are put together again and compared with the tokenizer's output."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from careday.llm import packing
from careday.llm.packing import WordEncoder, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up texts with odd spacing, scripts and control strings."""
    rng = random.Random(4)
    words = ["The", "Straße,", "ÉTÉ", "don't", "x9", "日本語", "🙂", "é", "ǅ", "ΣΑΣ", "a\tb", "a\x1cb", "<|endoftext|>", "--", "İ", "ª", "", "a\xa0b", "ciónes."]
    return [None, "", " ", "́x", *[" \n".join(rng.choices(words, k=n)) for n in (1, 2, 3, 50, 50, 900)], "word " * 3000]


def test_words_encode_as_the_tokenizer_does():
    tokenizer, encoder = Tokenizer.from_file(FILE), WordEncoder(FILE)
    assert encoder.splits
    for text in filter(None, texts()):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length", [2048, 7])
def test_pieces_rebuild_every_document(spark, length):
    rows = [(i, t, i) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    pieces = pack(docs, FILE, length=length).collect()
    tokenizer = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id][p.start] = ids
        by_sequence[p.sequence_id][p.offset] = ids
    for i, text, _ in rows:
        whole = [x for start in sorted(by_doc[i]) for x in by_doc[i][start]]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sizes = {}
    for number, parts in by_sequence.items():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += len(parts[offset])
        sizes[number] = at
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(size == length for number, size in sizes.items() if number < len(sizes) - 1)


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_forgotten_words_are_encoded_alike(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    tokenizer, encoder = Tokenizer.from_file(FILE), WordEncoder(FILE)
    for text in [*filter(None, texts()), *filter(None, texts())]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_marks_special_tokens_and_rare_characters_encode_as_the_tokenizer_does():
    tokenizer, encoder = Tokenizer.from_file(FILE), WordEncoder(FILE)
    pieces = ["It's", "don'T", "''s", "a&&&", "<|endoftext|>", "x<|ENDOFTEXT|>y", "<|", "e\u0301", "\u03a3", "\u0130", "\xb2", "12", "\x1c", "\r", "\n", " ", "\u2019s", "\xdf"]
    for first in pieces:
        for second in pieces:
            for text in (first + second, f"{first} {second}", f"a{first}{second}1"):
                assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
