"""Personal data spans; all names, addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest

from careday.llm.personal_data import find, identifiers, personal_data, personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_identifiers(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, *m.span()


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(1)
    parts = ["@", "@", ".", "a", "b-c", "1", "25", "256", "001", "4111 1111 1111 1111", "+", " ", "-", "(", ")", "é", "x@y.z", "10.0.0.1", "+49 30 1234567", "\n", "_"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert identifiers(text) == list(plain_identifiers(text)), text


@pytest.mark.parametrize("kind,before,disguised", [
    ("email", "write to ", "jane dot doe at example dot org"),
    ("email", "schreib an ", "jane.doe (at) example [punkt] org"),
    ("email", "écris à ", "jаne@exаmple.org"),  # with Cyrillic letters
    ("email", "é ", "ja​ne@exa​mple.org"),
    ("phone", "call ", "plus four nine three zero one two three four five six"),
    ("phone", "llama ", "+cuatro nueve tres cero uno dos tres cuatro cinco"),
    ("card", "card ", "４１１１ １１１１ １１１１ １１１１"),
    ("ip", "host ", "192[.]168[.]1[.]1"),
    ("ip", "host ", "one nine two dot one six eight dot one dot one"),
    ("ip", "host ", "192 dot 168 dot 1 dot 1"),
    ("ip", "host ", "eight dot eight dot four dot four"),
    ("ip", "host ", "eight.eight.four.four"),
    ("ip", "host (", "192.168.one.one"),
    ("email", "écris à ", "jean arobase exemple.fr"),
    ("email", "escribe a ", "juan arroba ejemplo.es"),
    ("email", "look at ", "jane.doe at example.org"),
    ("email", "write to ", "jane at example.org"),
    ("phone", "call ", "+49 one seven six 123 four five six"),
])
def test_disguises_map_back_to_the_source(kind, before, disguised):
    text = f"{before}{disguised} , thanks"
    assert [(k, text[a:b], d) for k, a, b, d in find(text)] == [(kind, disguised, True)]


def test_ordinary_text_is_left_alone():
    for text in ("Meet me at example.com at one.", "Write to us at example.com, dot by dot dot", "The shop at example.com is open", "One or two, three at most. The point is moot.", "1 2 3 4 5 6 7 8 9 10 11 12 13",
                 "Un, deux, trois points de vue", "array[.5] (at) home", "ª º ½ ①", "eins zwei drei"):
        assert find(text) == []


def test_very_long_texts_take_linear_time():
    for unit in ("a", "1", "1.", "a-", "+1 ", "@", "one ", "1 ", "a dot ", "(", "é1"):
        find(unit * (300_000 // len(unit)))


def test_table(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "é a@b.cd", 1)], "doc_id long, text string, spans int")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data(docs).collect()}
    assert got == {1: [], 2: [], 3: [("email", 2, 8, False)]}
    assert personal_data(docs.limit(0)).collect() == []


def test_digest_of_all_documents(spark, data_root):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    out = personal_data_spans(spark, f"{data_root}/sf0.001").collect()
    assert len(out) == len(docs) and any(r.n_email for r in out) and any(r.n_phone for r in out)
    for r in out:
        base = list(plain_identifiers(docs[r.doc_id]))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, _, _ in base) for kind in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(r.spans.split(",")) | set(() if base else [""])
