"""Personal data in texts, also where it is disguised, with offsets into the source.

Identifiers are searched twice: in the text as it stands, and in a normalised
copy.  The copy comes from a chain of transducers, each of which rewrites one
kind of disguise and keeps, for every character it writes, the span of source
characters that it stands for.  So every span found in the copy maps back to the
source.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import itemgetter, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from careday.llm.arrow import map_texts

KINDS = ("email", "ip", "card", "phone")

# --- Identifiers ---------------------------------------------------------------

_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        before = text[max(done, text.rfind("@", 0, at) + 1):at]
        mailbox = len(before) - len(before.rstrip(_MAILBOX))
        if mailbox:
            done = domain.end()
            yield at - mailbox, done


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield match.span()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield match.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield match.span()


_SEARCHES = dict(zip(KINDS, (_emails, _addresses, _cards, _phones), strict=True))


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every undisguised identifier, by kind and start."""
    return [(kind, *span) for kind, search in _SEARCHES.items() for span in search(text)]


# --- Disguises -----------------------------------------------------------------

# Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјкорсухԁһԛԝӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
                       "ABESIJKMHOPCTYXaesijkopcyxdhqwlABEZHIKMNOPTYXovp", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
# Digits spelled out in English, German, French and Spanish.
_DIGIT_WORDS = {word: str(digit) for digit, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve")) for word in words.split()}
_AT = "at|arobase|arroba|ät"
_DOT = "dot|punkt|point|punto"

Mapped = tuple[str, list[int], list[int]]


def _plain_character(character: str) -> str:
    """The ASCII character that this one imitates, if any."""
    if character in _LOOKALIKES:
        return _LOOKALIKES[character]
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = unicodedata.normalize("NFKC", character)
    return folded if len(folded) == 1 and folded.isascii() and folded.isprintable() and folded != " " else character


_PLAIN = {ord(c): p for c in map(chr, range(128, 0x20000)) if not 0xD800 <= ord(c) < 0xE000
          and (p := _plain_character(c)) != c}
_IMITATIONS = frozenset([*map(chr, _PLAIN), *_INVISIBLE])


def _rewrite(mapped: Mapped, pattern: re.Pattern, write: Callable[[re.Match], Iterator[tuple[str, int, int]]]) -> Mapped:
    """Replace each match by the characters that ``write`` yields with the spans they stand for."""
    text, starts, ends = mapped
    parts, new_starts, new_ends, done = [], [], [], 0
    for match in pattern.finditer(text):
        parts.append(text[done:match.start()])
        new_starts += starts[done:match.start()]
        new_ends += ends[done:match.start()]
        for character, start, end in write(match):
            parts.append(character)
            new_starts.append(starts[start])
            new_ends.append(ends[end - 1])
        done = match.end()
    if not done:
        return mapped
    return "".join([*parts, text[done:]]), new_starts + starts[done:], new_ends + ends[done:]


_INVISIBLES = re.compile(f"[{_INVISIBLE}]+")
_UNIT = rf"(?:{'|'.join(sorted(_DIGIT_WORDS, key=len, reverse=True))}|[0-9]+)"
_GAP = rf"(?:[ ,-]{{1,2}}|[ ]?(?:{_DOT})[ ]|\.)"
_OCTET = rf"(?:[0-9]+|{_UNIT}(?:[ ,-]{{1,2}}{_UNIT}){{0,2}})"
# At least seven spelled or written digits in a row, or four numbers joined by dots.
_SPELLED = re.compile(rf"(?<!\w)(?:(?:(?:plus|\+)[ ]?)?{_UNIT}(?:{_GAP}{_UNIT}){{6,}}|{_OCTET}(?:(?:[ ](?:{_DOT})[ ]|\.){_OCTET}){{3}})(?!\w)",
                      re.IGNORECASE)
_SPELLED_PART = re.compile(rf"(?P<plus>plus|\+)|(?P<dot>{_DOT}|\.)|(?P<digit>{_UNIT})", re.IGNORECASE)
_BRACKETED_DOT = re.compile(rf"\s?[(\[{{<]\s?(?:{_DOT}|\.)\s?[)\]}}>]\s?", re.IGNORECASE)
_BRACKETED_AT = re.compile(rf"\s?[(\[{{<]\s?(?:{_AT}|@)\s?[)\]}}>]\s?", re.IGNORECASE)
# Bare words count as signs only between what can be a mailbox and a domain.
_NAME = r"[A-Za-z0-9_%+-]+"
_SPOKEN = re.compile(rf"(?<![\w.%+-]){_NAME}(?:(?:\.| (?:{_DOT}) ){_NAME}){{0,4}}(?: (?:{_AT}) |@| @ ){_NAME}"
                     rf"(?:(?: (?:{_DOT}) |\.){_NAME}){{1,4}}(?!\w)(?! (?:{_AT}) {_NAME}(?: (?:{_DOT}) |\.){_NAME})", re.IGNORECASE)
_SPOKEN_SIGN = re.compile(rf" (?:(?P<at>{_AT}|@)|(?P<dot>{_DOT})) ", re.IGNORECASE)
# "me at example.com" is prose: between a plain word and a written domain, the English word is a sign only after a request to write.
_PROSE = re.compile(r"(?:[a-z-]+ at [\w%+.-]+)", re.IGNORECASE)
_REQUEST = re.compile(r"(?:\b(?:e-?mails?|mail|write|contact|reach|to)|:) $", re.IGNORECASE)
_PRONOUNS = ("me ", "us ", "you ", "him ", "her ", "it ", "them ")

# Cheap signs that a text may hold a disguise at all; every match of the patterns above that is rewritten has one.
_BRACKETED = re.compile(rf"[(\[{{<]\s?(?:{_AT}|{_DOT}|[.@])\s?[)\]}}>]")
_LOOSE_SIGNS = [f" {word} " for word in ("@", *_DOT.split("|"))]
_SPOKEN_AT = re.compile(rf" (?:{_AT}) [a-z0-9_%+-]+(?: (?:{_DOT}) |\.)[a-z0-9_%+-]")
_DIGIT_LIKE = frozenset([*_DIGIT_WORDS, *_DOT.split("|")])
_GAPS = str.maketrans({sign: " " for sign in string.punctuation if sign != "_"})


def _may_be_disguised(text: str) -> bool:
    text = text.lower()
    if any(sign in text for sign in _LOOSE_SIGNS) or _BRACKETED.search(text) or _SPOKEN_AT.search(text):
        return True
    words = text.translate(_GAPS).split()
    if _DIGIT_LIKE.isdisjoint(words):
        return False
    # Four numbers joined by dots are the shortest disguise.
    return b"\1\1\1\1" in bytes(map(or_, map(_DIGIT_LIKE.__contains__, words), map(str.isdecimal, words)))


def _as_it_stands(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    return ((text[k], k, k + 1) for k in range(start, end))


def _digits(match: re.Match) -> Iterator[tuple[str, int, int]]:
    if not any(map(str.isalpha, match[0])):  # a row of plain numbers
        yield from _as_it_stands(match.string, *match.span())
        return
    for part in _SPELLED_PART.finditer(match.string, *match.span()):
        if part["digit"]:
            written = _DIGIT_WORDS.get(part[0].lower())
            yield from [(written, *part.span())] if written else _as_it_stands(match.string, *part.span())
        else:
            yield "+" if part["plus"] else ".", *part.span()


def _is_prose(match: re.Match) -> bool:
    if not _PROSE.fullmatch(match[0]):
        return False
    return match[0].lower().startswith(_PRONOUNS) or not _REQUEST.search(match.string[max(0, match.start() - 10):match.start()])


def _signs(match: re.Match) -> Iterator[tuple[str, int, int]]:
    if _is_prose(match):
        yield from _as_it_stands(match.string, *match.span())
        return
    done = match.start()
    for sign in _SPOKEN_SIGN.finditer(match.string, *match.span()):
        yield from _as_it_stands(match.string, done, sign.start())
        yield "@" if sign["at"] else ".", *sign.span()
        done = sign.end()
    yield from _as_it_stands(match.string, done, match.end())


def undisguise(text: str) -> Mapped | None:
    """The normalised text with each character's start and end in the source; null if nothing is disguised."""
    imitated = not text.isascii() and not _IMITATIONS.isdisjoint(text)
    plain = text.translate(_PLAIN) if imitated else text
    if not imitated and not _may_be_disguised(plain):
        return None
    mapped = plain, list(range(len(text))), list(range(1, len(text) + 1))
    if imitated:
        mapped = _rewrite(mapped, _INVISIBLES, lambda match: iter(()))
    mapped = _rewrite(mapped, _BRACKETED_DOT, lambda match: iter([(".", *match.span())]))
    mapped = _rewrite(mapped, _BRACKETED_AT, lambda match: iter([("@", *match.span())]))
    mapped = _rewrite(mapped, _SPOKEN, _signs)
    return _rewrite(mapped, _SPELLED, _digits)


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised, for every identifier in the text, by kind and start.

    Offsets count code points, ends are exclusive.  Undisguised identifiers are
    always reported as they stand; one found in the normalised text is added
    unless it lies within such a span of its kind.
    """
    found = [(*span, False) for span in identifiers(text)]
    mapped = undisguise(text)
    if mapped:
        plain, starts, ends = mapped
        base = {kind: [span[1:3] for span in found if span[0] == kind] for kind in KINDS}
        for kind, start, end in identifiers(plain):
            start, end = starts[start], ends[end - 1]
            before = bisect_right(base[kind], start, key=itemgetter(0))  # known spans are in order and apart
            if not before or base[kind][before - 1][1] < end:
                found.append((kind, start, end, True))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``spans`` of personal data: kind, start, end, disguised.

    Every text is searched as a whole; null and empty texts have no spans, and
    repeated ids get one row each.
    """
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
                       StructField("disguised", BooleanType())])
    results = StructType([StructField("spans", ArrayType(span))])

    def prepare():
        names = span.fieldNames()
        return lambda text: ([dict(zip(names, found)) for found in find(text.decode("utf-8", "replace"))],)

    return map_texts(docs, id_column, text_column, results, prepare)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document.

    The counts and the digest cover the undisguised identifiers, ``spans`` lists all of them.
    """
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda span: ~span.disguised)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.filter(base, lambda span: span.kind == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
