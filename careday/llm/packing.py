"""Pack tokenised documents into training sequences by concatenation and cutting.

All documents form one long row of tokens, each document closed by an end token,
and the row is cut into windows of fixed length.  Where a document lies in the
row follows from two prefix sums: over the documents inside each partition, and
over the partitions' totals.  Only the last window can be short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.llm.arrow import slices
from careday.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Distinct strings whose tokens a task remembers, and as many older ones.
KNOWN_WORDS = 120_000
#: Words that a Python worker keeps between tasks, when its memory may be needed elsewhere.
KEPT_WORDS = 50_000

#: Characters that the shortcut handles: printable ASCII, common white space and Latin-1 letters.
_OTHER_CHARACTER = re.compile("[^ -~\\t\\n\\rÀ-ÖØ-öø-ÿ]")
#: How the tokenizer splits lower-case text of those characters before it applies its merges.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\sa-z0-9ß-öø-ÿ]+")


class Remembered(dict):
    """Token ids by string, worked out when first asked for; when many are known, those not seen for long go."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self[part] = self.older.get(part) or self.encode(part)
        return ids


def _model_ids(model, spell: Callable, part: str) -> bytes:
    spelled = part if part.isascii() else spell(part)[0][0]
    return b"".join([token.id.to_bytes(4, "little") for token in model.tokenize(spelled)])


def _whole_course(tokenizer, word: str) -> bytes:
    return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and treats every word by itself.

    Texts are split into words, numerals and marks.  Each of these parts goes to the
    tokenizer's model once and is then looked up; when many are known, those not seen
    for long are forgotten.  Whatever the shortcut does not handle (rare characters,
    special tokens) takes the tokenizer's whole course, one white-space separated
    word at a time.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = tokenizer = Tokenizer.from_file(tokenizer_file)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Neither refers to this object, so a task's memory is free as soon as the task ends.
        self.parts = Remembered(partial(_model_ids, tokenizer.model, spell))
        self.words = Remembered(partial(_whole_course, tokenizer))
        self.splits = self._splits_alike()

    def _splits_alike(self) -> bool:
        """Whether the shortcut gives the tokenizer's own result."""
        probe = "The Straßen, ÉTÉ?! Ñandú'll A1b23 to;: it's 'So'&$%*() ''s a#@-_/ b~^`|{}[]<=>+\\\"\n\tdon'T x'y"
        return b"".join(map(self.parts.encode, _PARTS.findall(probe.lower()))) == self.words.encode(probe)

    def _handles(self, text: str, lower: str) -> bool:
        return self.splits and not _OTHER_CHARACTER.search(text) and not any(token in lower for token in self.special)

    def _encode_parts(self, lower: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, _PARTS.findall(lower)))

    def encode(self, text: str) -> bytes:
        """The text's token ids, as little-endian unsigned 32-bit numbers."""
        lower = text.lower()
        if self._handles(text, lower):
            return self._encode_parts(lower)
        return b"".join([self._encode_parts(low) if self._handles(word, low) else self.words[word]
                         for word in text.replace("\n", " ").split(" ") for low in [word.lower()]])


#: Tokens of common words by tokenizer file, kept by a Python worker from task to task.
_COMMON: dict[str, dict[str, bytes]] = {}


def _task_encoder(tokenizer_file: str) -> WordEncoder:
    encoder = WordEncoder(tokenizer_file)
    encoder.parts |= _COMMON.get(tokenizer_file, {})
    return encoder


def _keep_common(tokenizer_file: str, encoder: WordEncoder) -> None:
    """Keep the words met first, which are the most common ones, and let the rest go with the task."""
    _COMMON.clear()
    _COMMON[tokenizer_file] = dict(islice(encoder.parts.items(), KEPT_WORDS))


def _place(tokenizer_file: str, end_token: int):
    """Encode a partition's documents and lay them end to end."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        encoder, part, at = _task_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_token], "<u4").tobytes()
        for batch in (part for whole in batches for part in slices(whole)):
            ids = [encoder.encode(text or "") + end for text in batch.column(1).to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            if len(ids):
                # Ids below 65,536 are stored in half the room.
                wide = np.frombuffer(b"".join(ids), "<u4")
                narrow = bool(wide.max() < 65_536)
                held = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids] if narrow else ids
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(sizes),
                     pa.array([narrow] * len(ids)), pa.array(held, pa.binary())],
                    names=["id", "part", "at", "size", "narrow", "tokens"])
        _keep_common(tokenizer_file, encoder)
        pa.default_memory_pool().release_unused()
    return place


def _cut(length: int, bases: dict[int, int]):
    """Cut documents at the windows' edges."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            of, pieces = [], {name: [] for name in ("start", "length", "doc_tokens", "sequence_id", "offset", "tokens")}
            columns = (batch.column(name).to_pylist() for name in ("part", "at", "size", "narrow", "tokens"))
            for row, (part, at, size, narrow, tokens) in enumerate(zip(*columns)):
                tokens = np.frombuffer(tokens, "<u2").astype("<u4").tobytes() if narrow else tokens
                begin, start = bases[part] + at, 0
                while start < size:
                    sequence, offset = divmod(begin + start, length)
                    taken = min(length - offset, size - start)
                    of.append(row)
                    for values, value in zip(pieces.values(), (start, taken, size, sequence, offset, tokens[4 * start:4 * (start + taken)])):
                        values.append(value)
                    start += taken
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of, pa.int64())), *map(pa.array, pieces.values(), kinds)], names=["id", *pieces])
    return cut


def pack(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
         length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document: where it lies and which tokens it holds.

    Returns the document's id, ``start`` (its tokens before this piece),
    ``length``, ``doc_tokens`` (with the end token), ``sequence_id``, ``offset``
    (in the sequence) and ``tokens`` (little-endian unsigned 32-bit ids).  Every
    sequence but the last holds exactly ``length`` tokens, so at most
    ``length - 1`` are ever padded.  A null or empty text is only an end token;
    repeated ids are packed each.  ``tokenizer_file`` must be readable on every
    machine, and its tokenizer must drop white space and treat words separately.

    The encoded documents are stored once in the checkpoint folder, with their
    place in their partition, so a lost executor cannot change the order.  The
    driver receives one number per partition.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    placed = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string"))
              .mapInArrow(_place(tokenizer_file, end_token),
                          f"id {kind}, part int, at long, size long, narrow boolean, tokens binary").checkpoint())
    totals = placed.groupBy("part").agg(F.max(F.col("at") + F.col("size")).alias("total")).orderBy("part").collect()
    bases, before = {}, 0
    for part, total in totals:
        bases[part], before = before, before + total
    pieces = placed.mapInArrow(_cut(length, bases), f"id {kind}, start long, length long, doc_tokens long, "
                                                    "sequence_id long, offset long, tokens binary")
    return pieces.withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in the training sequences, with a checksum of each piece's tokens."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
