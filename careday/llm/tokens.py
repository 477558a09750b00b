"""Token counts of whole texts, also of very long ones.

The vocabulary proves where tokens can never join: if no piece holds the two
characters around a position side by side, every encoding of the text has a
token boundary there, and the tokens on either side do not depend on each other.

* A long text is encoded in overlapping chunks.  Two neighbours are spliced at a
  proven boundary that both have in the overlap; where there is none, the
  overlap is widened.
* In a short text, the spaces and line breaks are such boundaries, so that the
  count of every distinct word is looked up after its first encoding.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from careday.llm.arrow import map_texts

TOKEN_LIMIT = 4096
#: Characters in a chunk of a long text, and in the first overlap tried.
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 64
#: Distinct words whose counts a task remembers.
KNOWN_WORDS = 400_000


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model gives a text, without added ones."""

    def __init__(self, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.model.get_piece_size())
        pieces = ["" if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
                  else self.model.id_to_piece(i).replace("▁", " ") for i in ids]
        self.joined = {piece[k:k + 2] for piece in pieces for k in range(len(piece) - 1)}
        #: Bytes of text that each token covers.
        self.width = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces)])
        self.known: dict[str, int] = {}
        #: Whether words can be counted apart: only runs of spaces join across a space, and nothing across a line break.
        self.words_apart = not any(pair[1] == " " != pair[0] or "\n" in pair for pair in self.joined)

    def count(self, text: str) -> int:
        text = text.replace("▁", " ")  # the model's own sign for a space
        if len(text) > self.chunk:
            return self.count_spliced(text)
        lines = text.replace("\n", " \n")
        if not self.words_apart or "  " in lines or text[:1] in ("", " ", "\n") or text[-1] == " ":
            return len(self.model.encode(text))
        words = lines.split(" ")
        counts = list(map(self.known.get, words))
        if None in counts:
            new = list({word for word, count in zip(words, counts) if count is None})
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                new = list(set(words))
            # The model puts a space before each text; before a line break it is a token of its own.
            self.known.update((word, len(ids) - word.startswith("\n")) for word, ids in zip(new, self.model.encode(new, num_threads=1)))
            counts = map(self.known.get, words)
        return sum(counts)

    def _ends(self, chunk: str) -> np.ndarray:
        """Where each token ends, in bytes of the chunk with a space before it."""
        ends = np.cumsum(self.width[self.model.encode(chunk)])
        if not len(ends) or ends[-1] != len(chunk.encode()) + 1:
            raise ValueError("the model changes texts before it encodes them, so offsets are unknown")
        return ends

    def count_spliced(self, text: str) -> int:
        """Count by overlapping chunks that are spliced where tokens never join."""
        total, start, stop, floor = 0, 0, self.chunk, 0
        ends = self._ends(text[:stop])
        while stop < len(text):
            overlap = self.overlap
            while True:
                following = max(start, stop - overlap)
                after = self._ends(text[following:following + self.chunk + overlap])
                splice = self._splice(text, start, following, stop, ends, after)
                if splice or following == start:
                    break
                overlap *= 2
            if not splice:  # no boundary in the whole chunk: go on with one twice as long
                stop += stop - start
                ends = self._ends(text[start:stop])
                continue
            before, passed = splice
            total += before - floor
            start, stop, ends, floor = following, following + self.chunk + overlap, after, passed
        return total + len(ends) - floor

    def _splice(self, text: str, start: int, following: int, stop: int, ends: np.ndarray,
                after: np.ndarray) -> tuple[int, int] | None:
        """The numbers of tokens before a common boundary in the chunk at ``start`` and in the one at ``following``."""
        for at in range(following + 1, min(stop, len(text))):
            if text[at - 1:at + 1] not in self.joined:
                left, right = len(text[start:at].encode()) + 1, len(text[following:at].encode()) + 1
                i, j = np.searchsorted(ends, left), np.searchsorted(after, right)
                if ends[i] == left and after[j] == right:
                    return int(i) + 1, int(j) + 1
        return None


def token_counts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Each document's ``n_bytes`` (UTF-8) and ``n_tokens``; null and empty texts have none.

    ``model_file`` is a SentencePiece BPE model, readable on every machine.
    """
    results = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

    def prepare():
        counter = TokenCounter(model_file, chunk, overlap)
        return lambda text: (len(text), counter.count(text.decode("utf-8", "replace")))

    return map_texts(docs, id_column, text_column, results, prepare)


def document_lengths(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
