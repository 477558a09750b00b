"""Format conversations for training, with typed content parts.

A message's content is a list of parts: text, images, audio, documents.  Text is
written as it is, with control strings escaped; every other part leaves a
placeholder and is recorded as an attachment, in order, with the number of tokens
that a model puts in its place.

The template marks each turn as ``<s>role<|>content</s>``.  A backslash breaks up
control strings inside contents and roles, and backslashes are doubled, so that
``read_turns`` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<s>", "<|>", "</s>"
#: Tokens that a model puts in place of an attachment of unknown size.
TOKENS = {"image": 576, "audio": 750, "document": 1024}
#: Strings that tokenizers or this template treat as control symbols.
_CONTROL = r"(<)(?=/?s>|\||/?(?:unk|pad|image|audio|document)>)|(\[)(?=/?INST\])"
PART = "struct<type:string,text:string,reference:string,tokens:bigint>"


def escape(text: Column) -> Column:
    """The text with doubled backslashes, and one inside each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def text_part(text: Column) -> Column:
    """A plain text as a message's only part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("long").alias("tokens")))


def _kind(part: Column) -> Column:
    """The part's type; an unknown or missing one counts as text if the part has text, else as a document."""
    return (F.when(part.type.isin("text", *TOKENS), part.type).when(part.text.isNotNull(), F.lit("text"))
            .otherwise(F.lit("document")))


def _visit(part: Column) -> Column:
    """What a part leaves in the text."""
    return F.when(_kind(part) == "text", escape(F.coalesce(part.text, F.lit("")))).otherwise(F.concat(F.lit("<"), _kind(part), F.lit(">")))


def _attachments(parts: Column, turn: Column) -> Column:
    """The parts that are not text, in order, with their turn and expanded size."""
    size = F.create_map(*[F.lit(x) for pair in TOKENS.items() for x in pair])
    return F.transform(F.filter(parts, lambda part: _kind(part) != "text"), lambda part: F.struct(
        turn.cast("long").alias("turn"), _kind(part).alias("type"), part.reference.alias("reference"),
        F.coalesce(part.tokens, size[_kind(part)]).cast("long").alias("tokens")))


def format_chats(turns: DataFrame, parts: Column, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``pieces``, ``attachments`` and ``expanded_tokens``.

    ``parts`` gives each message's content as an array of ``PART``.  ``pieces``
    are the formatted conversation cut at the edges of the loss mask: text and
    ``trained``, which is true for the contents of ``trained_role`` and nothing
    else.  Joined, they are the formatted text.  Turns are ordered by number,
    null first, then by role and content; repeated rows are kept.  A null role,
    content or text is empty.
    """
    role = F.coalesce(F.col(role_column), F.lit(""))
    parts = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda part: part.isNotNull())
    turn = turns.select(F.col(id_column), F.struct(
        F.col(turn_column).alias("turn"), role.alias("role"), F.array_join(F.transform(parts, _visit), "").alias("content"),
        _attachments(parts, F.col(turn_column)).alias("attachments")).alias("message"))
    chats = turn.groupBy(id_column).agg(F.array_sort(F.collect_list("message")).alias("messages"))
    piece = lambda text, trained: F.struct(text.alias("text"), F.lit(trained).alias("trained"))
    pieces = F.flatten(F.transform("messages", lambda m: F.array(
        piece(F.concat(F.lit(START), escape(m.role), F.lit(MIDDLE)), False),
        F.struct(m.content.alias("text"), (m.role == trained_role).alias("trained")), piece(F.lit(END), False))))
    attachments = F.flatten(F.transform("messages", lambda m: m.attachments))
    return chats.select(id_column, pieces.alias("pieces"), attachments.alias("attachments")).withColumn(
        "expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a.tokens))


def formatted_text(pieces: Column) -> Column:
    """The whole conversation as a model reads it."""
    return F.array_join(F.transform(pieces, lambda piece: piece.text), "")


def trained_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece.trained), lambda piece: unescape(piece.text)), "")


def read_turns(formatted: Column) -> Column:
    """The roles and contents of a formatted conversation, as an array of structs."""
    turns = F.filter(F.split(formatted, END), lambda turn: turn != "")
    at = F.lit(len(START) + 1)
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.substring(F.substring_index(turn, MIDDLE, 1), at, F.length(turn))).alias("role"),
        unescape(F.substring(turn, F.length(F.substring_index(turn, MIDDLE, 1)) + F.lit(len(MIDDLE) + 1), F.length(turn))).alias("content")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of what the formatted text gives back.

    ``turns_sha256`` covers the roles and texts read from the formatted text,
    ``loss_sha256`` and ``loss_chars`` the text under the loss mask.
    """
    chats = format_chats(conversations, text_part(F.col("text")))
    read = chats.select("conv_id", formatted_text(F.col("pieces")).alias("formatted"), trained_text(F.col("pieces")).alias("loss"))
    turns = read.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.content, F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
