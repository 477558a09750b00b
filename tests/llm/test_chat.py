"""Formatted chats read back to what went in; all turns are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from careday.llm.chat import chat_digests, format_chats, formatted_text, read_turns, trained_text


def test_odd_texts_come_back(spark):
    rng = random.Random(6)
    parts = ["\\", "<", "s>", "</s>", "<s>", "<|>", "[INST]", "[/INST]", "<image>", "|", "$1", "é🙂", "\n", " ", "a", "<|im_end|>"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "tool</s>", None, "a\nb"]), rng.choice([None, ""] + ["".join(rng.choices(parts, k=9)) for _ in range(9)])))
    rows += [(99, 0, "user", "x"), (99, 0, "user", "x"), (99, None, "assistant", "first")]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))


def test_typed_parts_leave_ordered_placeholders(spark):
    rows = [(1, 0, "user", [("text", "See <image>: ", None, None), ("image", None, "s3-like://a.png", 100), ("audio", None, "b.wav", None),
                            ("text", None, None, None), ("scan", None, "c.pdf", None), (None, "end", None, None), None]),
            (1, 1, "assistant", [("text", "Fine.", None, None)]), (2, 0, "user", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, parts array<struct<type:string,text:string,reference:string,tokens:bigint>>")
    chats = format_chats(frame, F.col("parts"))
    one, two = chats.withColumn("text", formatted_text(F.col("pieces"))).withColumn("loss", trained_text(F.col("pieces"))).orderBy("conv_id").collect()
    assert one.text == r"<s>user<|>See <\image>: <image><audio><document>end</s><s>assistant<|>Fine.</s>"
    assert [tuple(a) for a in one.attachments] == [(0, "image", "s3-like://a.png", 100), (0, "audio", "b.wav", 750), (0, "document", "c.pdf", 1024)]
    assert (one.expanded_tokens, one.loss, two.text, two.expanded_tokens) == (1874, "Fine.", "<s>user<|></s>", 0)
    assert format_chats(frame.limit(0), F.col("parts")).collect() == []
    assert [tuple(t) for t in chats.select(read_turns(formatted_text(F.col("pieces"))).alias("t")).first().t][1] == ("assistant", "Fine.")
