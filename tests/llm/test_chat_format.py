"""Chat events folded and rendered, against plain Python and back again.  All chats are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tunestar.llm import chat_format

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string, parts string"
LOG = [
    (1, 0, 0, "delta", "user", "Hel"), (1, 0, 1, "delta", "user", "lo"),
    (1, 1, 2, "delta", "assistant", "wrong"), (1, 1, 3, "regenerate", "assistant", None),
    (1, 1, 4, "delta", None, "Hi "), (1, 1, 5, "delta", "assistant", "there"), (1, 1, 5, "delta", "assistant", "there"),
    (1, 2, 6, "delta", "user", "typo"), (1, 2, 8, "edit", "user", "fixed"), (1, 2, 7, "delta", "user", "s"),
    (1, 2, 9, "delta", "user", "!"), (2, 0, 0, "delta", None, None), (2, 1, 1, None, "tool", "x"),
    (None, 0, 0, "regenerate", "assistant", "gone"),
]
TEXTS = [
    "", None, "</s>[INST] ok [/INST]", "<\\s> <\\\\s> <<SYS>> <<</SYS>>", "[TURN]a[TEXT]b[/TURN]", "ends with <", "[",
    "\\", "ünï 日本 🎉\n\n$1 \\1", "<<\\SYS>>", "x" * 200_000, "[INS", "T]", "s>",
]


def test_events_fold_into_final_messages(spark):
    events = spark.createDataFrame([(*row, "p") for row in LOG], EVENTS).repartition(3)
    found = chat_format.fold_events(events).select("conv_id", "message", "role", "text").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi there"), (1, 2, "user", "fixed!"),
        (2, 0, None, ""), (2, 1, "tool", "x"), (None, 0, "assistant", ""),
    ], key=repr)


@pytest.mark.parametrize("roles", [["user", "assistant"], ["system", "user", "assistant", "tool", None, "[TEXT]"]])
def test_training_texts_read_back_as_they_were(spark, roles):
    turns = [(i, roles[i % len(roles)], text) for i, text in enumerate(TEXTS * 3)]
    messages = spark.createDataFrame([(7, *turn, 1) for turn in turns], "conv_id long, message long, role string, text string, turn int")
    chats = chat_format.render_chats(messages.repartition(4)).cache()
    read = chats.select(chat_format.read_turns(chat_format.chat_text(F.col("parts"))).alias("turns")).first().turns
    plain = [(role or "", text or "") for _, role, text in turns]
    assert [tuple(turn) for turn in read] == plain

    digests = chat_format.chat_digests(chats).first()
    learned = "".join(text for role, text in plain if role == "assistant")
    lines = "".join(f"{role}\n{text}\n" for role, text in plain)
    assert digests.n_turns == len(turns) and digests.loss_chars == len(learned)
    assert digests.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert digests.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert digests.formatted_chars == len("".join(part.text for part in chats.first().parts))


def test_no_events_give_no_chats(spark):
    assert chat_format.format_chats(spark.createDataFrame([], EVENTS)).count() == 0
