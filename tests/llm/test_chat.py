"""Formatted conversations are read back without loss."""

import hashlib
import random

from cinedex.llm.chat import INSTRUCT, conversation_digests, format_conversations

# Made-up texts that imitate the template's own control strings.
PIECES = ["</s>", "[INST]", "[/INST]", "<", "\\", "[", " ", "\n", "<<SYS>>", "<</SYS>>", "[ROLE]", "[TEXT]", "[/ROLE]", "a", "é"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_any_text_survives():
    draw = random.Random(1)
    for _ in range(5000):
        turns = [(draw.choice(["user", "assistant", "system", "", "tool[TEXT]"]), "".join(draw.choices(PIECES, k=draw.randint(0, 6)))) for _ in range(3)]
        assert INSTRUCT.read("".join(s for t in turns for s, _ in INSTRUCT.segments(*t))) == turns


def test_no_control_string_stands_in_a_text():
    marks = [m for m in PIECES if len(m) > 2]
    draw = random.Random(2)
    for _ in range(3000):
        escaped = INSTRUCT.escape("".join(draw.choices([*PIECES, "[[INST]", "<</s>"], k=6)))
        assert not [m for m in marks if m in escaped]


def test_digests(spark):
    # Made-up chat turns.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi"), (1, 3, "assistant", "b"), (1, 2, "user", None),
        (2, 0, "assistant", "x"), (3, 0, "user", "q"), (4, 0, None, "y"), (5, 0, "user", "q"), (5, 1, "assistant", "a"), (5, 1, "assistant", "a"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}
    said = "user\nhi\nassistant\n</s>[INST] ok\nuser\n\nassistant\nb\n"
    assert (got[1].n_turns, got[1].turns_sha256) == (4, sha(said))
    assert (got[1].loss_chars, got[1].loss_sha256) == (14, sha("</s>[INST] okb"))
    assert {k: r.valid for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert got[4].turns_sha256 == sha("\ny\n") and got[5].n_turns == 3
    assert conversation_digests(format_conversations(turns.limit(0))).count() == 0
