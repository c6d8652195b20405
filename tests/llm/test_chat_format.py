"""Chat formatting: exact round trips of turns and of what is learned from."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from usagelens.llm.chat_format import chat_digest, format_chats


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_are_read_back(spark):
    rng = random.Random(2)
    # Made-up turns that hold control strings of this and other templates.
    bits = ["\\", "<|", "<|end|>", "<|says|>", "|>", "<", "</s>", "[INST]", "[/INST]", "$1", "é",
            "\U0001f600", "\n", " ", "<<SYS>>", "ok", "<s>"]
    rows = [(c, t, rng.choice(["user", "user", "assistant", "system", "<|end|>\\", "", None]),
             rng.choice([None, "", *["".join(rng.choices(bits, k=9))] * 9]), "x")
            for c in range(150) for t in range(rng.randint(1, 9))]
    rows += [(7, 0, "user", "again", "y"), (7, 0, "user", "again", "y"), (8, None, "assistant", "z", "")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(
        rows, "conv_id int, turn int, role string, text string, formatted string")
    expected = defaultdict(list)
    for c, t, role, text, _ in rows:
        expected[c].append((-1 if t is None else t, role or "", text or ""))
    chats = format_chats(turns)
    texts = {r.conv_id: r.formatted for r in chats.collect()}
    digests = chat_digest(chats).collect()
    assert len(digests) == len(expected)
    for r in digests:
        said = sorted(expected[r.conv_id], key=lambda x: (x[0], x[1].encode(), x[2].encode()))
        learned = "".join(text for _, role, text in said if role == "assistant")
        assert r.n_turns == len(said)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in said))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
        assert r.formatted_chars == len(texts[r.conv_id])
        inner = re.sub(r"<\|(turn|says|next|end)\|>", "", texts[r.conv_id])
        assert not re.search(r"<\||</?s>|\[/?INST\]", inner)


def test_neighbours_with_one_role_share_a_header(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    row = format_chats(turns).first()
    assert row.formatted == ("<|turn|>user<|says|>a<|next|>b<|end|>"
                             "<|turn|>assistant<|says|>c<|end|>")
    assert [row.formatted[s.start:s.start + s.length] for s in row.loss] == ["c"]
    assert format_chats(turns.limit(0)).count() == 0
