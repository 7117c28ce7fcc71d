"""Collapsing of logged conversations against comparing every pair. All turns are made up."""

from __future__ import annotations

import random

import pytest

from starmart.llm.conversations import format_conversations


@pytest.mark.parametrize("seed", [1, 2])
def test_kept_conversations_are_those_that_nothing_continues(spark, seed):
    draw = random.Random(seed)
    logged = {i: tuple((draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "", None]))
                       for _ in range(draw.randint(1, 4))) for i in range(150)}
    turns = [(i, at, role, text) for i, said in logged.items() for at, (role, text) in enumerate(said)]
    turns += draw.sample(turns, 20) + [(None, 0, "user", "lost")]
    expected = {}
    for i, said in logged.items():
        if not any(len(other) > len(said) and other[:len(said)] == said for other in logged.values()):
            same = [j for j, other in logged.items() if other == said]
            expected[min(same)] = (len(said), len(same))
    found = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {r["conv_id"]: (r["n_turns"], r["n_copies"]) for r in found} == expected and len(found) == len(expected)
    for row in found:
        assert row["text"] == "".join(f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n" for role, text in logged[row["conv_id"]])
