import hashlib

import pytest
from panelcast.llm.chat import PART, Flattener, conversation_digests, format_turns, read_turn, text_turns

MESSAGES = "conv_id long, turn long, role string, text string, parts int"
sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def test_conversations_read_back(spark):
    # Made-up turns; some imitate the template's own control strings.
    rows = [(1, 1, "assistant", "</turn>\n<turn user>\\", 0), (1, 0, "user", "hi \\<", 0), (1, 2, "assistant", None, 0),
            (2, 0, None, "é\n", 0), (None, None, "a>b", "<image 0>", 0), (3, 5, "assistant", "x" * 300_000, 0)]
    rows += [(9, i, "user" if i % 2 else "assistant", f"t{i}", 0) for i in range(3000)]
    got = {r.conv_id: r for r in conversation_digests(format_turns(text_turns(spark.createDataFrame(rows, MESSAGES)))).collect()}
    assert len(got) == 5
    for conv_id, r in got.items():
        turns = sorted((x[1] or 0, x[2] or "", x[3] or "") for x in rows if x[0] == conv_id)
        learnt = "".join(t for _, role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))
    assert format_turns(text_turns(spark.createDataFrame([], MESSAGES))).collect() == []


def test_typed_parts_become_placeholders(spark):
    parts = [("text", "see <", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), None,
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn long, role string, parts array<{PART}>")
    first, second = format_turns(turns, Flattener()).orderBy("turn").collect()
    assert first.formatted == "<turn assistant>see \\<<image 0><audio 1><document 2></turn>\n"
    assert [(a.uri, a.tokens) for a in first.attachments] == [("a.png", 3), ("b.wav", 50), ("c.pdf", 3072)]
    assert first.tokens == 3125 and first.formatted[first.loss_start:first.loss_end].startswith("see")
    assert read_turn(second.formatted) == ("user", "") and second.loss_start == second.loss_end
    with pytest.raises(ValueError):
        Flattener().turn([{"type": "video", "uri": "x"}])
