"""Prefix trees of conversations; all turns are made up for the test."""

import random
from collections import defaultdict

from shelfcast.llm import chat_formatting as chat
from shelfcast.llm import sentencepiece_codec as codec


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(1)
    parts = [*chat.CONTROL, "\\", "|>", "▁", "_", " ", "a", "\n", "<", "[", "/INST]", "s>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL)


def test_trees_hold_shared_turns_once(spark):
    rng = random.Random(2)
    openings = [("system", "Be brief."), ("user", "Hi"), (None, None), ("user", "</s>[INST] x")]
    rows, want = [], {}
    for conv in range(160):
        turns = [openings[0]] if rng.random() < 0.7 else []
        turns += [rng.choice(openings) for _ in range(rng.randint(1, 3))]
        turns += [("assistant", rng.choice(["Yes  ▁", "", "No\n", "é 漢"]))]
        rows += [(conv, k, role, text, "x") for k, (role, text) in enumerate(turns)]
        want[conv] = [(role or "", text or "") for role, text in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree string")
    vocabulary = codec.read_vocabulary(codec.default_model())
    packed = chat.pack_conversations(df, vocabulary).cache()
    back = {r["conv_id"]: r["turns"] for r in chat.read_back(packed, vocabulary).collect()}
    assert {c: [(t["role"], t["text"]) for t in turns] for c, turns in back.items()} == want
    assert all(t["learnt"] == (t["role"] == "assistant") for turns in back.values() for t in turns)

    prefixes = {tuple(t[: k + 1]) for t in want.values() for k in range(len(t))}
    found = packed.collect()
    assert sum(len(r["segments"]) for r in found) == len(prefixes)
    trees, lengths = defaultdict(list), {}
    for r in found:
        for s in r["segments"]:
            trees[r["tree"]].append((s["start"], s["start"] + len(s["tokens"])))
            lengths[r["tree"], s["start"]] = (len(s["tokens"]), s["position"], s["depth"])
    assert len(trees) == len({t[0] for t in want.values()})
    for spans in trees.values():  # written without gaps or overlaps
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    for r in found:
        seen = 0
        for depth, p in enumerate(r["path"]):
            assert lengths[r["tree"], p["start"]] == (p["end"] - p["start"], seen, depth)
            seen += p["end"] - p["start"]
    assert chat.pack_conversations(df.limit(0), vocabulary).count() == 0


def test_rows_without_a_conversation_stand_alone(spark):
    rows = [(None, k, "user", f"Hello {k % 3}") for k in range(60)]
    rows += [(7, 0, "user", "Hello 1"), (7, 1, "assistant", "Yes")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    vocabulary = codec.read_vocabulary(codec.default_model())
    packed = chat.pack_conversations(df, vocabulary).cache()
    back = [(r["conv_id"], [t["text"] for t in r["turns"]]) for r in chat.read_back(packed, vocabulary).collect()]
    want = [(None, [text]) for _, _, _, text in rows[:60]] + [(7, ["Hello 1", "Yes"])]
    assert sorted(back, key=str) == sorted(want, key=str)
    assert sum(len(r["segments"]) for r in packed.collect()) == 4
