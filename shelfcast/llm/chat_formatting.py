"""Chat formatting as a prefix tree: shared first turns are written once.

Conversations that begin with the same turns share those turns' tokens. The
turns form trees, and each tree is written depth-first as one token sequence.
A token's position id counts the tokens above it in its own conversation, not in
the sequence, and it attends to the intervals of its ancestor turns and to what
comes before it in its own turn. So training sees every conversation as if it
stood alone, while shared turns are computed once.

Depth-first order is plain sorting: conversations sorted by their turns follow
each other as in the tree, and each writes only the turns it doesn't share with
the one before it. A range-partitioned sort does that for a tree of any size; a
first pass finds where each partition picks up the tree of the previous one.

A turn is written as ``<|role|>text<|end|>``. Texts and roles may hold such
control strings themselves; a backslash is put inside them and taken out again
when the sequence is read back.
"""

from __future__ import annotations

import hashlib
import re

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.sentencepiece_codec import SPACE, Decoder, Encoder, Vocabulary
from shelfcast.session import ship_package
from shelfcast.sources import storage

LEARNT_ROLE = "assistant"
# Strings that a tokenizer or template may read as control tokens.
CONTROL = ("<|", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")
_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROL)) + ")(.)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

SEGMENT = (
    "struct<start:long,position:long,tokens:array<int>,text_start:int,text_end:int,"
    "learnt:boolean,depth:int>"
)
PACKED_SCHEMA = (
    f"conv_id long, tree long, path array<struct<start:long,end:long>>, segments array<{SEGMENT}>"
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\")).replace(SPACE, "\\_")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: SPACE if m[1] == "_" else m[1], text)


class _Walk:
    """Writes sorted conversations; ``stack`` holds the turns of the last one.

    Each entry of the stack is (digest of the turn, start, tokens, position).
    """

    def __init__(self, encoder: Encoder, stack: list[tuple], offset: int, tree: int | None):
        self._encode, self.stack, self.offset, self.tree = encoder.encode, stack, offset, tree

    def add(self, conv_id: int | None, turns: list[dict]) -> dict:
        turns = [(t["role"] or "", t["text"] or "") for t in turns]
        digests = [hashlib.blake2b(repr(t).encode(), digest_size=16).digest() for t in turns]
        shared = _shared(digests, [entry[0] for entry in self.stack])
        if shared == 0:
            # Without an id, a digest of the first turn names the tree.
            own = int.from_bytes(digests[0][:8], signed=True) if conv_id is None else conv_id
            self.offset, self.tree = 0, own
        del self.stack[shared:]
        segments = []
        for (role, text), digest in zip(turns[shared:], digests[shared:]):
            parts = [self._encode(p).tolist() for p in (f"<|{escape(role)}|>", escape(text), "<|end|>")]
            tokens = parts[0] + parts[1] + parts[2]
            position = self.stack[-1][3] + self.stack[-1][2] if self.stack else 0
            segments.append(
                {
                    "start": self.offset,
                    "position": position,
                    "tokens": tokens,
                    "text_start": len(parts[0]),
                    "text_end": len(parts[0]) + len(parts[1]),
                    "learnt": role == LEARNT_ROLE,
                    "depth": len(self.stack),
                }
            )
            self.stack.append((digest, self.offset, len(tokens), position))
            self.offset += len(tokens)
        path = [{"start": start, "end": start + n} for _, start, n, _ in self.stack]
        return {"conv_id": conv_id, "tree": self.tree, "path": path, "segments": segments}


def _shared(left: list[bytes], right: list[bytes]) -> int:
    return next((k for k, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))


def _picked_up(ends: list[dict]) -> dict[int, tuple]:
    """Stack, offset and tree that each partition starts with, from what each one wrote alone."""
    state: tuple = ([], 0, None)
    starts = {}
    for end in sorted(ends, key=lambda e: e["partition"]):
        starts[end["partition"]] = state
        stack, offset, tree = end["stack"], end["offset"], end["tree"]
        shared = _shared([e[0] for e in end["first"]], [e[0] for e in state[0]])
        if shared and end["one_tree"]:
            # Still the earlier tree: what both wrote is there once, the rest moves along.
            twice = sum(e[2] for e in end["first"][:shared])
            moved = state[1] - twice
            stack = [
                state[0][k] if entry[1] < twice else (entry[0], entry[1] + moved, *entry[2:])
                for k, entry in enumerate(stack)
            ]
            offset, tree = offset + moved, state[2]
        state = (stack, offset, tree)
    return starts


def pack_conversations(conversations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per conversation: its tree, its path there, and the segments it adds.

    ``conversations`` has one row per turn (conv_id, turn, role, text). Turns
    are ordered by ``turn``, ties by role and text; every row is a turn, repeated
    ones too. NULL roles and texts count as empty. Each row without a
    conv_id is a conversation of its own. ``path`` lists the token intervals of the conversation's
    turns in the sequence of ``tree``, which are the ones its last turn attends
    to; a turn at depth ``d`` attends to the first ``d``. Each turn of a tree
    is in the ``segments`` of exactly one conversation.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.lit(0).cast("long").alias("row")
    )
    # The row number spreads equal turns without an id over partitions.
    single = conversations.where("conv_id IS NULL").select(
        "conv_id", F.array(turn).alias("turns"), F.monotonically_increasing_id().alias("row")
    )
    whole = whole.union(single).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"), "row"
    )
    ordered = storage.checkpointed(
        whole.repartitionByRange("turns", "conv_id", "row").sortWithinPartitions("turns", "conv_id", "row")
    )
    shared = spark.sparkContext.broadcast(vocabulary)

    def write_alone(rows):
        walk, first, root = _Walk(Encoder(shared.value), [], 0, None), None, None
        one_tree = True
        for row in rows:
            added = walk.add(row["conv_id"], row["turns"])
            if first is None:
                first = list(walk.stack)
            elif added["segments"] and added["segments"][0]["depth"] == 0:
                one_tree = False
        if first is not None:
            yield {
                "partition": TaskContext.get().partitionId(),
                "first": first,
                "stack": walk.stack,
                "offset": walk.offset,
                "tree": walk.tree,
                "one_tree": one_tree,
            }

    # One small record per partition: the turns of its first and last conversation.
    starts = spark.sparkContext.broadcast(_picked_up(ordered.rdd.mapPartitions(write_alone).collect()))

    def write(rows):
        stack, offset, tree = starts.value.get(TaskContext.get().partitionId(), ([], 0, None))
        walk = _Walk(Encoder(shared.value), list(stack), offset, tree)
        for row in rows:
            added = walk.add(row["conv_id"], row["turns"])
            yield (
                added["conv_id"],
                added["tree"],
                [tuple(p.values()) for p in added["path"]],
                [tuple(s.values()) for s in added["segments"]],
            )

    return spark.createDataFrame(ordered.rdd.mapPartitions(write), PACKED_SCHEMA)


def read_back(packed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(conv_id, turns) from the packed tokens; turns hold role, text, learnt, formatted_chars."""
    shared = packed.sparkSession.sparkContext.broadcast(vocabulary)
    segments = packed.select("tree", F.explode("segments").alias("s")).select("tree", "s.*")

    def decode(batches):
        decoder = Decoder(shared.value)
        for frame in batches:
            parts = [
                [decoder.decode(list(p)) for p in (t[:a], t[a:b], t[b:])]
                for t, a, b in zip(frame["tokens"], frame["text_start"], frame["text_end"])
            ]
            frame = frame[["tree", "start", "learnt"]].copy()
            frame["role"] = [unescape(p[0][2:-2]) for p in parts]
            frame["text"] = [unescape(p[1]) for p in parts]
            frame["formatted_chars"] = [sum(map(len, p)) for p in parts]
            yield frame

    turns = segments.mapInPandas(
        decode, "tree long, start long, learnt boolean, role string, text string, formatted_chars long"
    )
    # Conversations without an id stay apart by their row number.
    row = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    paths = packed.select("conv_id", "tree", "path", row.alias("row"))
    paths = paths.select("conv_id", "row", "tree", F.posexplode("path").alias("depth", "p"))
    paths = paths.select("conv_id", "row", "tree", "depth", F.col("p.start").alias("start"))
    same = paths["tree"].eqNullSafe(turns["tree"]) & (paths["start"] == turns["start"])
    turn = F.struct("depth", "role", "text", "learnt", "formatted_chars")
    return (
        paths.join(turns, same)
        .groupBy("conv_id", "row")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .drop("row")
    )
