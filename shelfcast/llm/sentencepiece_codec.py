"""SentencePiece (BPE type) encoding and decoding from a prefix table.

Encoding does not replay merges. In a BPE segmentation every prefix of a text
has one last token, whatever follows, and a row of tokens is the segmentation
exactly if each neighbouring pair is the segmentation of its own joined text.
So one pass of an Aho-Corasick automaton over the text lists the tokens that
end at each position, the one that is compatible with the last token of the
prefix before it is stored, and the ids are read back from the end.

Texts are first cut where no token can cross: before a space that follows
another character, and around line feeds. The segments repeat a lot, so their
ids are kept in a bounded least-recently-used cache.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from shelfcast.llm.arrow import annotate, utf8

SPACE = "▁"  # how the vocabulary writes a space
CACHED_SEGMENTS = 1 << 18
CACHED_PAIRS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Piece texts with their scores; ids are positions in the lists."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]  # ids of the 256 byte pieces, in byte order
    control: frozenset[int]
    unknown: int


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read the piece table of a BPE model with byte pieces and no text rewriting."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_ids = tuple(i for i in range(size) if model.is_byte(i))
    probe = "  ﬁＡ \t "
    if len(byte_ids) != 256 or model.decode(model.encode(probe)) != probe:
        raise ValueError("the model must have byte pieces and leave texts as they are")
    return Vocabulary(
        pieces=tuple(model.id_to_piece(i) for i in range(size)),
        scores=tuple(model.get_score(i) for i in range(size)),
        byte_ids=byte_ids,
        control=frozenset(i for i in range(size) if model.is_control(i)),
        unknown=model.unk_id(),
    )


class _PairTable(dict):
    """Whether two tokens may stand side by side, tested once per pair."""

    def __init__(self, vocabulary: Vocabulary, ids: dict[str, int]):
        super().__init__()
        self._pieces, self._scores, self._ids = vocabulary.pieces, vocabulary.scores, ids

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left, right = divmod(pair, len(self._pieces))
        self[pair] = fits = self._test(self._pieces[left], self._pieces[right])
        return fits

    def _test(self, left: str, right: str) -> bool:
        """True if merging the joined text of two tokens gives back these two."""
        parts = list(left + right)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                token = self._ids.get(parts[k] + parts[k + 1])
                if token is not None and (best is None or self._scores[token] > best):
                    best, at = self._scores[token], k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return len(parts) == 2 and parts[0] == left


class _Automaton:
    """Aho-Corasick automaton whose states list the tokens that end there.

    ``step`` holds the known transitions of each state; the others are
    found through the failure links once and then kept.
    """

    def __init__(self, ids: dict[str, int]):
        self.step: list[dict[str, int]] = [{}]
        self.ending: list[tuple[int, ...]] = [()]  # longest token first
        self._fail = [0]
        own: list[int | None] = [None]
        for piece, token in ids.items():
            state = 0
            for character in piece:
                after = self.step[state].get(character)
                if after is None:
                    after = self.step[state][character] = len(self.step)
                    self.step.append({})
                    own.append(None)
                state = after
            own[state] = token
        self._fail = [0] * len(own)
        self.ending = [()] * len(own)
        level = list(self.step[0].values())
        for state in level:
            self.ending[state] = () if own[state] is None else (own[state],)
        edges = [dict(step) for step in self.step]  # the tree, without added transitions
        while level:
            deeper = []
            for state in level:
                for character, child in edges[state].items():
                    fail = self.next(self._fail[state], character)
                    self._fail[child] = fail
                    mine = () if own[child] is None else (own[child],)
                    self.ending[child] = mine + self.ending[fail]
                    deeper.append(child)
            level = deeper

    def next(self, state: int, character: str) -> int:
        after = self.step[state].get(character)
        if after is None:
            if state == 0:
                return 0
            after = self.next(self._fail[state], character)
            if after:
                self.step[state][character] = after
        return after


class Encoder:
    """Text to ids, for one Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        special = vocabulary.control | set(vocabulary.byte_ids) | {vocabulary.unknown}
        ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in special}
        self._byte_ids = vocabulary.byte_ids
        self._lengths = [len(p) for p in vocabulary.pieces]
        self._automaton = _Automaton(ids)
        self._fits = _PairTable(vocabulary, ids)
        free_spaces = not any(SPACE in p.lstrip(SPACE) for p in ids)
        stop = "" if any("\n" in p for p in ids) else "\n"
        self._segments = re.compile(
            f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+|\n" if free_spaces else r"(?s).+"
        ).findall
        self._encode_segment = lru_cache(CACHED_SEGMENTS)(self._segment_ids)

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        written = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self._encode_segment, self._segments(written))), np.int32)

    def _segment_ids(self, segment: str) -> bytes:
        """Ids of a segment as packed 32-bit integers.

        ``last[k]`` is the last token of the first ``k`` characters. It stays
        None after a character outside the vocabulary, which is written as
        bytes and never merges with its neighbours.
        """
        lengths, fits, width = self._lengths, self._fits, len(self._lengths)
        step, ending, state = self._automaton.step, self._automaton.ending, 0
        last: list[int | None] = [None]
        for end, character in enumerate(segment, 1):
            state = step[state].get(character) or self._automaton.next(state, character)
            for token in ending[state]:
                before = last[end - lengths[token]]
                if before is None or fits[before * width + token]:
                    last.append(token)
                    break
            else:
                last.append(None)
        ids: list[int] = []
        end = len(segment)
        while end:
            token = last[end]
            if token is None:
                ids.extend(self._byte_ids[b] for b in reversed(segment[end - 1].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= lengths[token]
        ids.reverse()
        return array("i", ids).tobytes()


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class Decoder:
    """Ids to text, for one Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        codecs.register_error("shelfcast-each-byte", _replace_each_byte)
        table = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.byte_ids):
            table[i] = bytes([value])
        table[vocabulary.unknown] = " ⁇ ".encode()
        self._bytes = table.__getitem__
        self._table = pa.array(table, pa.binary())
        self._control = vocabulary.control
        self._spaced = frozenset(i for i, p in enumerate(vocabulary.pieces) if p.startswith(SPACE))

    def decode(self, ids: list[int]) -> str:
        if not self._control.isdisjoint(ids):
            return self._decode_runs(ids)
        raw = b"".join(map(self._bytes, ids))
        if ids and ids[0] in self._spaced:  # the space that encoding puts in front
            raw = raw[1:]
        return raw.decode("utf-8", "shelfcast-each-byte")

    def decode_all(self, column: pa.Array) -> list[str]:
        """The text of each row of ids; the bytes of all rows are joined at once."""
        ids = column.flatten()
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths
        joined = self._table.take(ids)
        raw = memoryview(joined.buffers()[2] or b"")
        places = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64)])
        numbers = ids.to_numpy()
        controls = np.flatnonzero(np.isin(numbers, list(self._control)))
        with_control = set(np.searchsorted(ends, controls, side="right").tolist())
        texts = []
        for row, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            if row in with_control:
                texts.append(self._decode_runs(numbers[start:end].tolist()))
                continue
            skipped = start < end and int(numbers[start]) in self._spaced
            part = raw[places[start] + skipped : places[end]]
            texts.append(str(part, "utf-8", "shelfcast-each-byte"))
        return texts

    def _decode_runs(self, ids: list[int]) -> str:
        """Control tokens write nothing, but bytes on their two sides don't join."""
        runs: list[list[int]] = [[]]
        for i in ids:
            if i in self._control:
                runs.append([])
            else:
                runs[-1].append(i)
        runs = [run for run in runs if run]
        rest = (b"".join(map(self._bytes, run)) for run in runs[1:])
        return self.decode(runs[0] if runs else []) + "".join(
            raw.decode("utf-8", "shelfcast-each-byte") for raw in rest
        )


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    ids: str = "ids",
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add the ids of each whole text as an array; NULL and empty texts have none.

    Every row is encoded on its own, so repeated rows give repeated results
    and an empty table an empty one. A column named like ``ids`` is replaced;
    columns in ``drop`` (the text itself, say) are left out.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by the vocabulary

    def make():
        encoder = Encoder(shared.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            rows = [encoder.encode(t.decode()) for t in utf8(column)]
            offsets = np.zeros(len(rows) + 1, np.int32)
            np.cumsum([len(r) for r in rows], out=offsets[1:])
            flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))]

        return compute

    return annotate(df, text, make, [StructField(ids, ArrayType(IntegerType()))], drop)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text of each array of ids; a NULL or empty array gives an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        decoder = Decoder(shared.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            return [pa.array(decoder.decode_all(column), pa.string())]

        return compute

    return annotate(df, ids, make, [StructField(text, StringType())])


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
