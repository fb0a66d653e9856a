"""SentencePiece encoding and decoding of whole columns.

Texts are cut where no piece can reach across, and the parts of a
batch that are new are laid end to end.  A suffix array of that text gives every piece's
occurrences by binary search.  They are the edges of a graph over text
positions, which is relaxed from left to right: of the edges that end at a
position exactly one continues the encoding up to its start, because adjacent
pieces belong to a byte-pair encoding only if merging their joint text yields
just these two.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postscope.llm.shared import hand_over_texts
from postscope.llm.text_bytes import cuts

SPACE = "▁"
#: Answers about pairs of pieces that a worker remembers, and slots for those in use.
ANSWERS, RECENT = 1 << 19, 1 << 20
#: Encoded parts of texts that a worker keeps for its next batches.
PARTS = 200_000
#: Bytes of text encoded, and ids decoded, at a time.
BYTES, IDS = 1 << 20, 1 << 18
#: Longer texts are encoded in sections of about as many characters, cut at the first
#: place that allows it.  Such places are sought among so many characters at a time.
SECTION, LOOK = 1 << 13, 1 << 10


class Pieces:
    """A byte-pair SentencePiece model with byte pieces, ready for batches."""

    def __init__(self, model: bytes):
        self.normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [spm.id_to_piece(i) for i in range(len(spm))]
        special = [spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i) or spm.is_byte(i) for i in range(len(spm))]
        self.byte_ids = np.array([i for i in range(len(spm)) if spm.is_byte(i)], np.int32)
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs a piece for every byte, so that any text can be decoded")
        self.score = {t: spm.get_score(i) for i, t in enumerate(self.texts) if not special[i]}
        self.ids = np.array([i for i, s in enumerate(special) if not s], np.int32)
        self.unknown = len(spm)  # stands for a character that no piece has
        plain = [self.texts[i] for i in self.ids]
        self.lengths = np.array([len(t) for t in plain])
        self.longest = int(self.lengths.max())
        self.codes = np.full((len(plain), self.longest), -1, np.int64)
        for row, t in enumerate(plain):
            self.codes[row, : len(t)] = [ord(c) for c in t]
        self.known = np.zeros(sys.maxunicode + 1, bool)
        self.known[self.codes[self.lengths == 1, 0]] = True
        pairs = (self.codes[:, :-1] << 21 | self.codes[:, 1:])[self.codes[:, 1:] >= 0]
        self.inner = np.unique(pairs)  # characters that stand side by side inside a piece
        crossing = any(SPACE in t.lstrip(SPACE) for t in plain)
        self.part = re.compile(r"(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self._forget()
        self.answers: dict[int, bool] = {}
        self.recent, self.recent_fits = np.full(RECENT, -1), np.zeros(RECENT, bool)
        raw = [b"" if s else t.replace(SPACE, " ").encode() for s, t in zip(special, self.texts, strict=True)]
        for value, i in enumerate(self.byte_ids):
            raw[i] = bytes([value])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_ends = np.cumsum([0, *map(len, raw)])

    def _forget(self) -> None:
        self.parts: dict[str, int] = {}
        self.part_ids, self.part_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, end to end, and where each text's ids start and end."""
        found, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts) + 1, np.int64)
        numbers: list[int] = []
        sections: list[str] = []
        waiting = 0

        def finish() -> None:
            ids, counts = self._encode_sections(sections)
            found.append(ids)
            np.add.at(sizes, np.array(numbers, np.int64) + 1, counts)
            numbers.clear()
            sections.clear()

        for number, text in enumerate(self.normalize(texts) if texts else []):
            for section in self._sections(text):
                numbers.append(number)
                sections.append(section)
                waiting += len(section)
                if waiting >= BYTES:
                    finish()
                    waiting = 0
        finish()
        return np.concatenate(found), np.cumsum(sizes)

    def _sections(self, text: str) -> Iterator[str]:
        """Cut a long text between characters that never stand side by side inside a piece.
        No piece, and no merge that leads to one, reaches across such a place."""
        start = at = 0
        while len(text) - start > SECTION:
            at = max(at, start + SECTION)
            near = np.frombuffer(text[at - 1 : at + LOOK].encode("utf-32-le"), np.uint32).astype(np.int64)
            pairs = near[:-1] << 21 | near[1:]
            free = np.flatnonzero(self.inner[np.searchsorted(self.inner[:-1], pairs)] != pairs)
            if len(free):
                yield text[start : at + int(free[0])]
                start = at + int(free[0])
            elif (at := at + LOOK) >= len(text):
                break
        yield text[start:]

    def _encode_sections(self, sections: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all sections, end to end, and how many each has."""
        parts, counts = [], np.zeros(len(sections) + 1, np.int64)
        for i, section in enumerate(sections):
            parts += self.part.findall(section)
            counts[i + 1] = len(parts)
        if len(self.parts) > PARTS:
            self._forget()
        seen, before = self.parts, len(self.parts)
        numbers = np.fromiter((seen.setdefault(p, len(seen)) for p in parts), np.int64, len(parts))
        ids, ends = self._encode_parts(list(islice(seen, before, None)))
        self.part_ends = np.concatenate([self.part_ends, ends[1:] + len(self.part_ids)])
        self.part_ids = np.concatenate([self.part_ids, ids])
        sizes = np.diff(self.part_ends)[numbers]
        result = self.part_ids[_runs(self.part_ends[:-1][numbers], sizes)]
        return result, np.diff(np.concatenate([[0], np.cumsum(sizes)])[counts])

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.int64)
        bounds = np.cumsum([0, *map(len, parts)])
        if not len(text):
            return np.zeros(0, np.int32), bounds
        sizes = np.diff(bounds)
        begins, stops = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
        last, came = self._relax(*self._edges(text, stops), begins)
        ends, at = np.zeros(len(text) + 1, bool), bounds[1:]
        while len(at):  # walk all parts back from their ends
            ends[at] = True
            begin, at = begins[at - 1], came[at]
            at = at[at > begin]
        at = np.flatnonzero(ends)
        ids, sizes = last[at], np.ones(len(at), np.int64)
        unknown = np.flatnonzero(ids == self.unknown)
        spelled = [self.byte_ids[list(chr(text[p - 1]).encode("utf-8", "surrogatepass"))] for p in at[unknown]]
        sizes[unknown] = [len(x) for x in spelled]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.repeat(ids, sizes).astype(np.int32)
        for p, x in zip(total[unknown], spelled, strict=True):
            ids[p : p + len(x)] = x
        return ids, total[np.searchsorted(at, bounds, "right")]

    def _edges(self, text: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of a piece inside a part."""
        order, keys, dense, bits, packed = _suffix_array(text, self.longest)
        codes = np.where(self.codes < 0, 0, dense[self.codes])
        occurs = ((codes > 0) | (self.codes < 0)).all(axis=1)

        # Pieces no longer than a packed key are searched as a range of keys.
        short = np.flatnonzero(occurs & (self.lengths <= packed))
        least = np.zeros(len(short), np.int64)
        for k in range(packed):
            least = least << bits | (codes[short, k] if k < self.longest else 0)
        most = least | ((1 << bits * (packed - self.lengths[short])) - 1)
        long = np.flatnonzero(occurs & (self.lengths > packed))
        first = np.concatenate([np.searchsorted(keys, least), self._search(text, order, long, False)])
        after = np.concatenate([np.searchsorted(keys, most, "right"), self._search(text, order, long, True)])

        found, rows = after - first, np.concatenate([short, long])
        start = order[_runs(first, found)]
        length, piece = np.repeat(self.lengths[rows], found), np.repeat(self.ids[rows], found)
        inside = start + length <= stops[start]
        strange = np.flatnonzero(~self.known[text])
        return (
            np.concatenate([start[inside], strange]),
            np.concatenate([length[inside], np.ones(len(strange), np.int64)]),
            np.concatenate([piece[inside], np.full(len(strange), self.unknown)]),
        )

    def _search(self, text: np.ndarray, order: np.ndarray, rows: np.ndarray, after: bool) -> np.ndarray:
        """Where in the suffix array the suffixes that start with each piece begin, or end."""
        padded = np.concatenate([text, np.full(self.longest, -1)])
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(text))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            wanted = self.codes[rows[open_]]
            apart = np.where(wanted < 0, 0, padded[order[middle][:, None] + np.arange(self.longest)] - wanted)
            sign = apart[np.arange(len(open_)), (apart != 0).argmax(axis=1)]
            right = (sign <= 0) if after else (sign < 0)
            low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
        return low

    def _relax(self, start: np.ndarray, length: np.ndarray, piece: np.ndarray, begins: np.ndarray):
        """For each position the last piece of the encoding up to it, and where that piece starts."""
        end = start + length
        depth = end - begins[start]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        start, piece, end = start[order], piece[order], end[order]
        last, came = np.full(len(begins) + 1, -1), np.zeros(len(begins) + 1, np.int64)
        opens = begins[start] == start
        steps = np.concatenate([[0], np.cumsum(np.bincount(depth))])
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            s, p, e, fits = start[low:high], piece[low:high], end[low:high], opens[low:high]
            inner = np.flatnonzero(~fits)
            fits[inner] = self._adjacent(last[s[inner]], p[inner])
            last[e[fits]], came[e[fits]] = p[fits], s[fits]
        return last, came

    def _adjacent(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Can these two pieces stand side by side in an encoding?  Answers are remembered."""
        keys = left * (self.unknown + 1) + right
        slots = (left * 40503 ^ right * 2654435761) & (RECENT - 1)
        fits = self.recent_fits[slots]
        new = np.flatnonzero(self.recent[slots] != keys)
        if len(new):
            distinct, number = np.unique(keys[new], return_inverse=True)
            fits[new] = np.array([self._stays_apart(k) for k in distinct.tolist()], bool)[number]
            self.recent[slots[new]] = keys[new]
            self.recent_fits[slots[new]] = fits[new]
            again = self.recent[slots[new]] == keys[new]
            self.recent_fits[slots[new[again]]] = fits[new[again]]
        return fits

    def _stays_apart(self, pair: int) -> bool:
        if (known := self.answers.get(pair)) is None:
            if len(self.answers) >= ANSWERS:
                self.answers.clear()
            left, right = divmod(pair, self.unknown + 1)
            if self.unknown in (left, right):
                known = True
            else:
                a, b = self.texts[left], self.texts[right]
                known = a + b not in self.score and self.merge(a + b) == [a, b]
            self.answers[pair] = known
        return known

    def merge(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short text: the best-scored pair first, the leftmost on ties."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of lists of ids, less the blank that encoding puts first."""
        starts, lengths = self.raw_ends[:-1], np.diff(self.raw_ends)
        some = [ids[i : i + IDS] for i in range(0, len(ids), IDS)]
        raw = np.concatenate([np.zeros(0, np.uint8), *[self.raw[_runs(starts[x], lengths[x])] for x in some]])
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])[bounds]
        return pa.array([bytes(raw[a + (a < b and raw[a] == 32) : b]).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and size, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _suffix_array(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Positions in the order of the text that follows, compared over ``length``
    characters.  Also the first characters at these positions as packed keys,
    the code of each character in them, its bits, and the characters per key."""
    present = np.zeros(sys.maxunicode + 1, bool)
    present[text] = True
    dense = np.where(present, np.cumsum(present), 0)
    codes = dense[text]
    bits = int(codes.max()).bit_length()
    packed = step = min(length, 62 // bits)
    first = np.zeros(len(text), np.int64)
    for k in range(packed):
        first <<= bits
        first[: max(len(text) - k, 0)] |= codes[k:]
    keys = first
    while True:
        order = np.argsort(keys)
        if step >= length:
            return order, first[order], dense, bits, packed
        ordered = keys[order]
        rank = np.zeros(len(text) + step, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        keys = rank[: len(text)] * (len(text) + 1) + rank[step:]
        step *= 2


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Pieces:
    return Pieces(model)


def encode_pieces(text: Column, model: bytes, spark: SparkSession) -> Column:
    """Encode a text column.  Returns a struct of ``ids``, equal to the model's own
    encoding, and ``exact``: does decoding them give the text again?  (It
    doesn't where a text has the character that stands for a blank.)

    ``model`` holds the bytes of a SentencePiece file.  Null texts have null
    ids and are exact; empty texts have no ids."""
    hand_over_texts(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids array<int>, exact boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, lists, exact = _loaded(shared.value), [], []
        for start, length in cuts(texts, BYTES):
            part = texts.slice(start, length)
            ids, bounds = pieces.encode(pc.fill_null(part, "").to_pylist())
            offsets = pa.array(bounds.astype(np.int32), mask=np.append(part.is_null().to_numpy(zero_copy_only=False), False))
            lists.append(pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())))
            exact.append(pc.equal(pieces.decode(ids, bounds), pc.fill_null(part, "").cast(pa.string())))
        if not lists:
            return pa.array([], pa.struct({"ids": pa.list_(pa.int32()), "exact": pa.bool_()}))
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(exact)], ["ids", "exact"])

    return encode(text)


def decode_pieces(ids: Column, model: bytes, spark: SparkSession) -> Column:
    """The text of a column of piece ids.  Null stays null."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces, parts, start = _loaded(shared.value), [], 0
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + IDS, "right")))
            flat = lists.slice(start, stop - start).flatten().to_numpy(zero_copy_only=False)
            parts.append(pieces.decode(flat, np.concatenate([[0], ends[start:stop] - before])))
            start = stop
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.when(ids.isNotNull(), decode(ids))
