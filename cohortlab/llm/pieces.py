"""SentencePiece ids of whole texts, with the bytes of the text that each piece stands for.

A text is normalised here, not by the library: at each place the longest sequence that the
model's compiled character map holds is replaced, and every byte of the result remembers
where its source began. The normalised text is cut before each word, since no piece crosses
such a cut; each distinct word goes to the library once for each worker. Pieces then
lead back through the remembered places to spans of the original bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm import arrays

#: Texts above this size are encoded in runs that end before a word.
RUN_BYTES = 1 << 19
#: Bytes of distinct words that a worker remembers before it starts anew.
MEMORY_BYTES = 8 << 20
#: Ids that go to the library's decoder at once.
DECODED_IDS = 1 << 20
SPACE = "▁".encode()


class CharacterMap:
    """Replacements of byte sequences, compiled into a double-array trie and a block of texts.

    The compiled form is the size of the trie, its 32-bit units and the replacements, each
    ended by a zero byte. A unit holds the byte that leads to it (bits 0 to 7, and bit 31
    clear), whether a key ends there (bit 8) and the way to its children (bits 9 to 30).
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4) if size else np.zeros(0, np.uint32)
        self.texts = np.frombuffer(compiled, np.uint8)[4 + size :]
        self.stops = np.flatnonzero(self.texts == 0)

    @staticmethod
    def _children(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 512) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each start: the length of the longest key before its stop (0: none), its
        replacement's place, and how many bytes were read to tell."""
        length, value, read = (np.zeros(len(starts), np.int64) for _ in range(3))
        if not len(self.units):
            return length, value, read
        open_ = np.arange(len(starts))
        node = np.full(len(starts), self._children(self.units[:1])[0])
        depth = 0
        while True:
            inside = starts[open_] + depth < stops[open_]
            open_, node = open_[inside], node[inside]
            if not len(open_):
                return length, value, read
            byte = data[starts[open_] + depth]
            unit = self.units[node ^ byte]
            depth += 1
            read[open_] = depth
            same = (unit & 0x800000FF) == byte
            open_, node, unit = open_[same], (node ^ byte)[same], unit[same]
            node = node ^ self._children(unit)
            ends = (unit >> 8) & 1 == 1
            length[open_[ends]] = depth
            value[open_[ends]] = self.units[node[ends]] & 0x7FFFFFFF

    def may_cut(self, data: np.ndarray, place: int) -> bool:
        """Whether no key can reach over ``place`` and none starts there."""
        if not len(self.units):
            return True
        before = np.arange(max(0, place - len(self.units)), place + 1)  # no key is longer than the trie
        length, _, read = self.longest(data, before, np.full(len(before), len(data)))
        return length[-1] == 0 and bool((before[:-1] + read[:-1] <= place + 1).all())


def _found(text: np.ndarray, symbol: bytes) -> np.ndarray:
    """Where ``symbol`` stands in ``text``."""
    mark = np.zeros(len(text), bool)
    size = len(text) - len(symbol) + 1
    if size > 0:
        mark[:size] = np.logical_and.reduce([text[k : size + k] == byte for k, byte in enumerate(symbol)])
    return mark


class Model:
    """A SentencePiece model: its character map, its library and this worker's known words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as formats

        with open(path, "rb") as file:
            found = formats.ModelProto.FromString(file.read())
        rules = found.normalizer_spec
        kinds = formats.ModelProto.SentencePiece
        if found.trainer_spec.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in found.pieces):
            raise ValueError("models with spaces as suffixes or user-defined pieces are not supported")
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.library = SentencePieceProcessor(model_proto=found.SerializeToString())
        space, names = SPACE.decode(), [p.piece for p in found.pieces]
        self.by_word = self.escape and space in names and not any(space in name.lstrip(space) for name in names)
        self.letter = next((k for k, name in enumerate(names) if name == "a"), None)
        rules.Clear()  # what follows has been normalised already
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=found.SerializeToString())
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.size = 0
        self.ids, self.begins, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def normalised(self, data: np.ndarray, edges: np.ndarray, stops: np.ndarray, first: np.ndarray, last: np.ndarray):
        """The normalised bytes of the runs between ``edges``, where each run begins among
        them, and the source of every byte.

        ``stops``: where the text of each run ends; ``first`` and ``last``: whether a run
        begins or ends its text.
        """
        starts = np.flatnonzero((data[edges[0] : edges[-1]] & 0xC0) != 0x80) + edges[0]
        run = np.searchsorted(edges, starts, "right") - 1
        length, value, _ = self.map.longest(data, starts, stops[run])
        hit = np.flatnonzero(length)
        if len(hit):
            begin, end, free, kept = starts[hit].tolist(), (starts + length)[hit].tolist(), 0, []
            for k, (a, b) in enumerate(zip(begin, end, strict=True)):
                if a >= free:
                    kept.append(k)
                    free = b
            hit = hit[kept]
            before = np.searchsorted(starts[hit], starts) - 1  # characters inside a key are no steps of their own
            steps = (before < 0) | (starts >= (starts + length)[hit][before])
            starts, length, value = starts[steps], length[steps], value[steps]
        mapped = length > 0
        sizes = np.diff(np.append(starts, edges[-1]))
        sizes[mapped] = self.map.stops[np.searchsorted(self.map.stops, value[mapped])] - value[mapped]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(np.where(mapped, value, starts) - ends[:-1], sizes) + np.arange(ends[-1])
        new, text = np.repeat(mapped, sizes), np.empty(ends[-1], np.uint8)
        text[~new], text[new] = data[at[~new]], self.map.texts[at[new]]
        source = np.repeat(starts, sizes)
        begins = ends[np.searchsorted(starts, edges)]

        if self.squeeze:
            space = text == 0x20
            before = np.concatenate([[True], space[:-1]])
            filled = begins[:-1] < begins[1:]
            before[begins[:-1][filled]] = first[filled]
            keep = ~(space & before)
            text, source, begins = text[keep], source[keep], np.concatenate([[0], np.cumsum(keep)])[begins]
        if self.prefix:
            lead = first & (np.diff(begins if self.squeeze else edges) > 0)
            at = begins[:-1][lead]
            text, source = np.insert(text, at, 0x20), np.insert(source, at, source[at] if self.squeeze else edges[:-1][lead])
            begins = begins + np.concatenate([[0], np.cumsum(lead)])
        if self.escape:
            space = text == 0x20
            sizes = np.where(space, len(SPACE), 1)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            text, source, begins = np.repeat(text, sizes), np.repeat(source, sizes), ends[begins]
            for k, byte in enumerate(SPACE):
                text[ends[:-1][space] + k] = byte
        if self.squeeze:  # spaces at the end of a text go, also those that the text spells as the symbol
            symbol = SPACE if self.escape else b" "
            mark = _found(text, symbol)
            blank = np.logical_or.reduce([np.concatenate([np.zeros(k, bool), mark])[: len(text)] for k in range(len(symbol))])
            solid = np.concatenate([[0], np.flatnonzero(~blank) + 1])
            ends = solid[np.searchsorted(solid, begins[1:], "right") - 1]
            keep = ~last[arrays.owners(begins)] | (np.arange(len(text)) < np.repeat(ends, np.diff(begins)))
            text, source, begins = text[keep], source[keep], np.concatenate([[0], np.cumsum(keep)])[begins]
        return text, begins, source

    def _words(self, text: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where each word of normalised runs begins."""
        starts = np.zeros(len(text) + 1, bool)
        if self.by_word:
            starts[:-1] = mark = _found(text, SPACE)
            starts[len(SPACE) : -1] &= ~mark[: -len(SPACE)]
        starts[begins] = True
        return np.flatnonzero(starts[:-1])

    def _codes(self, words: list[bytes]) -> np.ndarray:
        """A number for each distinct word, whose pieces are worked out the first time."""
        if self.size > MEMORY_BYTES:
            self.forget()
        new = [word for word in words if word not in self.known]
        if new:
            found = self.plain.encode(new, return_type="offset_mapping", num_threads=1)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.size += sum(map(len, new))
            ids = [k for f in found for k in f["ids"]]
            begins = [a for f in found for a, _ in f["offsets"]]
            sizes = np.cumsum([len(f["ids"]) for f in found])
            self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
            self.begins = np.concatenate([self.begins, np.array(begins, np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + sizes])
        return np.array([self.known[word] for word in words], np.int64)

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Text offsets, and places inside long texts where a word begins that no key reaches over."""
        cuts = [offsets]
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            while self.by_word and b - a > RUN_BYTES:
                part = data[a : a + RUN_BYTES]
                spaces = np.flatnonzero((part[1:-1] == 0x20) & (part[:-2] > 0x20) & (part[:-2] < 0x7F) & (part[2:] > 0x20)) + 1 + a
                place = next((p for p in spaces[::-1].tolist() if self.map.may_cut(data[:b], p)), None)
                if place is None:
                    break
                cuts.append(np.array([place]))
                a = place
        return np.sort(np.concatenate(cuts), kind="stable")

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, the first byte in its text of each piece, and the number of pieces before each text."""
        edges = self._runs(data, offsets)
        stops = offsets[np.searchsorted(offsets, edges[:-1], "right").clip(max=len(offsets) - 1)]
        first, last = np.isin(edges[:-1], offsets), np.isin(edges[1:], offsets)
        ids, places = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for low, high, _, _ in arrays.pieces(data, edges, RUN_BYTES):
            text, begins, source = self.normalised(data, edges[low : high + 1], stops[low:high], first[low:high], last[low:high])
            starts = self._words(text, begins)
            if not len(starts):
                continue
            bounds = pa.py_buffer(np.append(starts, len(text)).astype(np.int32))
            words = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(text)]).dictionary_encode()
            codes = self._codes(words.dictionary.to_pylist())[words.indices.to_numpy()]
            sizes = self.ends[codes + 1] - self.ends[codes]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(self.ends[codes] - ends[:-1], sizes) + np.arange(ends[-1])
            ids.append(self.ids[at])
            places.append(source[np.repeat(starts, sizes) + self.begins[at]])
        found = np.concatenate(places)
        # a text's pieces start in it: empty texts share their place with the next text and have none
        before = np.searchsorted(found, offsets)
        return np.concatenate(ids), found - np.repeat(offsets[:-1], np.diff(before)), before

    def decode(self, ids: np.ndarray) -> str:
        """What the library's decoder makes of ``ids``; many ids go to it in runs that start with a word."""
        if len(ids) <= DECODED_IDS or self.letter is None or not self.by_word:
            return self.library.decode(ids.tolist())
        texts, a = [], 0
        while a < len(ids):
            b = min(len(ids), a + DECODED_IDS)
            while b < len(ids) and not self.library.id_to_piece(int(ids[b])).startswith(SPACE.decode()):
                b += 1
            own = ids[a:b].tolist()
            # only a text's first space is left out, so later runs follow a letter that is cut off again
            texts.append(self.library.decode([self.letter, *own])[1:] if a else self.library.decode(own))
            a = b
        return "".join(texts)


@lru_cache(maxsize=2)
def model(path: str) -> Model:
    """This worker's model for the file at ``path``."""
    return Model(path)


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            for low, high, part, places in arrays.pieces(data, offsets):
                ids, starts, before = model(path).encode(part, places)
                ends = pa.array(before.astype(np.int32))
                texts = [model(path).decode(ids[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.ListArray.from_arrays(ends, pa.array(ids)),
                        pa.ListArray.from_arrays(ends, pa.array(starts.astype(np.int32))),
                        pa.array(texts, pa.string()),
                    ],
                    ["doc_id", "ids", "starts", "decoded"],
                )

    return run


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``starts`` and ``decoded`` for each row of ``docs`` (``doc_id``, ``text``).

    ``path`` is a SentencePiece model file that every executor can read. ``ids`` are those of
    the library for the whole text, without begin or end ids and without sampling. A piece
    stands for the bytes of the UTF-8 text from its entry in ``starts`` to the next one (the last
    piece: to the end of the text, or to what follows only white space that the model drops);
    of a character that is spelt in bytes, the last byte's piece has it all. ``decoded`` is the text that the library makes of the ids.
    Null and empty texts have no pieces. Rows are independent, so repeated or missing
    ids don't matter.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encoded(path), "doc_id long, ids array<int>, starts array<int>, decoded string"
    )
