"""Token ids of whole texts, encoding each distinct word of a worker once.

Texts are split where no token can cross: before a single space between two visible
characters, and between a letter and punctuation. Such splits are safe for tokenizers whose
pattern keeps letters apart from punctuation and joins at most one space to what follows.
A long text thus never goes to the tokenizer in one string, and a repeated word costs a
lookup of its fingerprint.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

from cohortlab.llm import arrays

#: Distinct pieces that a worker remembers before it starts anew.
MEMORY = 500_000
PIECE_BYTES = 1 << 19

_LETTER, _GRAPHIC, _MARK = (np.zeros(256, bool) for _ in range(3))
_GRAPHIC[0x21:0x7F] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in "'<|>"]] = True
_LEADS = np.zeros(256, bool)  # first bytes of two-byte characters above U+00BF, none of them a space
_LEADS[0xC3:0xE0] = True
#: Pieces that stay what they are between two special tokens.
_PLAIN = re.compile(rb" ?[!-;=-~\x80-\xbf\xc3-\xdf]+")
#: How byte-level tokenizers split a text.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_encoding(path: str):
    """The same tokenizer for the faster library, if the file is plain byte-level BPE, else None.

    Its ids must rise with the order of the merges, since they then serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    kind, model = found["pre_tokenizer"] or {}, found["model"]
    plain = kind.get("type") == "ByteLevel" and kind.get("use_regex") and not kind.get("add_prefix_space")
    if not plain or found["normalizer"] or model.get("type") != "BPE" or model.get("end_of_word_suffix"):
        return None
    pairs = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = [model["vocab"][pair] for pair in pairs]
    if order != sorted(set(order)):
        return None
    import tiktoken
    from tokenizers.pre_tokenizers import ByteLevel

    # the alphabet writes each printable Latin-1 byte as itself and the others from U+0100 on
    alphabet = set(ByteLevel.alphabet())
    shifted = iter(sorted(c for c in alphabet if ord(c) > 0xFF))
    letters = {chr(b) if chr(b) in alphabet else next(shifted): b for b in range(256)}
    special = {t["content"] for t in found["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """A tokenizer with a memory of the ids of each piece."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.separator = special[0] if special else None
        self.fast = _byte_encoding(path)
        self.forget()

    def forget(self) -> None:
        self.prints, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.ends, self.size = np.zeros(1 << 20, np.uint16), np.zeros(1 << 18, np.int64), 0

    def _encoded(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array and the number of ids of each."""
        if self.fast and all(map(_PLAIN.fullmatch, pieces)):
            ids = np.array(self.fast.encode_ordinary("\n".join(map(bytes.decode, pieces))), np.int64)
            cuts = np.flatnonzero(ids == self.fast.encode_single_token("\n"))
            return np.delete(ids, cuts), np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        if self.separator and all(map(_PLAIN.fullmatch, pieces)):
            mark, text = self.separator
            found = self.tokenizer.encode_batch_fast([text.join(map(bytes.decode, pieces))], add_special_tokens=False)
            ids = np.array(found[0].ids, np.int64)
            cuts = np.flatnonzero(ids == mark)
            return np.delete(ids, cuts), np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        found = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in pieces], add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.int64), np.array([len(x) for x in found], np.int64)

    def _learn(self, prints: np.ndarray, pieces: list[bytes]) -> None:
        plain = np.fromiter((_PLAIN.fullmatch(x) is not None for x in pieces), bool, len(pieces))
        order = np.argsort(~plain, kind="stable")
        count = int(plain.sum())
        for a, b in [(k, min(k + 1000, count)) for k in range(0, count, 1000)] + [(k, k + 1000) for k in range(count, len(pieces), 1000)]:
            ids, sizes = self._encoded([pieces[k] for k in order[a:b]])
            begin = int(self.ends[self.size])
            while len(self.ids) < begin + len(ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while len(self.ends) <= self.size + len(sizes):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            if len(ids) and ids.max() > np.iinfo(self.ids.dtype).max:
                self.ids = self.ids.astype(np.uint32)
            self.ids[begin : begin + len(ids)] = ids
            self.ends[self.size + 1 : self.size + 1 + len(sizes)] = begin + np.cumsum(sizes)
            self.size += len(sizes)
        codes = np.empty(len(pieces), np.int32)
        codes[order] = np.arange(self.size - len(pieces), self.size)
        at = np.searchsorted(self.prints, prints)
        self.prints, self.codes = np.insert(self.prints, at, prints), np.insert(self.codes, at, codes)

    def lookup(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each piece, and the number of pieces before each text."""
        starts = _starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        prints, first, own = np.unique(arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if self.size > MEMORY:
            self.forget()
        at = np.searchsorted(self.prints, prints)
        known = np.zeros(len(prints), bool)
        inside = at < len(self.prints)
        known[inside] = self.prints[at[inside]] == prints[inside]
        if not known.all():
            new = first[~known]
            self._learn(prints[~known], [data[a:b].tobytes() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            at = np.searchsorted(self.prints, prints)
        return self.codes[at][own], np.searchsorted(starts, offsets)

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        codes, pieces = self.lookup(data, offsets)
        sizes = self.ends[codes + 1] - self.ends[codes]
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[pieces])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids before each text."""
        codes, pieces = self.lookup(data, offsets)
        begins = self.ends[codes]
        sizes = self.ends[codes + 1] - begins
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])], ends[pieces]


def _starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece begins: at each nonempty text and at each safe place inside one."""
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        spaces = np.flatnonzero(data[2:-1] == 0x20) + 2
        after, before = data[spaces + 1], data[spaces - 1]
        safe = (_GRAPHIC | _LEADS)[after] & (_GRAPHIC[before] | ((before >= 0x80) & _LEADS[data[spaces - 2]]))
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        begins[spaces[safe & ~edges[spaces + 1]]] = True
        begins[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return Encoder(path)
