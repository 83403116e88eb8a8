"""Licence texts in documents, found by matching statistics against an automaton of templates.

Each paragraph of the licence texts in ``license_texts`` is a template, so a document that
quotes only a disclaimer or one section is recognised too. A generalised suffix automaton
holds every run of words of all templates. A text streams through it once and yields, for
each word, the longest run ending there that some template has. Long matches that follow
each other in text and template are chained, and the share of a template that a chain covers
decides on its label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm import arrays

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Words of the shortest match that counts, words of text between chained matches, share of a template.
MATCH, GAP, SHARE = 4, 8, 0.5
#: Words of the shortest paragraph that is a template; headings and single clauses say too little.
PARAGRAPH = 12


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))


@lru_cache(maxsize=1)
def license_passages() -> tuple[tuple[str, str], ...]:
    """The label and text of each paragraph of the licence texts that come with the library."""
    found = []
    for file in sorted(resources.files("cohortlab.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        paragraphs = re.split(r"\n\s*\n", file.read_text(encoding="utf-8"))
        found += [(file.name.removesuffix(".txt"), p) for p in paragraphs if len(_words(p)) >= PARAGRAPH]
    return tuple(found)


@dataclass
class State:
    """A class of runs of words that end at the same places of the templates."""

    length: int
    link: int = -1
    steps: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # a place after the run, for each template


class Automaton:
    """A generalised suffix automaton over word codes."""

    def __init__(self, templates: list[list[int]]):
        self.states = [State(0)]
        for number, words in enumerate(templates):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, place + 1)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            for number, end in state.ends.items():
                self.states[state.link].ends.setdefault(number, end)

    def _split(self, before: int, word: int, after: int) -> int:
        """The state of the shorter runs of ``after``, which part from the longer ones."""
        states = self.states
        if states[after].length == states[before].length + 1:
            return after
        copy = len(states)
        states.append(State(states[before].length + 1, states[after].link, dict(states[after].steps)))
        states[after].link = copy
        while before >= 0 and states[before].steps.get(word) == after:
            states[before].steps[word] = copy
            before = states[before].link
        return copy

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].steps:
            return self._split(last, word, states[last].steps[word])
        new = len(states)
        states.append(State(states[last].length + 1))
        before = last
        while before >= 0 and word not in states[before].steps:
            states[before].steps[word] = new
            before = states[before].link
        states[new].link = 0 if before < 0 else self._split(before, word, states[before].steps[word])
        return new

    def matches(self, words: list[int], least: int) -> Iterator[tuple[int, int, dict[int, int]]]:
        """Runs of at least ``least`` words that no template continues: start, end, ends in templates."""
        at, length = 0, 0
        for place, word in enumerate(words):
            if word not in self.states[at].steps:
                if length >= least:
                    yield place - length, place, self.states[at].ends
                while at > 0 and word not in self.states[at].steps:
                    at = self.states[at].link
                length = self.states[at].length
            if word in self.states[at].steps:
                at, length = self.states[at].steps[word], length + 1
            else:
                at, length = 0, 0
        if length >= least:
            yield len(words) - length, len(words), self.states[at].ends


@lru_cache(maxsize=4)
def _prepared(phrases: tuple, templates: tuple):
    texts = [_words(text) for _, text in (*phrases, *templates)]
    words = sorted({w for text in texts for w in text})
    joined = " ".join(words).encode()
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    prints = arrays.span_hashes(np.frombuffer(joined, np.uint8), np.append(0, ends[:-1] + 1), ends, lower=True)
    order = np.argsort(prints)
    codes = {words[k]: n + 1 for n, k in enumerate(order.tolist())}
    coded = [[codes[w] for w in text] for text in texts]
    return prints[order], coded[: len(phrases)], coded[len(phrases) :], Automaton(coded[len(phrases) :])


def chains(found: list[tuple[int, int, dict[int, int]]], sizes: list[int], gap: int) -> Iterator[tuple[int, int, int, float]]:
    """Chains of matches that go on in text and template: template, first word, end, covered share."""
    open_: dict[int, tuple[int, int, int, int]] = {}
    for start, end, ends in found:
        for template, after in ends.items():
            before = after - (end - start)
            first, last, covered, place = open_.get(template, (start, start, 0, 0))
            if covered and (start > last + gap or before < place):
                yield template, first, last, covered / sizes[template]
                first, covered = start, 0
            open_[template] = first, end, covered + end - start, after
    for template, (first, last, covered, _) in open_.items():
        yield template, first, last, covered / sizes[template]


_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])
_RESULT = (
    "doc_id long, n_words long, phrases array<struct<label: string, word: bigint>>, "
    "spans array<struct<label: string, first_word: bigint, last_word: bigint, share: double>>"
)


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: Sequence[tuple[str, str]] | None = None, share: float = SHARE
) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``spans`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters and digits and of all characters above ASCII, with A-Z as
    a-z. ``phrases`` lists every place (a word number from 0) where the words of a phrase stand
    in a row. ``templates`` are pairs of label and text, by default the paragraphs of common
    licences. ``spans`` lists stretches that cover at least ``share`` of a template; where
    several chains of a template reach it, each is a span. Null texts have no words, and
    repeated rows get the same answer each.
    """
    own_phrases, own_templates = tuple(phrases.items()), license_passages() if templates is None else tuple(templates)
    phrase_texts = tuple((label, phrase) for phrase, label in own_phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, phrase_codes, template_codes, automaton = _prepared(phrase_texts, own_templates)
        sizes = [len(x) for x in template_codes]
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            for low, high, part, places in arrays.pieces(data, offsets):
                starts, ends, words = arrays.word_spans(part, places, arrays.ALNUM)
                values = arrays.span_hashes(part, starts, ends, lower=True)
                codes = np.searchsorted(prints, values).clip(max=len(prints) - 1)
                codes = np.where(prints[codes] == values, codes + 1, 0)
                named, spans = [[] for _ in range(high - low)], [[] for _ in range(high - low)]
                for (label, _), phrase in zip(phrase_texts, phrase_codes, strict=True):
                    at = np.flatnonzero(codes == phrase[0])
                    for k, code in enumerate(phrase[1:], 1):
                        at = at[at + k < len(codes)]
                        at = at[codes[at + k] == code]
                    text = np.searchsorted(words, at, "right") - 1
                    inside = at + len(phrase) <= words[text + 1]
                    for k, place in zip(text[inside].tolist(), (at - words[text])[inside].tolist(), strict=True):
                        named[k].append({"label": label, "word": place})
                # only runs of known words in one text can hold a match
                stops = np.union1d(np.flatnonzero(codes == 0), words)
                stops = np.union1d(stops, [len(codes)])
                begins = np.append(0, np.where(codes[stops[:-1].clip(max=max(0, len(codes) - 1))] == 0, stops[:-1] + 1, stops[:-1])) if len(codes) else stops
                found: dict[int, list] = {}
                for a, b in zip(begins.tolist(), stops.tolist(), strict=True):
                    if b - a >= MATCH:
                        k = int(np.searchsorted(words, a, "right")) - 1
                        for x, y, where in automaton.matches(codes[a:b].tolist(), MATCH):
                            found.setdefault(k, []).append((a + x - int(words[k]), a + y - int(words[k]), where))
                for k, matches in found.items():
                    for template, first, end, covered in chains(matches, sizes, GAP):
                        if covered >= share:
                            spans[k].append({"label": own_templates[template][0], "first_word": first, "last_word": end - 1, "share": min(1.0, covered)})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(np.diff(words)),
                        pa.array(named, pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                        pa.array(spans, pa.list_(_SPAN)),
                    ],
                    ["doc_id", "n_words", "phrases", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, _RESULT)
