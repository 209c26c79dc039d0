"""License scans: template markup compiled into token automata.

A template is license wording with two kinds of markup: ``<<beginOptional>>`` to
``<<endOptional>>`` may be missing, and ``<<var;N>>`` stands for up to N words of any kind.
All other words are mandatory and must follow each other exactly; case, punctuation and
spacing do not matter. Fixed phrases can be looked for beside the templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtables.llm.word_arrays import ALPHANUMERIC, Words, word_slabs

#: Phrases whose words alone name a license.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Notices and license texts, in template markup, by label.
TEMPLATES = {
    "mit": "<<beginOptional>>This software is<<endOptional>> released under the MIT License",
    "apache-2.0": "<<beginOptional>>This <<var;3>> is<<endOptional>> licensed under the Apache License, Version 2.0",
    "cc-by-nc-4.0": "<<beginOptional>>This work is<<endOptional>> licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0 <<beginOptional>>license<<endOptional>>",
    "gpl-3.0": "<<beginOptional>>This <<var;3>> is<<endOptional>> licensed under the GNU General Public License, version 3",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;8>> and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next"
        " paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software."
    ),
    "isc-text": (
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose"
        " with or without fee is hereby granted, provided that the above copyright notice and this permission notice"
        " appear in all copies."
    ),
}

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARK = re.compile(r"<<(beginOptional|endOptional|var;\d+)>>")
ANY = None


def tokens(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


class Automaton:
    """States 0 to ``end``; a word moves from a state to the next, skips need no word.

    ``expects[s]`` is the word that leads from s to s + 1 (``ANY``: every word), ``skips[s]``
    the states reachable from s without a word, ``done[s]`` the mandatory words before s.
    """

    def __init__(self, template: str):
        self.expects: list[str | None] = []
        jumps: dict[int, set[int]] = {}
        self.done, opened, mandatory = [0], [], 0
        for k, part in enumerate(MARK.split(template)):
            if k % 2 == 0:
                for word in tokens(part):
                    self.expects.append(word)
                    mandatory += not opened
                    self.done.append(mandatory)
            elif part == "beginOptional":
                opened.append(len(self.expects))
            elif part == "endOptional":
                jumps.setdefault(opened.pop(), set()).add(len(self.expects))
            else:
                for _ in range(int(part[4:])):
                    jumps.setdefault(len(self.expects), set()).add(len(self.expects) + 1)
                    self.expects.append(ANY)
                    self.done.append(mandatory)
        if opened or not mandatory:
            raise ValueError(f"a template needs mandatory words and closed optional parts: {template[:60]!r}")
        self.end, self.mandatory = len(self.expects), mandatory
        self.skips = [self._reach({s}, jumps) for s in range(self.end + 1)]

    @staticmethod
    def _reach(states: set[int], jumps: Mapping[int, set[int]]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for t in jumps.get(todo.pop(), set()) - found:
                found.add(t)
                todo.append(t)
        return frozenset(found)

    def openings(self) -> set[str | None]:
        return {self.expects[s] for s in self.skips[0] if s < self.end}

    def follow(self, words: Iterator[str]) -> float:
        """Share of the mandatory words matched from here on; 1 if the template is accepted."""
        states, best = self.skips[0], 0
        for word in words:
            states = {t for s in states if s < self.end and self.expects[s] in (ANY, word) for t in self.skips[s + 1]}
            if self.end in states:
                return 1.0
            if not states:
                break
            best = max(best, *(self.done[s] for s in states))
        return best / self.mandatory


class Scanner:
    """Phrases and templates with their words numbered, for whole slabs of words at once."""

    def __init__(self, templates: Mapping[str, str], phrases: Mapping[str, str]):
        self.automata = {label: Automaton(t) for label, t in templates.items()}
        self.phrases = {label: tokens(p) for label, p in phrases.items()}
        known = {w for a in self.automata.values() for w in a.expects if w is not ANY} | {w for p in self.phrases.values() for w in p}
        self.vocabulary = sorted(known)
        hashes = next(word_slabs(pa.array([" ".join(self.vocabulary)]), ALPHANUMERIC, lower=True)).hashes
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        self.number = {w: k for k, w in enumerate(self.vocabulary)}

    def numbered(self, words: Words) -> np.ndarray:
        """The vocabulary number of each word, -1 for all others."""
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words.hashes, self.numbers[at], -1)

    def phrase_starts(self, ids: np.ndarray, rows: np.ndarray, phrase: list[str]) -> np.ndarray:
        at = np.flatnonzero(ids[: max(0, len(ids) - len(phrase) + 1)] == self.number[phrase[0]])
        for k, word in enumerate(phrase[1:], 1):
            at = at[ids[at + k] == self.number[word]]
        return at[rows[at] == rows[at + len(phrase) - 1]]

    def template_scores(self, words: Words, ids: np.ndarray, automaton: Automaton) -> dict[int, float]:
        """Best share of the template matched in each row that has any of it."""
        opening = [self.number[w] for w in automaton.openings()]
        second = {t for w in automaton.openings() for s in automaton.skips[0] if automaton.expects[s] == w for t in automaton.skips[s + 1]}
        at = np.flatnonzero(np.isin(ids, opening))
        if all(s < automaton.end and automaton.expects[s] is not ANY for s in second):
            at = at[at + 1 < len(ids)]
            at = at[np.isin(ids[at + 1], [self.number[automaton.expects[s]] for s in second])]
        best: dict[int, float] = {}
        for i in at.tolist():
            row = int(words.rows[i])
            named = (self.vocabulary[k] if k >= 0 else "" for k in map(int, ids[i : words.row_starts[row + 1]]))
            best[row] = max(best.get(row, 0.0), automaton.follow(named))
        return best


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """License labels of every document, one row for each input row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word``
    and ``last_word`` (the first and last of these places, as word positions from 0),
    ``base_labels`` (of the phrases), ``labels`` (with those of the accepted templates; both
    sorted and comma-joined) and ``score`` (the largest share of a template's mandatory words
    found in order; 1 if one is accepted or a phrase stands in the text). A null or empty text
    has no words, null places and no labels. Columns besides ``doc_id`` and ``text`` are not
    read. Texts are scanned whole.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, phrases)
        for batch in batches:
            found = []
            for words in word_slabs(batch.column(1), ALPHANUMERIC, lower=True):
                ids = scanner.numbered(words)
                n_words = np.diff(words.row_starts)
                hits: dict[int, list[int]] = {}
                base: dict[int, set[str]] = {}
                for label, phrase in scanner.phrases.items():
                    for i in scanner.phrase_starts(ids, words.rows, phrase).tolist():
                        row = int(words.rows[i])
                        hits.setdefault(row, []).append(i - int(words.row_starts[row]))
                        base.setdefault(row, set()).add(label)
                scores: dict[int, float] = {row: 1.0 for row in base}
                accepted = {row: set(labels) for row, labels in base.items()}
                for label, automaton in scanner.automata.items():
                    for row, share in scanner.template_scores(words, ids, automaton).items():
                        scores[row] = max(scores.get(row, 0.0), share)
                        if share == 1:
                            accepted.setdefault(row, set()).add(label)
                for row, n in enumerate(n_words.tolist()):
                    at = hits.get(row, [])
                    found.append(
                        (n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base.get(row, ()))), ",".join(sorted(accepted.get(row, ()))), scores.get(row, 0.0))
                    )
            columns = list(zip(*found, strict=True)) if found else [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {key}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    )
