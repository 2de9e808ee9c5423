"""License scan: phrases that hint at a license, and license notices matched by template.

A template is the wording of a notice with marked regions: ``[...]`` may be left out, and ``{n}``
stands for up to n words of any kind (names, years).  Templates are compiled to automata over
words.  A notice is accepted only if all of its mandatory wording stands there exactly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.common import read_table
from carelake.llm.words import Words, find_words, hash_word, text_slices

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including "
    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
    "of the software and to permit persons to whom the software is furnished to do so subject to the following "
    "conditions the above copyright notice and this permission notice [including the next paragraph] shall be "
    "included in all copies or substantial portions of the software the software is provided as is without "
    "warranty of any kind express or implied including but not limited to the warranties of merchantability "
    "fitness for a particular purpose and noninfringement in no event shall {10} be liable for any claim "
    "damages or other liability whether in an action of contract tort or otherwise arising from out of or in "
    "connection with the software or the use or other dealings in the software")
#: With two, three or four conditions.
_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met [1] [a] redistributions of source code must retain the above "
    "copyright notice this list of conditions and the following disclaimer [2] [b] redistributions in binary "
    "form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
    "the documentation and or other materials provided with the distribution [[3] [c] all advertising materials "
    "mentioning features or use of this software must display the following acknowledgement this product "
    "includes software developed by {12}] [[3] [4] [c] [d] neither the name of {12} nor the names of {4} "
    "contributors may be used to endorse or promote products derived from this software without specific prior "
    "written permission] [[3] [4] [c] [d] the name of {8} may not be used to endorse or promote products derived "
    "from this software without specific prior written permission] this software is provided by {12} as is and "
    "any express or implied warranties including but not limited to the implied warranties of merchantability "
    "and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct "
    "indirect incidental special exemplary or consequential damages including but not limited to procurement of "
    "substitute goods or services loss of use data or profits or business interruption however caused and on any "
    "theory of liability whether in contract strict liability or tort including negligence or otherwise arising "
    "in any way out of the use of this software even if advised of the possibility of such damage")


def _gnu(name: str) -> list[str]:
    return [f"licensed under the gnu {name} [version {{2}}]",
            "free software you can redistribute it and or modify it under the terms of the gnu "
            f"{name} as published by the free software foundation"]


#: Notices of common licenses and their labels.
TEMPLATES = {
    "mit": [
        "released under the [terms of the] mit license",
        "licensed under the [terms of the] mit license",
        _MIT, _MIT.replace("noninfringement", "non infringement")],
    "apache": [
        "licensed under the apache license [version {2}]",
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license"],
    "gpl": _gnu("general public license"),
    "lgpl": _gnu("lesser general public license") + _gnu("library general public license"),
    "agpl": _gnu("affero general public license"),
    "bsd": [_BSD],
    "cc-by": [
        "licensed under [a] [the] cc by [nc] [sa] [nd] [{2}]",
        "licensed under [a] [the] creative commons attribution [{4}] license"],
}

#: What a phrase alone and an accepted notice say about the presence of a license.
PHRASE_SCORE, NOTICE_SCORE = 0.6, 1.0

_ANY = -1


class Automaton:
    """A template's states: ``steps[state]`` lists (word hash or any word, next state)."""

    def __init__(self, template: str):
        self.steps: list[list[tuple[int, int]]] = [[]]
        self.free: list[set[int]] = [set()]  # states reached without a word
        end = self._compile(re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template), 0)
        self.end = end

    def _state(self) -> int:
        self.steps.append([])
        self.free.append(set())
        return len(self.steps) - 1

    def _compile(self, marks: list[str], state: int) -> int:
        opened: list[int] = []
        for mark in marks:
            if mark == "[":
                opened.append(state)
            elif mark == "]":
                self.free[opened.pop()].add(state)
            elif mark[0] == "{":
                end, passed = self._state(), [state]
                for _ in range(int(mark[1:-1])):
                    passed.append(self._state())
                    self.steps[passed[-2]].append((_ANY, passed[-1]))
                for each in passed:
                    self.free[each].add(end)
                state = end
            else:
                after = self._state()
                self.steps[state].append((hash_word(mark), after))
                state = after
        return state

    def _closed(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            new = self.free[todo.pop()] - found
            found |= new
            todo += new
        return found

    def first_words(self) -> set[int]:
        """Words that may begin a notice, less any word of a replaceable region."""
        return {word for state in self._closed({0}) for word, _ in self.steps[state] if word != _ANY}

    def accepts(self, words: Iterable[int]) -> bool:
        """Whether a notice begins with the first of ``words``."""
        states = self._closed({0})
        for word in words:
            if self.end in states:
                return True
            states = self._closed({after for state in states for wanted, after in self.steps[state]
                                   if wanted in (_ANY, word)})
            if not states:
                return False
        return self.end in states


@functools.lru_cache(maxsize=1)
def automata() -> list[tuple[str, Automaton]]:
    return [(label, Automaton(template)) for label, group in TEMPLATES.items() for template in group]


def _phrase_places(words: Words, phrase: list[int]) -> np.ndarray:
    """Numbers of the words at which the phrase begins, within one text."""
    places = np.flatnonzero(words.hashes == np.uint64(phrase[0]))
    ends = words.bounds[np.searchsorted(words.bounds, places, "right")]
    places = places[places + len(phrase) <= ends]
    for i, word in enumerate(phrase[1:], 1):
        places = places[words.hashes[places + i] == np.uint64(word)]
    return places


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its license phrases and notices.

    ``n_words``; ``n_base``, places of all phrases; ``first_word`` and ``last_word``, the smallest
    and largest word (from 0) at which one begins, else null; ``base_labels`` of the phrases and
    ``labels`` of phrases and notices (the phrase of the GPL is in notices of the LGPL and AGPL
    too), each distinct, sorted and joined by commas; ``score``.

    Null and empty texts have no words and score 0.  Repeated rows are scanned each time; other
    columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [([hash_word(w) for w in phrase.split()], label) for phrase, label in PHRASES.items()]
        starts: dict[int, list[tuple[str, Automaton]]] = {}
        for label, automaton in automata():
            for word in automaton.first_words():
                starts.setdefault(word, []).append((label, automaton))
        longest = max(len(automaton.steps) for _, automaton in automata())
        rare = np.array(list(starts), np.uint64)
        for batch, data, offsets in text_slices(batches):
            words, n = find_words(data, offsets), len(batch)
            count, first, last = np.zeros(n, np.int64), np.full(n, 2**62), np.full(n, -1)
            base: list[set[str]] = [set() for _ in range(n)]
            for phrase, label in phrases:
                places = _phrase_places(words, phrase)
                text = np.searchsorted(words.bounds, places, "right") - 1
                np.add.at(count, text, 1)
                np.minimum.at(first, text, places - words.bounds[text])
                np.maximum.at(last, text, places - words.bounds[text])
                for i in np.unique(text).tolist():
                    base[i].add(label)
            found = [set(labels) for labels in base]
            accepted = np.zeros(n, bool)
            for place in np.flatnonzero(np.isin(words.hashes, rare)).tolist():
                text = int(np.searchsorted(words.bounds, place, "right")) - 1
                following = words.hashes[place:min(place + longest, words.bounds[text + 1])]
                for label, automaton in starts[int(following[0])]:
                    if automaton.accepts(map(int, following)):
                        found[text].add(label)
                        accepted[text] = True
            joined = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(count),
                 pa.array(first, mask=none), pa.array(last, mask=none), joined(base), joined(found),
                 pa.array(np.where(accepted, NOTICE_SCORE, np.where(none, 0.0, PHRASE_SCORE)))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        rows, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license labels."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
