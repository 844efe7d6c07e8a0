r"""License scans with a suffix automaton of licence texts.

All licence templates go into one generalised suffix automaton over words. A
document is streamed through it once: after every word the automaton knows the
longest run of words ending there that occurs in some template (the matching
statistics), in constant time on average. Where such a run can't be extended and
has at least ``LONG_MATCH`` words, it is a long match. Long matches that follow
each other both in the document and in a template, with small gaps, are chained
into a span. A span that covers ``COVERED`` of its template's words is a find,
even if names were filled in, lines were reflowed or a clause was changed. Licences of
one family share most of their words (GPL and AGPL, or the Creative Commons
licences), so where finds overlap, the one that covers the most words stays, and of
equal ones the one that leaves the least of its template uncovered.

Phrases that name a licence are templates too, which have to occur in full.

Defined results: null counts as empty; a text without finds has no labels, no
spans and its best partial coverage as score; words are maximal runs of ASCII
letters, digits and non-ASCII characters, with A-Z lowered; repeated rows are
scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import whole_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
LONG_MATCH = 4
MAX_GAP = 12
COVERED = 0.6

# Phrases that name a licence.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Notices by which common licences are granted.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
# Creative Commons licences differ in the name of their terms.
COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_NOTICE = "This work is licensed under a Creative Commons {} 4.0 International License"
COMMONS_BODY = "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons {} 4.0 International Public License"
# Passages that tell the licences' own texts apart.
BODIES = {
    "apache": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form",
    "gpl": "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    "agpl": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software",
    "lgpl": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below",
    "bsd": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
}


def license_texts() -> list[tuple[str, str]]:
    """(label, text) of every template that needn't occur in full."""
    commons = [(label, text.format(terms)) for text in (COMMONS_NOTICE, COMMONS_BODY) for label, terms in COMMONS.items()]
    return [*NOTICES.items(), *commons, *BODIES.items()]


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER) if not text.islower() else text)


class LicenseAutomaton:
    """A suffix automaton of all templates' words."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.phrases = [(words_of(p), label) for p, label in phrases.items()]
        self.notices = [(words_of(t), label) for label, t in notices]
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]
        for k, (words, _) in enumerate(self.phrases + self.notices):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word, ends)
                ends[last].append((k - len(self.phrases), at + 1))
        # A state's places in notices are its own and those of longer strings.
        self.places = [[p for p in own if p[0] >= 0] for own in ends]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.places[self.link[state]] += self.places[state]
        whole = {}
        for k, (words, _) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.next[state][word]
            whole.setdefault(state, []).append(k)
        # The phrases that a state's strings end with, if they are long enough.
        self.named: list[list[int]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.named[state] = whole.get(state, []) + self.named[self.link[state]]
        self.vocabulary = frozenset(w for words, _ in self.phrases + self.notices for w in words)

    def _state(self, length: int, ends: list) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        ends.append([])
        return len(self.link) - 1

    def _split(self, before: int, word: str, state: int, ends: list) -> int:
        """The part of ``state`` whose strings are at most one word longer
        than those of ``before``, as a state of its own."""
        part = self._state(self.length[before] + 1, ends)
        self.next[part] = dict(self.next[state])
        self.link[part], self.link[state] = self.link[state], part
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: str, ends: list) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known, ends)
        new, at = self._state(self.length[last] + 1, ends), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known, ends)
        return new

    def scan(self, words: list[str]) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Places (start, end, label) of phrases, and long matches (start, end,
        state), of a document's words."""
        follow, link, length, named, vocabulary = self.next, self.link, self.length, self.named, self.vocabulary
        found, matches = [], []
        state = size = 0
        previous = -2
        for at in [k for k, w in enumerate(words) if w in vocabulary]:
            if at != previous + 1:
                if size >= LONG_MATCH:
                    matches.append((previous + 1 - size, previous + 1, state))
                state = size = 0
            word, previous = words[at], at
            if word not in follow[state] and size >= LONG_MATCH:
                matches.append((at - size, at, state))
            while state and word not in follow[state]:
                state = link[state]
                size = length[state]
            if word in follow[state]:
                state = follow[state][word]
                size += 1
                for k in named[state]:
                    if (n := len(self.phrases[k][0])) <= size:
                        found.append((at + 1 - n, at + 1, self.phrases[k][1]))
        if size >= LONG_MATCH:
            matches.append((previous + 1 - size, previous + 1, state))
        return found, matches

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Chains of long matches per notice: (start, end, label, coverage),
        those that cover the most words first."""
        done, chains = [], {}
        for start, end, state in matches:
            places, continued = sorted(self.places[state]), set()
            for k, upto in places:
                if k not in chains or k in continued:
                    continue
                begin, before, reached, covered = chains[k]
                # After a left-out clause, a match begins with words of the last.
                new = end - max(start, before)
                if new > 0 and start <= before + MAX_GAP and reached <= upto - new:
                    chains[k] = (begin, end, upto, covered + new)
                    continued.add(k)
            for k, upto in places:
                chain = chains.get(k)
                if not chain or chain[1] < end:
                    if chain:
                        done.append((k, chain))
                    chains[k] = (start, end, upto, end - start)
        done += chains.items()
        done.sort(key=lambda d: (-d[1][3], len(self.notices[d[0]][0]), d[1][0], d[0]))
        return [(start, end, self.notices[k][1], covered / len(self.notices[k][0])) for k, (start, end, _, covered) in done]


def without_overlaps(spans: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """The spans in order of their place, without those that share most of
    their words with an earlier one of the list."""
    kept: list[tuple[int, int, str, float]] = []
    for span in spans:
        at = bisect(kept, span)
        if all(2 * (min(span[1], other[1]) - max(span[0], other[0])) <= span[1] - span[0] for other in kept[max(0, at - 1) : at + 1]):
            kept.insert(at, span)
    return kept


@lru_cache(maxsize=1)
def license_automaton() -> LicenseAutomaton:
    return LicenseAutomaton(PHRASES, license_texts())


FINDS = "n_words bigint, named array<struct<start:bigint,end:bigint,label:string>>, spans array<struct<start:bigint,end:bigint,label:string,coverage:double>>, score double"


def scanned(docs: DataFrame, keep: Column, text_column: str = "text") -> DataFrame:
    """``keep`` as ``doc`` with the document's number of words, the places that
    name a licence, the spans of licence notices and a score: the largest share
    of a template that the text covers."""

    @F.pandas_udf(FINDS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = license_automaton()
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                named, matches = automaton.scan(words)
                spans = automaton.spans(matches)
                score = 1.0 if named else min(1.0, max((s[3] for s in spans), default=0.0))
                rows.append((len(words), [dict(zip(("start", "end", "label"), n)) for n in named], [dict(zip(("start", "end", "label", "coverage"), s)) for s in without_overlaps([s for s in spans if s[3] >= COVERED])], score))
            yield pd.DataFrame(rows, columns=["n_words", "named", "spans", "score"])

    return docs.select(keep.alias("doc"), scan(whole_text(text_column)).alias("scan")).select("doc", "scan.*")
