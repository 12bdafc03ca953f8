"""Find licence notices in whole texts by patience alignment with templates."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tokens import slices

# What short notices call a licence.
NAMES = {
    "agpl-3.0": "GNU Affero General Public License, version 3",
    "artistic-2.0": "Artistic License 2.0",
    "bsd": "BSD License",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "BSD 3-Clause License",
    "bsl-1.0": "Boost Software License, Version 1.0",
    "cc0-1.0": "CC0 1.0 Universal",
    "epl-2.0": "Eclipse Public License 2.0",
    "eupl-1.2": "European Union Public Licence 1.2",
    "gfdl-1.3": "GNU Free Documentation License, Version 1.3",
    "gpl-2.0": "GNU General Public License, version 2",
    "isc": "ISC License",
    "lgpl-2.1": "GNU Lesser General Public License, version 2.1",
    "lgpl-3.0": "GNU Lesser General Public License, version 3",
    "mpl-2.0": "Mozilla Public License, version 2.0",
    "ofl-1.1": "SIL Open Font License, Version 1.1",
    "unlicense": "Unlicense",
    "zlib": "zlib License",
}
CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more
    details."""

# Public licence notices and texts.
TEMPLATES = {
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "mit-notice": "Released under the MIT License.",
    "gpl-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-4.0-notice": "Licensed under CC BY-NC 4.0.",
    "apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "gpl-3.0-header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
        the GNU General Public License for more details.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "mpl-2.0-header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "epl-2.0-header": """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "gpl-2.0-header": GNU_HEADER.format(work="program", kind="General", version="2"),
    "lgpl-2.1-header": GNU_HEADER.format(work="library", kind="Lesser General", version="2.1"),
    "lgpl-3.0-header": GNU_HEADER.format(work="program", kind="Lesser General", version="3"),
    "agpl-3.0-header": GNU_HEADER.format(work="program", kind="Affero General", version="3"),
}
for _id, _name in NAMES.items():
    # A long name says enough, whatever verb stands before it.
    TEMPLATES[f"{_id}-notice"] = f"{'Under' if len(_name.split()) > 3 else 'Licensed under'} the {_name}."
for _id in [*NAMES, "apache-2.0", "mit", "gpl-2.0-only", "gpl-2.0-or-later", "gpl-3.0-only", "gpl-3.0-or-later", "lgpl-2.1-only",
            "lgpl-2.1-or-later", "lgpl-3.0-only", "lgpl-3.0-or-later", "agpl-3.0-only", "agpl-3.0-or-later"]:
    TEMPLATES[f"{_id}-tag"] = f"SPDX-License-Identifier: {_id}"
for _id, _name in CREATIVE_COMMONS.items():
    for _version, _port in (("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES[f"cc-{_id}-{_version}-notice"] = f"Licensed under CC {_id} {_version}."
        TEMPLATES[f"cc-{_id}-{_version}-long-notice"] = (
            f"This work is licensed under a Creative Commons {_name} {_version} {_port} License.")
    # The sentence that opens the licence's own text.
    TEMPLATES[f"cc-{_id}-4.0"] = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
        f"this Creative Commons {_name} 4.0 International Public License")
for _file in sorted(files("quire.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
    TEMPLATES[_file.name.removesuffix(".txt")] = _file.read_text(encoding="utf-8")

# In notices of up to SHORT words, all words but these tell one licence from another.
SHORT = 16
COMMON = frozenset("""a the of this work is under licensed released license licence version public general gnu creative commons
    international unported universal software""".split())
PUNCTUATION = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")


def plain(word: str) -> str:
    return PUNCTUATION.sub("", word).lower()


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tails, at, before = [], [], [-1] * len(values)
    for i, value in enumerate(values):
        place = bisect_left(tails, value)
        tails[place:place + 1], at[place:place + 1] = [value], [i]
        before[i] = at[place - 1] if place else -1
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def common_rows(text: list, template: list) -> list[int]:
    """Row i has a zero bit for every word by which the longest common subsequence of text[:i + 1] and template grows."""
    places, every = {}, (1 << len(template)) - 1
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    row, rows = every, []
    for word in text:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & every
        rows.append(row)
    return rows


def common_length(text: list, template: list) -> int:
    """Length of the longest common subsequence."""
    return len(template) - common_rows(text, template)[-1].bit_count()


def common_places(text: list, template: list) -> list[int]:
    """Positions in ``text`` of a longest common subsequence."""
    rows, found, i, j = common_rows(text, template), [], len(text), len(template)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            found.append(i)
            j -= 1
    return found


def aligned(text: list, template: list) -> list[int]:
    """Positions in ``text`` of the words that patience alignment matches with ``template``.

    Equal ends are matched first.  In between, words that occur once in either side are anchors; the longest run of
    them in the same order stays, and each gap between two anchors is aligned the same way.  A gap without anchors
    takes its longest common subsequence.
    """
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append(a)
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append(b)
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: c + i for i, w in enumerate(template[c:d]) if there[w] == 1 and here[w] == 1}
        spots = [(a + i, place[w]) for i, w in enumerate(text[a:b]) if w in place]
        anchors = [spots[i] for i in longest_rising([t for _, t in spots])]
        if anchors:
            found += [i for i, _ in anchors]
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
        elif here.keys() & there.keys():
            found += [a + i for i in common_places(text[a:b], template[c:d])]
    return sorted(found)


class Template:
    """A notice as word numbers, with what a place in a text needs to match it."""

    def __init__(self, name: str, words: list[int], telling: set[int], coverage: float, slack: float):
        self.name, self.words, self.telling = name, words, telling
        self.need, self.width = max(1, math.ceil(coverage * len(words) - 1e-9)), int(len(words) * (1 + slack)) + 1
        self.counts = Counter(words)

    def stretches(self, places: np.ndarray, begins: np.ndarray) -> list[tuple[int, int]]:
        """Parts of a text that hold every match; ``places`` lists the positions of word w from begins[w] on.

        A match lacks ``spare`` words of the template at most, so of its rarest words, twice as many and one more, it
        has over half.
        """
        spare, chosen, total = len(self.words) - self.need, [], 0
        for word in sorted(self.counts, key=lambda w: begins[w + 1] - begins[w]):
            if total > 2 * spare:
                break
            chosen.append(places[begins[word]:begins[word + 1]])
            total += self.counts[word]
        spots, least = np.sort(np.concatenate(chosen)), total - spare
        first, last = spots[:max(0, len(spots) - least + 1)], spots[least - 1:]
        close = last - first < self.width
        starts, ends = last[close] - self.width + 1, first[close] + self.width
        if not len(starts):
            return []
        cuts = np.flatnonzero(starts[1:] > ends[:-1])
        return list(zip(starts[np.append(0, cuts + 1)].tolist(), ends[np.append(cuts, len(ends) - 1)].tolist()))

    def in_common(self, codes: np.ndarray) -> np.ndarray:
        """How many words the window from each position on shares with the template, in any order."""
        order = np.argsort(codes, kind="stable")
        grouped = codes[order]
        words, begins = np.unique(grouped, return_index=True)
        allowed = np.repeat([self.counts[w] for w in words.tolist()], np.diff(np.append(begins, len(codes))))
        rank = np.arange(len(codes)) - np.repeat(begins, np.diff(np.append(begins, len(codes))))
        # A word counts from the starts after its ``allowed``-th last repeat on.
        before = np.where(rank >= allowed, order[np.maximum(np.arange(len(codes)) - allowed, 0)], -1)
        since = np.maximum(before, order - self.width)[allowed > 0] + 1
        change = np.bincount(np.maximum(since, 0), minlength=len(codes) + 1)
        return np.cumsum(change - np.bincount(order[allowed > 0] + 1, minlength=len(codes) + 1))[:-1]

    def matches(self, codes: np.ndarray) -> list[list[int]]:
        """Positions of the matched words of each notice, from left to right."""
        shared, text, out, at = self.in_common(codes), codes.tolist(), [], 0
        for start in np.flatnonzero(shared >= self.need).tolist():
            if start < at or text[start] not in self.counts:
                continue
            hits = self.match(text, start)
            if len(hits) < self.need:
                # One word further on, at most one more word can match.
                at = start + max(1, self.need - common_length(text[start:start + self.width], self.words))
                continue
            # The window may have cut the notice off, or begun at a stray word.
            tried = start
            while True:
                again = [i for i in range(tried + 1, hits[-1] + 1) if shared[i] >= len(hits)
                         and (i == hits[0] or text[i] == self.words[0])]
                if not again:
                    break
                tried = again[0]
                hits = max(hits, self.match(text, tried), key=lambda h: (len(h), h[0] - h[-1] if h else 0))
            if self.telling <= {text[i] for i in hits}:
                out.append(hits)
                at = hits[-1] + 1
            else:
                at = start + 1
        return out

    def match(self, text: list[int], start: int) -> list[int]:
        return [start + i for i in aligned(text[start:start + self.width], self.words)]


def best_of_each_place(found: list[tuple]) -> list[tuple]:
    """Of matches that share over half of the longer one's words, the one most like its template.

    ``found`` holds (likeness, document, first word, number of words, ...) with positions counted over all documents.
    """
    kept, spans = [], []
    for match in sorted(found, key=lambda m: -m[0]):
        _, _, start, n = match[:4]
        near = spans[bisect_left(spans, (start - 2 * n, 0)):bisect_left(spans, (start + n, 0))]
        if all(2 * (min(start + n, a + m) - max(start, a)) <= max(n, m) for a, m in near):
            kept.append(match)
            insort(spans, (start, n))
    return sorted(kept, key=lambda m: m[2])


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, coverage: float = 0.8,
                  slack: float = 0.25) -> DataFrame:
    """Every place in ``docs`` where at least ``coverage`` of a template's words stand in order.

    Case and punctuation at word ends don't count.  Up to ``slack`` times the template's length of other words may be
    mixed in.  Stretches that hold enough of a template's rarer words are found first.  In them, windows of about the
    template's length are aligned one after the other, so a notice is found anywhere in a text and as often as it
    stands there.  Short notices must name their licence in full, and where similar templates match the same words, only
    the closest counts.

    Returns doc_id, license, coverage, first_word (position in the text) and n_words.  Null and empty texts have no
    notice, and repeated rows are scanned one by one.
    """
    words = {name: [w for w in map(plain, text.split()) if w] for name, text in templates.items()}
    numbers = {w: i for i, w in enumerate(sorted(set().union(*words.values())), 1)}
    known = [Template(name, [numbers[w] for w in ws], {numbers[w] for w in ws if len(ws) <= SHORT and w not in COMMON}, coverage, slack)
             for name, ws in words.items()]

    def scan(batches):
        for batch in batches:
            for rows in slices(batch, "text"):
                lists = pc.utf8_split_whitespace(pc.fill_null(rows.column("text"), ""))
                offsets = lists.offsets.to_numpy().astype(np.int64)
                offsets -= offsets[0]
                coded = lists.flatten().dictionary_encode()
                number = np.array([numbers.get(plain(w), 0) for w in coded.dictionary.to_pylist()] + [0], dtype=np.int64)
                codes, ids, found = number[coded.indices.to_numpy()], rows.column("doc_id").to_pylist(), []
                places = np.flatnonzero(codes)
                places = places[np.argsort(codes[places], kind="stable")]
                begins = np.searchsorted(codes[places], np.arange(len(numbers) + 2))
                for template in known:
                    for start, end in template.stretches(places, begins):
                        doc = int(np.searchsorted(offsets, max(start, 0), side="right")) - 1
                        while doc < len(ids) and offsets[doc] < end:
                            first, last = max(start, offsets[doc]), min(end, offsets[doc + 1])
                            for hits in template.matches(codes[first:last]) if last - first >= template.need else []:
                                n = hits[-1] - hits[0] + 1
                                found.append((2 * len(hits) / (n + len(template.words)), doc, int(first) + hits[0], n,
                                              template.name, len(hits) / len(template.words)))
                            doc += 1
                out = [(ids[doc], name, share, int(start - offsets[doc]), n)
                       for _, doc, start, n, name, share in best_of_each_place(found)]
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "license", "coverage", "first_word", "n_words"])

    types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, first_word long, n_words long")
