"""Licence scan: which licence notices a document carries, and where.

Templates are split into words and fingerprinted: of every few neighbouring word
grams the one with the smallest hash is kept (winnowing), so any long enough
common stretch shares a fingerprint. An inverted index from fingerprint to
template place finds candidates in a document; a banded alignment of words around
each hit then tells how much of the template is there and which words of the text
match it. Whole licences and headers have longer grams and windows; their hits are
chained, and only the words between the hits of a chain are aligned. The index and
the templates are some hundred kilobytes and travel with the job.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.text import text_or_empty

#: Licence notices: the SPDX-style name, the text, and the phrases of it that tell the
#: licence from others.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ["Apache License", "Version 2.0"]),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ["Attribution 4.0"]),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", ["CC BY 4.0"]),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ["CC BY-NC 4.0"]),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", ["CC BY-SA 4.0"]),
    *[(f"{short}-{version}.0" if "." not in version else f"{short}-{version}",
       f"This work is licensed under the {name}, version {version}.", [name, f"version {version}"])
      for short, name, versions in [("GPL", "GNU General Public License", ["2", "3"]),
                                    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
                                    ("AGPL", "GNU Affero General Public License", ["3"])] for version in versions],
    ("MIT", "Released under the MIT License.", ["MIT License"]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     ["Mozilla Public License", "v. 2.0"]),
]
#: Phrases that tell the licences whose whole texts are in the folder ``licenses``.
WHOLE_TEXTS = {
    "Apache-2.0": ["Apache License", "Version 2.0"],
    "BSD-2-Clause": ["Redistributions in binary form must reproduce"],
    "BSD-3-Clause": ["endorse or promote products"],
    "BSD-4-Clause": ["All advertising materials", "endorse or promote products"],
    "CC0-1.0": ["Affirmer"],
    "GPL-2.0": ["GNU General Public License Version 2"],
    "GPL-3.0": ["GNU General Public License Version 3"],
    "ISC": ["provided that the above copyright notice"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3"],
    "MIT": ["this permission notice shall be included"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
}
_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
          "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GRANT_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the {name} "
               "version {version} as published by the Free Software Foundation.")
_NO_WARRANTY = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.")
_COPY = " You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
           "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 ")
_APACHE_REST = ("Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
                "the specific language governing permissions and limitations under the License.")
#: Standard headers of source files, whole and in the parts that also stand alone.
HEADERS = [
    ("Apache-2.0", _APACHE, ["Apache License", "Version 2.0"]),
    ("Apache-2.0", _APACHE + _APACHE_REST, ["Apache License", "Version 2.0"]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["Mozilla Public License", "v. 2.0"]),
    *[(license, (grant + rest).format(name=name, version=version), [name, f"version {version}"])
      for license, name, version in [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
                                     ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
                                     ("LGPL-3.0", "GNU Lesser General Public License", "3"),
                                     ("AGPL-3.0", "GNU Affero General Public License", "3")]
      for grant in (_GRANT, _GRANT_ONLY) for rest in ("", _NO_WARRANTY, _NO_WARRANTY + _COPY)],
]
GRAM_WORDS = 2
WINDOW_GRAMS = 2
#: Templates of so many words have the longer grams and windows.
LONG_WORDS = 25
LONG_GRAM_WORDS = 4
LONG_WINDOW_GRAMS = 4
BAND = 3
MIN_COVERAGE = 0.8
_WORD = re.compile(r"[^\W_]+")


def _hash(words: tuple[str, ...]) -> int:
    """The same number in every process, unlike Python's own hash of text."""
    value = 0
    for byte in " ".join(words).encode("utf-8", "replace"):
        value = (value ^ byte) * 0x100000001B3 & 0xFFFFFFFFFFFFFFFF
    return value ^ value >> 29


def all_notices() -> list[tuple[str, str, list[str]]]:
    """Short notices, headers and whole licences."""
    folder, whole = os.path.join(os.path.dirname(__file__), "licenses"), []
    for name, phrases in WHOLE_TEXTS.items():
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            whole.append((name, file.read(), phrases))
    return NOTICES + HEADERS + whole


def fingerprints(words: list[str], gram_words: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> dict[int, tuple[str, ...]]:
    """Winnowed word grams by their place: the smallest hash of every window."""
    grams = [tuple(words[i:i + gram_words]) for i in range(max(1, len(words) - gram_words + 1))]
    hashes = [_hash(g) for g in grams]
    chosen = {min(range(i, min(i + window, len(grams))), key=lambda k: (hashes[k], -k))
              for i in range(max(1, len(grams) - window + 1))}
    return {i: grams[i] for i in sorted(chosen)}


def align(template: list[str], words: list[str], shift: int, band: int = BAND) -> list[tuple[int, int]]:
    """Matching places (template word, text word) of the best alignment that stays
    within ``band`` words of the diagonal ``text place = template place + shift``."""
    best: dict[tuple[int, int], tuple[int, tuple | None]] = {}

    def at(i: int, j: int) -> tuple[int, tuple | None]:
        return best.get((i, j), (0, None))

    for i, word in enumerate(template):
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            options = [at(i - 1, j), at(i, j - 1)]
            if words[j] == word:
                score, path = at(i - 1, j - 1)
                options.append((score + 1, ((i, j), path)))
            best[i, j] = max(options, key=lambda option: option[0])
    path, pairs = max(best.values(), key=lambda option: option[0], default=(0, None))[1], []
    while path:
        pair, path = path
        pairs.append(pair)
    return pairs[::-1]


def common_words(template: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Matching places of the longest common sequence of words, whatever the shift."""
    codes = {word: k for k, word in enumerate(dict.fromkeys(template))}
    text = np.array([codes.get(word, -1) for word in words])
    length = np.zeros((len(template) + 1, len(words) + 1), dtype=np.min_scalar_type(len(template)))
    for i, word in enumerate(template):
        longer = np.maximum(length[i, 1:], length[i, :-1] + (text == codes[word]))
        np.maximum.accumulate(longer, out=length[i + 1, 1:])
    i, j, pairs = len(template), len(words), []
    while i and j:
        if template[i - 1] == words[j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif length[i - 1, j] >= length[i, j - 1]:
            i -= 1
        else:
            j -= 1
    return pairs[::-1]


def chains(hits: list[tuple[int, int]], drift: int) -> list[list[tuple[int, int]]]:
    """Hits (template place, text place), in order of the text, dealt to one chain
    per occurrence of the template. Within a chain both places grow, and their
    difference changes by at most ``drift`` from hit to hit."""
    done, active = [], []
    for i, j in hits:
        near = [c for c in active if c[-1][0] < i and abs((j - i) - (c[-1][1] - c[-1][0])) <= drift]
        if near:
            min(near, key=lambda c: abs((j - i) - (c[-1][1] - c[-1][0]))).append((i, j))
        else:
            active.append([(i, j)])
            done.append(active[-1])
        # No later hit can join a chain that is a whole template and the drift behind.
        active = [c for c in active if j - c[-1][1] <= LONG_WORDS + 6 * drift]
    return done


def align_chain(template: list[str], words: list[str], chain: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Matching places of the template and the text around and between the hits."""
    first, last, rest = chain[0], chain[-1], len(template) - chain[-1][0]
    stops = [(0, max(0, first[1] - first[0] - BAND)), *chain, (len(template), min(len(words), last[1] + rest + BAND))]
    pairs = []
    for (i, j), (i_end, j_end) in zip(stops, stops[1:]):
        tail = []
        if (i, j) != stops[0]:
            while i < i_end and j < j_end and template[i] == words[j]:
                pairs.append((i, j))
                i, j = i + 1, j + 1
        if i_end < len(template):
            while i < i_end and j < j_end and template[i_end - 1] == words[j_end - 1]:
                i_end, j_end = i_end - 1, j_end - 1
                tail.append((i_end, j_end))
        if i < i_end and j < j_end:
            pairs += [(i + a, j + b) for a, b in common_words(template[i:i_end], words[j:j_end])]
        pairs += tail[::-1]
    return pairs


def _phrase(words: list[str]) -> re.Pattern:
    """The words in a row. A version number must end there too: 2.1 is not 2, but
    3.0 is 3."""
    pattern = r"(?<![^\W_])" + r"[\W_]+".join(map(re.escape, words)) + r"(?![^\W_])"
    return re.compile(pattern + (r"(?!\.0*[1-9])" if words[-1].isdigit() else ""))


def find_licenses(notices: list[tuple[str, str, list[str]]], min_coverage: float) -> Callable[[str], dict]:
    """A function from a text to the coverage and spans of every licence in it."""
    templates = [(name, _WORD.findall(text.lower()), [_phrase(_WORD.findall(p.lower())) for p in phrases])
                 for name, text, phrases in sorted(notices)]
    bags = [Counter(words) for _, words, _ in templates]
    index, long_index = defaultdict(list), defaultdict(list)
    for number, (_, words, _) in enumerate(templates):
        if len(words) < LONG_WORDS:
            for place, gram in fingerprints(words).items():
                index[gram].append((number, place))
        else:
            often = Counter(zip(*[words[k:] for k in range(LONG_GRAM_WORDS)]))
            for place, gram in fingerprints(words, LONG_GRAM_WORDS, LONG_WINDOW_GRAMS).items():
                if often[gram] == 1:
                    long_index[gram].append((number, place))

    def find(text: str) -> dict[str, tuple[float, list[tuple[int, int]]]]:
        lower = text.lower()
        marks = list(_WORD.finditer(lower))
        words = [m.group() for m in marks]
        grams = zip(*[words[k:] for k in range(GRAM_WORDS)])
        shifts = {(number, j - i) for j, gram in enumerate(grams) if gram in index for number, i in index[gram]}

        def named(number: int, low: int, high: int) -> bool:
            """Whether the words from ``low`` to ``high`` have the template's phrases."""
            # Two more characters show whether a version number goes on.
            start, end = marks[max(0, low)].start(), marks[min(high, len(marks) - 1)].end() + 2
            return all(p.search(lower, start, end) for p in templates[number][2])

        def possible(number: int, low: int, high: int) -> bool:
            """Whether an alignment with these words can count, whatever their order."""
            need = min_coverage * len(templates[number][1])
            return named(number, low, high) and (bags[number] & Counter(words[max(0, low):high + 1])).total() >= need

        aligned = []
        for number, shift in sorted(shifts):
            template = templates[number][1]
            if possible(number, shift - BAND, shift + len(template) + BAND):
                aligned.append((number, align(template, words, shift)))
        hits = defaultdict(list)
        for j, gram in enumerate(zip(*[words[k:] for k in range(LONG_GRAM_WORDS)])):
            for number, i in long_index.get(gram, ()):
                hits[number].append((i, j))
        for number, places in hits.items():
            template = templates[number][1]
            for chain in chains(places, len(template) // 5):
                (i, j), (i_last, j_last) = chain[0], chain[-1]
                if possible(number, j - i - BAND, j_last + len(template) - i_last + BAND):
                    aligned.append((number, align_chain(template, words, chain)))
        places = [(-len(pairs), number, pairs[0][1], pairs[-1][1]) for number, pairs in aligned
                  if pairs and len(pairs) >= min_coverage * len(templates[number][1]) and named(number, pairs[0][1], pairs[-1][1])]
        found, taken = {}, []
        for matched, number, low, high in sorted(places):
            if all(high < a or low > b for a, b in taken):
                taken.append((low, high))
                name, template, _ = templates[number]
                coverage, spans = found.get(name, (0.0, []))
                found[name] = max(coverage, -matched / len(template)), sorted([*spans, (marks[low].start(), marks[high].end())])
        return found

    return find


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, list[str]]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and licence notice found in it.

    Returns ``doc_id``, ``license``, ``coverage`` (largest share of the notice's
    words that one place matches) and ``spans`` (``start`` and ``end`` in
    characters of every place that covers at least ``min_coverage`` and has the
    phrases that tell the licence from others). Where
    places of different notices overlap, the one with more matching words counts;
    ties go to the first name. Null, empty and unlicensed texts give no row, and
    repeated rows give one each. Case and punctuation do not matter.
    """
    find = find_licenses(notices or all_notices(), min_coverage)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, name, coverage, [{"start": a, "end": b} for a, b in spans])
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for name, (coverage, spans) in sorted(find(text).items())]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "spans"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")).mapInPandas(
        scan, "doc_id bigint, license string, coverage double, spans array<struct<start: int, end: int>>")
