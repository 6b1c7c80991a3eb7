"""Find licence texts, file headers and notices in texts by their likeness to templates.

A text is read as one series of words, so wrapping, comment marks and layout do
not matter. Any run of words may match: it is compared with a template by the
Dice coefficient of their word pairs. A run that reaches the similarity shares
many pairs with the template within a bounded length, so few places are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from importlib.resources import files
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rivulet.llm.texts import struct, text_function

SIMILARITY = 0.8

#: Names of licences as notices write them, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache Software License, Version 2.0", "Apache-2.0"),
    "MIT": ("MIT License", "MIT/X11 License", "Expat License"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0"),
}
for _parts in ("Attribution", "Attribution-ShareAlike", "Attribution-NonCommercial", "Attribution-NoDerivatives",
               "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-NoDerivatives"):
    _short = "-".join({"Attribution": "BY", "ShareAlike": "SA", "NonCommercial": "NC", "NoDerivatives": "ND"}[x]
                      for x in _parts.split("-"))
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = (f"CC {_short} {_version}", f"Creative Commons {_parts} {_version}")

#: Licences of the GNU family: identifier, name and version.
_GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_LATER = ("or later", "or any later version", "or (at your option) any later version")
for _id, _kind, _version in _GNU:
    _short, _full = _id.split("-")[0], f"GNU {_kind} Public License"
    _forms = (f"{_full}, version {_version}", f"{_full} v{_version}", f"version {_version} of the {_full}",
              f"{_short} version {_version}", f"{_short} v{_version}", f"{_short}v{_version}", f"GNU {_short} v{_version}")
    NAMES[f"{_id}-only"] = _forms
    NAMES[f"{_id}-or-later"] = tuple(f"{form} {later}" for form in _forms for later in _LATER)

#: What leads to a name. Words in braces must all occur.
PHRASES = (
    "Licensed {under the %s}", "Released {under the %s}", "Licensed {under %s}", "Licensed {under a %s}", "Licensed {under an %s}",
    "This work is licensed {under the %s}", "This work is licensed {under a %s}",
    "{under the terms of the %s}", "{under the terms and conditions of the %s}", "This file is {subject to the terms of the %s}",
)

_APACHE_HEADER = """{Licensed under the Apache License, Version 2.0} (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {%s Public} License as published by the Free Software Foundation, """

_GNU_WARRANTY = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU %s Public License for more details.
You should have received a copy of the GNU %s Public License along with this program. If not, see http://www.gnu.org/licenses/."""


def _templates() -> tuple[tuple[str, str], ...]:
    found = [(name, phrase % form) for name, forms in NAMES.items() for form in forms for phrase in PHRASES]
    found += [(name, "{SPDX-License-Identifier: %s}" % name) for name in NAMES]
    found += [("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MPL_HEADER)]
    for name, kind, version in _GNU:
        for suffix, which in (
            ("only", "{version %s} of the License."),
            ("or-later", "either {version %s} of the License, or (at your option) {any later version}."),
        ):
            grant = _GNU_GRANT % kind + which % version
            found += [(f"{name}-{suffix}", grant), (f"{name}-{suffix}", grant + _GNU_WARRANTY % (kind, kind))]
    texts = sorted(files("rivulet.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return (*found, *((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts if file.name.endswith(".txt")))


#: Short notices, file headers and whole licences by SPDX identifier.
TEMPLATES = _templates()

_WORD = re.compile(r"\w+")
_NEEDED = re.compile(r"\{([^{}]*)\}")


def word_pairs(text: str) -> Counter:
    """Pairs of neighbouring words of the normalised text."""
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


def dice(a: Counter, b: Counter) -> float:
    return 2 * (a & b).total() / (a.total() + b.total())


class Hits:
    """The places of a text whose word pairs a template has, prepared once for all its runs."""

    def __init__(self, places: np.ndarray, codes: np.ndarray, weight: float):
        self.places, self.codes, self.offsets = places.tolist(), codes.tolist(), weight * places
        self.shared = np.zeros(len(places))  # by first hit, the pairs that a run shares so far


class Template:
    """A template's word pairs as codes, and what any text like it must have."""

    def __init__(self, name: str, text: str, similarity: float, code):
        pairs = word_pairs(text)
        self.name, self.size, self.weight = name, pairs.total(), similarity / 2
        self.counts = {code(pair): n for pair, n in pairs.items()}
        self.codes = np.array(sorted(self.counts), dtype=np.int64)
        self.needed = {code(pair) for part in _NEEDED.findall(text) for pair in word_pairs(part)}
        # shared >= weight * (size + length) and length >= shared bound both.
        self.fewest = max(1, int(np.ceil(self.size * self.weight / (1 - self.weight) - 1e-9)))
        self.longest = int(self.size * (1 - self.weight) / self.weight + 1e-9)
        # Long words are rare. A text without any of these pairs shares too few, or lacks a needed one.
        rare = sorted(pairs, key=lambda pair: (-len(pair[0]) - len(pair[1]), pair))
        self.keys, left = [], self.size
        for pair in rare:
            if self.needed and code(pair) in self.needed:
                self.keys = [code(pair)]
                break
            if left >= self.fewest:
                self.keys.append(code(pair))
                left -= pairs[pair]

    def runs(self, codes: np.ndarray) -> list[tuple[float, int, int, int]]:
        """Separate runs of pairs that are alike, as excess, first and last place, and shared pairs.

        The excess is what a run shares beyond the least that its length requires.
        """
        hits = np.flatnonzero(np.isin(codes, self.codes))
        if len(hits) < self.fewest:
            return []
        near = np.flatnonzero(hits[self.fewest - 1 :] - hits[: len(hits) - self.fewest + 1] < self.longest)
        if not len(near):
            return []
        cuts = np.flatnonzero(np.diff(near) >= self.fewest) + 1
        parts = [(int(x[0]), int(x[-1]) + self.fewest) for x in np.split(near, cuts)]
        found, hits = [], Hits(hits, codes[hits], self.weight)
        while parts:
            low, high = parts.pop()
            if high - low >= self.fewest and (best := self._first_run(hits, low, high)):
                excess, start, end, shared = best
                first, last = hits.places[start], hits.places[end]
                if self.needed <= set(codes[first : last + 1].tolist()):
                    found.append((excess, first, last, shared))
                parts += [(low, start), (end + 1, high)]
        return found

    def _first_run(self, hits: Hits, low: int, high: int) -> tuple[float, int, int, int] | None:
        """The first run between two hits that no overlapping one exceeds, from one hit to another.

        A pair counts as often as the template has it: a further one adds only to
        runs that start after the occurrence that it replaces. Nothing is read
        beyond the reach of the run that is found.
        """
        shared, first = hits.shared, low
        seen: dict[int, list[int]] = {}
        best = None
        for at in range(first, high):
            place, code = hits.places[at], hits.codes[at]
            while hits.places[low] <= place - self.longest:
                low += 1
            earlier, most = seen.setdefault(code, []), self.counts[code]
            shared[max(low, earlier[-most] + 1 if len(earlier) >= most else low) : at + 1] += 1
            earlier.append(at)
            values = shared[low : at + 1] + hits.offsets[low : at + 1]
            start = low + int(values.argmax())
            if best and (start > best[2] or place > hits.places[best[2]] + self.longest):
                break
            excess = float(values[start - low]) - self.weight * (place + 1 + self.size)
            if excess >= -1e-9 and (best is None or excess > best[0] + 1e-9):
                best = (excess, start, at, int(shared[start]))
        shared[first : at + 1] = 0
        return best


class Matcher:
    def __init__(self, templates: tuple[tuple[str, str], ...], similarity: float):
        words = sorted({word for _, text in templates for word in _WORD.findall(text.lower())})
        self.words = {word: i for i, word in enumerate(words, 1)}
        self.base = len(words) + 1
        self.keyed: dict[int, list[Template]] = {}
        for name, text in templates:
            template = Template(name, text, similarity, lambda pair: self.words[pair[0]] * self.base + self.words[pair[1]])
            for key in template.keys:
                self.keyed.setdefault(key, []).append(template)

    def find(self, text: str) -> list[dict]:
        lower = text.lower()
        words = _WORD.findall(lower)
        ids = np.fromiter(map(self.words.get, words, repeat(0)), dtype=np.int64, count=len(words))
        codes = np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * self.base + ids[1:], 0)
        present = set(codes[codes > 0].tolist())
        templates = {id(t): t for key in present & self.keyed.keys() for t in self.keyed[key] if t.needed <= present}
        runs = [(*run, order, t) for order, t in enumerate(templates.values()) for run in t.runs(codes)]
        if not runs:
            return []
        # Of overlapping runs the one with the greatest excess stays; ties go to the later name.
        runs.sort(key=lambda run: (round(run[0], 6), run[5].name), reverse=True)
        taken, chosen = np.zeros(len(words), dtype=bool), []
        for _, start, end, shared, _, template in runs:
            if not taken[start : end + 2].any():
                taken[start : end + 2] = True
                chosen.append((start, end + 1, 2 * shared / (template.size + end + 1 - start), template.name))
        places = [match.start() for match in _WORD.finditer(lower)]
        notices, line, at = [], 1, 0
        for start, end, score, name in sorted(chosen):
            line += lower.count("\n", at, places[start])
            at = places[start]
            lines = lower.count("\n", at, places[end]) + 1
            notices.append({"license": name, "line": line, "lines": lines, "similarity": score})
        return notices


_NOTICE = pa.struct([("license", pa.string()), ("line", pa.int32()), ("lines", pa.int32()), ("similarity", pa.float64())])


@cache
def _matcher(templates: tuple[tuple[str, str], ...], similarity: float) -> Matcher:
    return Matcher(templates, similarity)


def license_notices(
    text: Column | str, templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY
) -> Column:
    """Licence notices of a text column as a struct with ``notices``.

    Each notice has the licence's name, its first line from 1, its number of
    lines and its similarity. Words that a template has in braces must occur.
    Of overlapping notices the one that shares most beyond the similarity counts,
    so a whole licence goes before a notice inside it. Null and empty texts have none.
    """

    def load():
        find = _matcher(templates, similarity).find
        return lambda texts: struct(notices=pa.array([find(text) for text in texts], type=pa.list_(_NOTICE)))

    schema = "notices array<struct<license string, line int, lines int, similarity double>>"
    return text_function(schema, load)(text)
