"""Licence scans: passages compared with licence templates over word pairs.

A passage is a line, a block of lines between lines without words, the whole text, or
any stretch as long as a template, so that a licence is found wherever it starts.
Passages and templates are normalised to lower-case letters and digits.  The
Dice coefficient of their word pairs cannot reach the threshold if their sizes
differ too much, so most passages are never compared with any template.  A stretch is
compared only where enough word pairs of its template lie close together.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import arrow_function, table

MIN_DICE = 0.8
WORDS = re.compile("[a-z0-9]+")

# Licence notices and short licences, with the name that each stands for.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE "
        "SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
        "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License.",
    ),
)

# Whole licences, and the file headers that grant them, named like the licence: ``NAME.txt`` and ``NAME.header.txt``.
TEXTS = sorted(
    (file.name.removesuffix(".txt").removesuffix(".header"), file.read_text("utf-8"))
    for file in files("shelterspark.llm").joinpath("licence_texts").iterdir() if file.name.endswith(".txt")
)
TEMPLATES = (*NOTICES, *TEXTS)


def normalised(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def word_pairs(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:]))


def dense(at: list[int], pairs: list[int], times: dict[int, int], size: int, least: int) -> list[tuple[int, int]]:
    """Starts of stretches of ``size`` pairs that share at least ``least`` with a template, and how many.

    ``at`` lists the places of its ``pairs`` in a text, and ``times`` how often it has each.
    Of stretches that overlap, the best is returned.
    """
    best: list[tuple[int, int]] = []
    have, shared, end = Counter(), 0, 0
    for start, first in zip(at, pairs):
        while end < len(at) and at[end] < start + size:
            shared += have[pairs[end]] < times[pairs[end]]
            have[pairs[end]] += 1
            end += 1
        if shared >= least:
            if not best or start >= best[-1][0] + size:
                best.append((start, shared))
            elif shared > best[-1][1]:
                best[-1] = start, shared
        have[first] -= 1
        shared -= have[first] < times[first]
    return best


class Matcher:
    """Finds the licences of texts among fixed templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        self.templates = [(name, word_pairs(normalised(text))) for name, text in templates]
        self.known = {pair: i for i, pair in enumerate({pair: 0 for _, pairs in self.templates for pair in pairs})}
        self.holds = np.zeros((len(self.templates), len(self.known)), bool)
        for held, (_, pairs) in zip(self.holds, self.templates):
            held[[self.known[pair] for pair in pairs]] = True
        self.times = [{self.known[pair]: n for pair, n in pairs.items()} for _, pairs in self.templates]
        # Dice is at most 2 * smaller / (both together), which bounds the sizes worth comparing.
        self.by_size: dict[int, list[tuple[str, Counter, int]]] = {}
        for name, pairs in self.templates:
            size = pairs.total()
            for other in range(1, int(size * (2 - min_dice) / min_dice) + 1):
                if 2 * min(size, other) >= min_dice * (size + other):
                    self.by_size.setdefault(other, []).append((name, pairs, size))

    def best(self, words: list[str]) -> tuple[float, str] | None:
        """The closest template of a passage, if it is close enough; ties go to the first name."""
        size = len(words) - 1
        near = self.by_size.get(size)
        if not near:
            return None
        shared = Counter(pair for pair in zip(words, words[1:]) if pair in self.known)
        scores = [(2 * (shared & pairs).total() / (size + other), name) for name, pairs, other in near] if shared else []
        score, name = min(scores, key=lambda s: (-s[0], s[1]), default=(0.0, ""))
        return (score, name) if score >= self.min_dice else None

    def stretches(self, words: list[str]) -> list[tuple[float, str]]:
        """Templates found at any place; where several overlap, the one that explains most of its place counts."""
        pairs = np.fromiter(map(self.known.get, zip(words, words[1:]), repeat(-1)), np.int64, max(0, len(words) - 1))
        places = np.flatnonzero(pairs >= 0)
        pairs, found = pairs[places], []
        for (name, template), held, times in zip(self.templates, self.holds, self.times):
            size = template.total()
            least = max(1, ceil(self.min_dice * size - 1e-9))
            if len(places) < least:
                continue
            own = held[pairs]
            at = places[own]
            if len(at) >= least and (at[least - 1 :] - at[: len(at) - least + 1] < size).any():
                found += [(2 * shared - size, start, start + size, shared / size, name) for start, shared in dense(at.tolist(), pairs[own].tolist(), times, size, least)]
        taken, kept = np.zeros(len(words), bool), []
        for _, start, end, score, name in sorted(found, key=lambda f: (-f[0], f[4])):
            if not taken[start:end].any():
                taken[start:end] = True
                kept.append((score, name))
        return kept

    def scan(self, text: str) -> list[tuple[float, str]]:
        """The best score of every licence found in a text, best first."""
        lines = [normalised(line) for line in text.split("\n")]
        passages, block = [*lines], []
        for words in [*lines, []]:
            if words:
                block.append(words)
            else:
                passages += [list(chain.from_iterable(block))] if len(block) > 1 else []
                block = []
        whole = list(chain.from_iterable(lines))
        found: dict[str, float] = {}
        for score, name in [*filter(None, map(self.best, [*passages, whole])), *self.stretches(whole)]:
            found[name] = max(score, found.get(name, 0.0))
        return sorted(((score, name) for name, score in found.items()), key=lambda s: (-s[0], s[1]))


def licences(text: str, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """The licences of a text column, best first, as an array of ``(score, name)``.

    NULL and texts without a licence have an empty array.
    """

    def work(texts: pa.Array) -> pa.Array:
        matcher = Matcher(templates, min_dice)
        rows = [[{"score": s, "name": n} for s, n in matcher.scan(text)] for text in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("score", pa.float64()), ("name", pa.string())])))

    return arrow_function(work, "array<struct<score:double,name:string>>")(F.coalesce(F.col(text), F.lit("")))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that every document comes closest to, its score, and all licences found."""
    docs = table(spark, tables, "documents").select("doc_id", licences("text").alias("found"))
    best = F.get("found", F.lit(0))
    return docs.select(
        "doc_id", best["name"].alias("licence"), best["score"].alias("score"), F.col("found.name").alias("licences")
    )
