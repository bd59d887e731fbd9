"""License notices in documents, by MinHash bands over overlapping windows.

Licenses have several templates: the whole text, the header that files carry, and
short notices in their common wordings. Each is a set of word shingles. A text is
covered by windows twice as wide as the template that overlap by half, so one of
them holds any place of the notice whole. A window and a template that agree in
one band of their MinHash signatures are compared exactly, by how many of the
template's shingles the window contains. A template of a single shingle is looked
up directly.

A window with a complete notice shares more than a quarter of all shingles with
it, so one of 32 bands of one row agrees with probability above 0.9998.

Licenses quote and resemble each other. Words count for the template that has
most of them in common with the text, so a header of the LGPL is not one of the
GPL too, and a license that another one's text mentions is not reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.tasks import map_batches
from tracklake.llm.words import TextWords, mix

SHINGLE_WORDS = 5
BANDS = 32
#: Least share of a template's shingles in a window.
CONTAINMENT = 0.8
#: Shingles hashed at a time, which bounds the memory for a long text.
STRETCH = 1 << 16
#: Words at the start of a whole license text that name it; similar licenses differ in them.
TITLE_WORDS = 8
#: Buckets of the table that tells most signature values apart from those of templates.
BUCKET_BITS = 18

#: Notices by which texts state their license.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "mit": "Released under the MIT License.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
}

#: Headers of source files and first sentences of licenses.
HEADERS = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "bsl-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"],
    "ofl-1.1": ["Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, study, "
                "copy, merge, embed, modify, redistribute, and sell modified and unmodified copies of the Font Software"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
                   "specific language governing permissions and limitations under the License."],
    "mpl-1.1": ['The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
                "this file except in compliance with the License."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "agpl-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
}

#: License, name and version of the GNU licenses.
GNU = [
    ("gpl-1.0", "General Public License", "1"), ("gpl-2.0", "General Public License", "2"), ("gpl-3.0", "General Public License", "3"),
    ("lgpl-2.0", "Library General Public License", "2"), ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "3"), ("agpl-3.0", "Affero General Public License", "3"),
    ("gpl", "General Public License", ""), ("lgpl", "Lesser General Public License", ""), ("agpl", "Affero General Public License", "")]

#: Short and long names of the Creative Commons licenses.
CREATIVE_COMMONS = {
    "by": ["Attribution"],
    "by-sa": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "by-nd": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "by-nc": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "by-nc-sa": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "by-nc-nd": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Headers and short notices of the GNU licenses; a name without version stands for any."""
    for license, name, version in GNU:
        short = license.split("-")[0]
        if not version:
            yield from ((license, x) for x in (f"under the GNU {name}", f"under the terms of the GNU {name}", f"under the {short}"))
            continue
        for what in ("program", "library"):
            grant = f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}"
            for terms in (f"as published by the Free Software Foundation; either version {version} of the License, or (at your option) "
                          "any later version.", f"version {version} as published by the Free Software Foundation."):
                yield license, f"{grant} {terms}"
                yield license, (f"{grant} {terms} This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                                "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
                                f"GNU {name} for more details.")
        for number in {version, version if "." in version else f"{version}.0"}:
            for sign in ("version ", "v"):
                yield license, f"under the GNU {name} {sign}{number}"
                yield license, f"under the terms of the GNU {name} {sign}{number}"
            yield license, f"SPDX-License-Identifier: {short}-{number}"
            yield from ((license, f"under the {x}") for x in (f"{short} v{number}", f"{short}v{number} license", f"{short}-{number} license", f"{short} version {number}"))


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    """Short notices, addresses and first sentences of the Creative Commons licenses."""
    for short, names in CREATIVE_COMMONS.items():
        any_version = f"cc-{short}"
        yield from ((any_version, x) for x in (f"under CC {short}", f"under a CC {short}", f"under the CC {short}", f"the CC {short} license"))
        yield from ((any_version, f"Creative Commons {name} License") for name in names)
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license = f"{any_version}-{version}"
            yield from ((license, f"{x}CC {short} {version}") for x in ("", "under ", "under a ", "under the "))
            yield license, f"creativecommons.org/licenses/{short}/{version}"
            for name in names:
                yield license, f"Creative Commons {name} {version}"
                yield license, f"Creative Commons Legal Code {name} {version}"
    yield from (("cc0-1.0", x) for x in ("under CC0 1.0", "CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"))


#: Common wordings of short notices besides those in NOTICES.
WORDINGS = {
    "mit": ["under the MIT License", "under the terms of the MIT License", "under an MIT License", "under MIT License",
            "SPDX-License-Identifier: MIT"],
    "apache-2.0": ["under the Apache License 2.0", "under the Apache License, Version 2.0", "under the terms of the Apache License, Version 2.0",
                   "under the Apache 2.0 License", "under Apache 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "mpl-2.0": ["under the Mozilla Public License 2.0", "under the Mozilla Public License, Version 2.0", "under the MPL 2.0",
                "subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "bsd": ["under the BSD License", "under a BSD-style license", "under the terms of the BSD License", "under the BSD 2-Clause License",
            "under the BSD 3-Clause License", "under the 2-clause BSD License", "under the 3-clause BSD License",
            "under the New BSD License", "under the Simplified BSD License", "SPDX-License-Identifier: BSD-2-Clause",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "isc": ["under the ISC License", "SPDX-License-Identifier: ISC"],
}


class Template(NamedTuple):
    """A license's shingles of ``size`` words, and those of them that a text must have."""

    license: str
    size: int
    shingles: np.ndarray
    title: np.ndarray


def make_template(license: str, text: str, title_words: int = 0) -> Template:
    """The template of a notice, or of a whole license text whose first ``title_words`` name it."""
    words = _words(text)
    if not len(words):
        raise ValueError(f"notice {license} has no words")
    size = min(SHINGLE_WORDS, len(words))
    return Template(license, size, words.shingles(size), words.ngrams(size)[:max(title_words - size + 1, 0)])


def standard_templates() -> list[Template]:
    """Whole texts, headers and short notices of all licenses known here."""
    texts = [f for f in files("tracklake.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    whole = [make_template(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"), TITLE_WORDS) for f in sorted(texts, key=lambda f: f.name)]
    several = [(license, text) for group in (HEADERS, WORDINGS) for license, some in group.items() for text in some]
    notices = dict.fromkeys([*NOTICES.items(), *several, *_gnu_notices(), *_creative_commons_notices()])
    return whole + [make_template(*notice) for notice in notices]


def _words(text: str | None) -> TextWords:
    """Words without punctuation, so that a notice's signs don't matter."""
    return TextWords(text, lower=True, letters_only=True)


class SignatureTable:
    """Which templates have a value: most others are told apart by one look at a table of bits."""

    def __init__(self):
        self.owners: dict[int, list[int]] = {}
        self.buckets = np.zeros(1 << BUCKET_BITS, bool)

    def add(self, values: np.ndarray, template: int) -> None:
        for value in values.tolist():
            self.owners.setdefault(value, []).append(template)
        self.buckets[values >> np.uint64(64 - BUCKET_BITS)] = True

    def find(self, values: np.ndarray) -> set[tuple[int, int]]:
        """Template and column of each value that a template has."""
        at = np.flatnonzero(self.buckets[values >> np.uint64(64 - BUCKET_BITS)])
        columns = (at % values.shape[-1]).tolist() if len(at) else []
        return {(t, c) for v, c in zip(values.ravel()[at].tolist(), columns) for t in self.owners.get(v, ())}


class NoticeIndex:
    """Single shingles by their length, and MinHash signatures of longer templates by window width."""

    def __init__(self, templates: Iterable[Template]):
        self.factors = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
        self.templates = list(templates)
        self.single: dict[int, SignatureTable] = {}
        self.widths: dict[int, SignatureTable] = {}
        for i, t in enumerate(self.templates):
            if len(t.shingles) == 1:
                self.single.setdefault(t.size, SignatureTable()).add(t.shingles, i)
            else:
                width = 1 << (len(t.shingles) - 1).bit_length()
                self.widths.setdefault(width, SignatureTable()).add((t.shingles * self.factors[:, None]).min(1), i)

    def find(self, text: str | None) -> dict[str, tuple[float, int]]:
        """The notices in a text: containment and first word of the best place."""
        words, places = _words(text), []
        for size, table in self.single.items():
            places += [(size, i, 1.0, np.array([at])) for i, at in table.find(words.ngrams(size))]
        grams = words.ngrams(SHINGLE_WORDS)
        for start in range(0, len(grams) if self.widths else 0, STRETCH):
            blocks, wide = grams[start:start + STRETCH + 2 * max(self.widths)] * self.factors[:, None], 1
            for width in sorted(self.widths):  # minima of wider blocks come from those of narrower ones
                blocks = np.minimum.reduceat(blocks, np.arange(0, blocks.shape[1], width // wide), axis=1)
                wide = width
                windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
                for i, column in self.widths[width].find(windows):
                    places += self._verify(i, grams, start + column * width, 2 * width)
        return self._best(places, len(words))

    def _verify(self, i: int, grams: np.ndarray, at: int, width: int) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Words in common, template, containment and the places of the shingles, if the window has enough of them.

        A window can hold several copies, or similar notices: each stretch hardly longer than the template is a place.
        """
        template, window = self.templates[i], grams[at:at + width]
        n, inside = len(template.shingles), np.flatnonzero(np.isin(window, template.shingles))
        found = np.unique(window[inside])
        share = len(found) / n
        if share < CONTAINMENT or not np.isin(template.title, found).all():
            return
        best = True
        while len(inside):
            ends = np.searchsorted(inside, inside + n + n // 4)
            first = int((ends - np.arange(len(inside))).argmax())
            stretch = inside[first:ends[first]]
            common = len(np.unique(window[stretch]))
            if not best and common < CONTAINMENT * n:
                return
            yield common + template.size - 1, i, share, at + stretch
            best, inside = False, np.delete(inside, slice(first, ends[first]))

    def _best(self, places: list[tuple[int, int, float, np.ndarray]], n_words: int) -> dict[str, tuple[float, int]]:
        """Each license's best place among those whose words mostly belong to no longer match of another license."""
        found: dict[str, tuple[float, int]] = {}
        numbers: dict[str, int] = {}
        taken = np.zeros(n_words if places else 0, np.int32)
        for _, i, share, at in sorted(places, key=lambda p: (-p[0], -p[2], p[3][0], p[1])):
            template = self.templates[i]
            number = numbers.setdefault(template.license, len(numbers) + 1)
            covered = np.unique(at[:, None] + np.arange(template.size))
            owner = taken[covered]
            if 2 * np.count_nonzero((owner != 0) & (owner != number)) >= len(covered):
                continue
            taken[covered[owner == 0]] = number
            best = found.get(template.license)
            if best is None or (share, -at[0]) > (best[0], -best[1]):
                found[template.license] = share, int(at[0])
        return found


def find_notices(df: DataFrame, notices: dict[str, str] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, license, containment and first_word of each notice that a text holds.

    One row for each text and license, whatever repeats; of equally good places
    the first. A text that is null or has no notice has no row. ``notices`` are
    texts by license, to look for instead of the standard ones.
    """
    index = NoticeIndex([make_template(*n) for n in notices.items()] if notices else standard_templates())

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = [(k, name, share, at) for k, t in zip(b["key"], b["text"]) for name, (share, at) in sorted(index.find(t).items())]
            yield dict(zip([key, "license", "containment", "first_word"], zip(*rows) if rows else [[]] * 4))

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"`{key}` {dict(rows.dtypes)['key']}, license string, containment double, first_word long")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """License notices of all documents."""
    return find_notices(spark.read.parquet(f"{root}/documents.parquet"))
