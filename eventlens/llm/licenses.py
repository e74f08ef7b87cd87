"""Find licence notices in texts by conditional compression, and confirm them by their wording.

Each block of words around one that notices use is compressed alone and with every known
notice as raw zstandard dictionary.  The notices that save a part of their own length are the
candidates; they are compared with the block word by word, whatever line breaks and comment
marks stand between.  A notice is confirmed if its differences are at most a fifth of its
words and none is in a word that tells licences apart, such as "Lesser".  With another version
than all known ones, the licence is reported without a version.  Of notices that overlap, the
one with most words in common is reported, then the one that saves most.  A null or empty text
has no notices.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text import map_texts, read

# Wordings of common notices, by SPDX identifier where there is one.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work and dedicated it to the public domain."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely."),
    ("proprietary", "All rights reserved."),
]
# Names of licences that texts are put "under".
GNU = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Zlib", "the zlib License"),
    ("Unlicense", "the Unlicense"),
    ("BSD", "the BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache", "the Apache License"),
    ("LGPL-2.0", "the GNU Library General Public License, version 2"),
    *((f"Apache-{v}", f"the Apache License, Version {v}") for v in ("1.1", "2.0")),
    *((f"MPL-{v}", f"the Mozilla Public License, Version {v}") for v in ("1.1", "2.0")),
    *((f"EPL-{v}", f"the Eclipse Public License, Version {v}") for v in ("1.0", "2.0")),
    *((short, f"the {name}") for short, (name, _) in GNU.items()),
    *((f"{short}-{v}", f"the {name}, version {v}") for short, (name, versions) in GNU.items() for v in versions),
]
NOTICES += [(short, f"{under} {name}.") for short, name in NAMES for under in ("Licensed under", "Licensed under the terms of", "This work is licensed under")]
for _short, (_name, _versions) in GNU.items():
    for _v in _versions:
        _start = f"You can redistribute it and/or modify it under the terms of the {_name} as published by the Free Software Foundation"
        NOTICES += [(f"{_short}-{_v}", f"{_start}, either version {_v} of the License, or (at your option) any later version."), (f"{_short}-{_v}", f"{_start}, version {_v}.")]
CREATIVE = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _name = "-".join(CREATIVE[k] for k in _kind.split("-"))
    for _v in ("3.0", "4.0"):
        _last = "International" if _v == "4.0" else "Unported"
        NOTICES += [(f"CC-{_kind}-{_v}", f"Licensed under CC {_kind} {_v}."), (f"CC-{_kind}-{_v}", f"This work is licensed under a Creative Commons {_name} {_v} {_last} License.")]
# Identifiers that texts are tagged with.
TAGS = [(tag, tag) for tag in ("MIT", "ISC", "Zlib", "Unlicense", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "EPL-2.0", "BSL-1.0", "CC0-1.0")]
TAGS += [(f"{short}-{v}", f"{short}-{v}{which}") for short, (_, versions) in GNU.items() for v in versions for which in ("", "-only", "-or-later")]
NOTICES += [(short, f"{start} {tag}.") for short, tag in TAGS for start in ("SPDX-License-Identifier:", "Licensed under")]
# Words that tell licences apart: they are never missing from a notice or put between its words.
TELLING = frozenset(
    "mit isc zlib unlicense bsd bsl apache gnu gpl lgpl agpl mpl epl general lesser library affero mozilla eclipse boost creative cc cc0 nc sa nd noncommercial sharealike noderivatives noderivs unencumbered".split()
)
# Each notice has a word with one of these in it.
MARK = re.compile("licen|reserved|domain|permission|redistribut")
WORD = re.compile(r"[^\W_]+(?:[.+][^\W_]+)*")
VERSION = re.compile(r"-[0-9].*")
# Differences allowed for each word of a notice.
ALLOWED = 0.2
# Part of its own length that a notice saves of a block if it may stand there.
SAVES = 0.25
# Letters that aren't part of a repeat are stored as they are: a saving is then the length of what
# block and notice share, and doesn't depend on how well the rest of the block compresses.
PACKING = zstandard.ZstdCompressionParameters.from_level(
    1, strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, write_content_size=False, write_dict_id=False
)


def _word(text: str) -> str:
    return text.lower().removesuffix(".0")


def _words(text: str) -> list[str]:
    return [_word(w) for w in WORD.findall(text)]


def _cost(word: str) -> float:
    return math.inf if word in TELLING else 1


class Packer:
    """Compresses words, with those of a notice as dictionary if there is one."""

    def __init__(self, notice: list[str] = ()):
        how = {}
        if notice:
            how["dict_data"] = zstandard.ZstdCompressionDict(" ".join(notice).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how["dict_data"].precompute_compress(compression_params=PACKING)
        self.compress = zstandard.ZstdCompressor(compression_params=PACKING, **how).compress

    def size(self, words: list[str]) -> int:
        return len(self.compress(" ".join(words).encode()))


@dataclass
class Notice:
    name: str
    words: list[str]
    packer: Packer

    def __post_init__(self):
        self.least = SAVES * len(" ".join(self.words))


@lru_cache(1)
def known_notices() -> tuple[Packer, list[Notice]]:
    """What compresses without a notice, and all notices."""
    return Packer(), [Notice(name, words, Packer(words)) for name, words in ((name, _words(notice)) for name, notice in NOTICES)]


def candidates(block: list[str]) -> list[Notice]:
    """Notices that may stand in a block of words, because they help to compress it."""
    plain, notices = known_notices()
    size = plain.size(block)
    return [n for n in notices if size - n.packer.size(block) >= n.least]


def alignments(notice: list[str], words: list[str], most: float) -> Iterator[tuple[int, int, int]]:
    """Parts of ``words`` that hold a notice with at most so many words missing or put between
    its own: the differences, the start and the end."""
    # For each beginning of the notice, the fewest differences of a part that ends here, and
    # its start, negative so that the shortest part is the least.
    column = [(sum(map(_cost, notice[:n])), 0) for n in range(len(notice) + 1)]
    costs = [_cost(w) for w in notice]
    for at, word in enumerate(words):
        cost = _cost(word)
        above, column[0] = column[0], (0, -at - 1)
        for n, own in enumerate(notice, 1):
            wrong, start = column[n]
            best = min((wrong + cost, start), (column[n - 1][0] + costs[n - 1], column[n - 1][1]))
            if own == word:
                best = min(best, above)
            above, column[n] = column[n], best
        wrong, start = column[-1]
        if wrong <= most:
            yield wrong, -start, at + 1


def _blocks(words: list[str]) -> Iterator[tuple[int, int]]:
    """Parts of a text, as far around each mark as the longest notice can reach.  Marks that
    are near each other share a block, and blocks can overlap."""
    reach = int(max(len(n.words) for n in known_notices()[1]) * (1 + ALLOWED)) + 1
    near: list[int] = []
    for at in (n for n, word in enumerate(words) if MARK.search(word)):
        if near and at - near[0] > reach:
            yield max(near[0] - reach, 0), near[-1] + reach
            near = []
        near.append(at)
    if near:
        yield max(near[0] - reach, 0), near[-1] + reach


def find_notices(text: str, choose: Callable[[list[str]], list[Notice]] = candidates) -> list[dict]:
    """Notices of one text in their order; ``start`` and ``end`` count code points.  ``choose``
    names the notices that are compared with a block."""
    if not MARK.search(text.lower()):
        return []
    places = list(WORD.finditer(text))
    words = [_word(m[0]) for m in places]
    plain = known_notices()[0]
    found = []
    for low, high in _blocks(words):
        block = words[low:high]
        present = set(block)
        for notice in choose(block):
            most = ALLOWED * len(notice.words)
            if sum(_cost(w) for w in notice.words if w not in present) > most:
                continue
            for wrong, start, end in alignments(notice.words, block, most):
                part = block[start:end]
                same = all(w in part for w in notice.words if w[0].isdigit())
                saved = round(1 - notice.packer.size(part) / plain.size(part), 3)
                found.append((wrong - len(notice.words), wrong, -saved, low + start, low + end, notice.name if same else VERSION.sub("", notice.name)))
    taken, notices = set(), []
    for _, wrong, saved, start, end, name in sorted(found):
        if taken.isdisjoint(range(start, end)):
            taken.update(range(start, end))
            notices.append({"license": name, "start": places[start].start(), "end": places[end - 1].end(), "saved": -saved, "differences": wrong})
    return sorted(notices, key=lambda n: n["start"])


NOTICE = "struct<license: string, start: int, end: int, saved: double, differences: int>"
NOTICE_ARROW = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.float64()), ("differences", pa.int32())])


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and its ``notices``, one row for each row of ``docs``."""
    return map_texts(docs, lambda texts: {"notices": pa.array(map(find_notices, texts), pa.list_(NOTICE_ARROW))}, f"notices array<{NOTICE}>", key, text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each licence notice in a document."""
    return license_notices(read(spark, data_dir, "documents")).select("doc_id", F.inline("notices"))
