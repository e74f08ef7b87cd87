import random
import textwrap

import pytest

from eventlens.llm import licenses as li


def names(text):
    return [(n["license"], text[n["start"] : n["end"]]) for n in li.find_notices(text)]


def test_every_notice_alone_and_inside_text():
    for name, notice in li.NOTICES:
        plain = notice.rstrip(".")
        assert names(notice) == [(name, plain)]
        assert names(f"Some words before it\n{notice}\nand after it") == [(name, plain)]
        assert [n for n, _ in names(f"Other words go here. {notice} More of them follow here.")] == [name]


def test_wording_decides():
    assert names("Licensed under the Apache License, Version 3.0.") != []
    assert li.find_notices("Licensed under the Apache License, Version 3.0.")[0]["differences"] > 0
    assert names("This work is licensed under the GNU General Public License, version 2.")[0][0] == "GPL-2.0"
    assert names("She has a licence to drive. The rights reserved a seat.") == []


def test_telling_words():
    found = lambda text: [n for n, _ in names(text)]
    assert found("This work is licensed under the GNU Lesser General Public License, version 3.") == ["LGPL-3.0"]
    assert found("This work is licensed under the GNU Affero General Public License, version 3.") == ["AGPL-3.0"]
    assert found("Licensed under the Apache License, Version 1.1.") == ["Apache-1.1"]
    assert found("Licensed under the Apache License, Version 7.0.") == ["Apache"]
    assert found("Licensed under CC BY-NC-SA 4.0.") == ["CC-BY-NC-SA-4.0"]
    assert found("Licensed under the Invented License.") == []
    assert found("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.") == ["MPL-2.0"]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_wrapped_headers(mark):
    for name, notice in li.NOTICES:
        for width in (25, 72):
            lines = textwrap.wrap("Copyright of the invented company. " + notice + " The program starts below.", width)
            assert [n for n, _ in names("\n".join(mark + line for line in lines))] == [name]


def test_several_notices_on_one_line():
    found = lambda text: [n for n, _ in names(text)]
    assert found("Licensed under the MIT License. Licensed under the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert found("All rights reserved. " + dict(li.NOTICES)["BSD-3-Clause"]) == ["proprietary", "BSD-3-Clause"]


def test_tags():
    found = lambda text: [n for n, _ in names(text)]
    assert names("# SPDX-License-Identifier: MIT\nimport this") == [("MIT", "SPDX-License-Identifier: MIT")]
    assert names("Licensed under GPL-3.0-or-later.") == [("GPL-3.0", "Licensed under GPL-3.0-or-later")]
    assert found("Apache License\n   Version 2.0, January 2004\n") == ["Apache-2.0"]


def changed_texts(n):
    """Invented texts of random words around one or two notices with a few words changed."""
    draw = random.Random(5)
    other = [f"{a}{b}" for a in ("lo", "mar", "ti", "sen", "ru") for b in ("ka", "den", "pi", "stor", "license")]
    for _ in range(n):
        text = draw.choices(other[:-1], k=draw.randrange(150))
        for _, notice in draw.sample(li.NOTICES, draw.choice([1, 1, 2])):
            words = notice.split()
            for _ in range(draw.randrange(len(words) // 4 + 1)):
                at = draw.randrange(len(words))
                words[at : at + draw.randrange(2)] = draw.choices(other, k=draw.randrange(2))
            at = draw.randrange(len(text) + 1)
            text[at:at] = words
        yield " ".join(text)


def test_compression_finds_what_comparing_with_all_notices_does():
    every = lambda block: li.known_notices()[1]
    texts = list(changed_texts(150))
    assert [li.find_notices(t) for t in texts] == [li.find_notices(t, every) for t in texts]


def test_nothing_is_found_without_compression(monkeypatch):
    monkeypatch.setattr(li.Packer, "size", lambda self, words: len(" ".join(words)))
    assert li.find_notices("Released under the MIT License.") == []


def test_several_and_odd_texts(spark):
    text = "Released under the MIT License.\nAll rights reserved.\n"
    assert [n for n, _ in names(text)] == ["MIT", "proprietary"]
    assert li.find_notices("licen" * 5_000) == []
    docs = spark.createDataFrame([(1, None, 1), (None, text, 1), (2, "", 1), (3, text, 1), (3, text, 1)], "doc_id long, text string, notices int")
    assert sorted((r.doc_id or 0, len(r.notices)) for r in li.license_notices(docs).collect()) == [(0, 2), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert li.license_notices(docs.limit(0)).count() == 0
