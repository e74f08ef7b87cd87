"""Repeated runs in small made-up texts."""

import random
import re

import pytest

from eventlens.llm import line_dedup as d

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll lagoon marsh".split()


def sentences(seed, n, size=10):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=size)).capitalize() + ". " for _ in range(n)]


def cleaned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = d.without_repeated_lines(docs)
    assert found.columns == docs.columns
    return {r.doc_id: r.text for r in found.collect()}


@pytest.mark.parametrize("size", [3, 8, 25])
def test_passage_inside_other_text(spark, size):
    shared = "".join(sentences(0, 60 // size + 2, size))
    rows = [(i, "".join(sentences(10 * i + 1, 4)) + shared + "".join(sentences(10 * i + 2, 4))) for i in range(6)]
    found = cleaned(spark, rows)
    assert found[0] == rows[0][1]
    for i in range(1, 6):
        assert found[i] == rows[i][1].replace(shared, "")


def test_short_repeats_and_first_copies_stay(spark):
    line = "All rights reserved by the invented company.\n"
    rows = [(i, line + "".join(sentences(i, 5)) + line) for i in range(5)]
    assert cleaned(spark, rows) == dict(rows)


def test_copies_and_repeats_in_one_text(spark):
    text, block = "".join(sentences(1, 12)), "".join(sentences(2, 6))
    found = cleaned(spark, [(1, text), (2, text), (3, "Start here.\n" + block + "Between. " + block + "End.")])
    assert found == {1: text, 2: "", 3: "Start here.\n" + block + "Between. End."}


def test_long_line(spark):
    line = sentences(3, 1, 60)[0]
    found = cleaned(spark, [(1, "A. " + line + "B."), (2, "C.\n" + line + "D.")])
    assert found == {1: "A. " + line + "B.", 2: "C.\nD."}


@pytest.mark.parametrize("shape", [(60,), (40, 4), (4, 40), (18, 18)])
def test_few_lines_between_others(spark, shape):
    shared = "".join(sentences(size, 1, size)[0] for size in shape)
    around = [("".join(sentences(100 + i, 2, 30)), "".join(sentences(200 + i, 2, 30))) for i in range(12)]
    found = cleaned(spark, [(i, before + shared + after) for i, (before, after) in enumerate(around)])
    assert found == {i: before + (shared if i == 0 else "") + after for i, (before, after) in enumerate(around)}


@pytest.mark.parametrize("end", ["\n", "\n\n", "\r\n \n"])
def test_short_lines(spark, end):
    draw = random.Random(5)
    menu = "".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) + end for _ in range(45))
    sentence = sentences(6, 1, 14)[0]
    rows = [(i, "".join(sentences(10 * i + 1, 2)) + sentence + menu + "".join(sentences(10 * i + 2, 2))) for i in range(4)]
    found = cleaned(spark, rows)
    assert found == {i: text if i == 0 else text.replace(sentence + menu, "") for i, text in rows}


def test_odd_rows(spark):
    text = "".join(sentences(4, 8))
    rows = [(None, text, 1), (3, text, 1), (3, text, 1), (4, None, 1), (4, "", None), (5, "\n\n. ! ?", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    found = sorted(((r.doc_id or 0, r.text is None, r.text or "") for r in d.without_repeated_lines(docs).collect()))
    assert found == [(0, False, ""), (3, False, text), (3, False, text), (4, False, ""), (4, True, ""), (5, False, "\n\n. ! ?")]
    assert d.without_repeated_lines(docs.limit(0)).count() == 0


def plain(rows):
    """Compares every line of every text with all earlier ones."""
    seen, left = [], {}
    for key, text in sorted(rows):
        lines = re.split(r"(?:(?<=\n)|(?<=[.!?]\s))(?!\s*?\n)", text)
        hidden = set()
        for other in [*seen, lines]:
            for shift in range(-len(other), len(lines)):
                if other is lines and shift <= 0:
                    continue
                run = []
                for at in range(len(lines) + 1):
                    if at < len(lines) and 0 <= at - shift < len(other) and lines[at].strip() == other[at - shift].strip():
                        run.append(at)
                        continue
                    if sum(len(lines[i].strip()) for i in run) >= d.LEAST_CHARACTERS:
                        hidden |= set(run)
                    run = []
        seen.append(lines)
        left[key] = "".join(line for at, line in enumerate(lines) if at not in hidden)
    return left


@pytest.mark.parametrize("cut", [0.3, 0])
def test_against_comparing_all_lines(spark, cut):
    """Passages of one to nine lines in random places of random texts, and some passages cut."""
    draw = random.Random(11)
    passages = [[sentences(1000 + 10 * p + i, 1, draw.choice([2, 5, 9, 30]))[0] for i in range(draw.randint(1, 9))] for p in range(12)]
    rows = []
    for key in range(60):
        text = ""
        for part in range(draw.randint(1, 5)):
            text += "".join(sentences(100_000 + 10 * key + part, draw.randint(1, 3)))
            passage = draw.choice(passages)
            start = draw.randrange(len(passage)) if draw.random() < cut else 0
            text += "".join(passage[start:])
        rows.append((key, text))
    wanted = plain(rows)
    assert cleaned(spark, rows) == wanted
    assert sum(wanted[key] != text for key, text in rows) > 30


def test_whole_run_is_neither_in_the_first_nor_in_the_last_text(spark):
    """Every other text has all of a passage; those in between, and the first, have two thirds."""
    rows = []
    for p in range(6):
        lines = sentences(70 + p, 3, 10)
        assert len("".join(lines[:2])) < d.LEAST_CHARACTERS < len("".join(lines)) - 3
        for _ in range(8):
            i = len(rows)
            rows.append((i, "".join(sentences(600 + i, 2)) + "".join(lines[: 2 + i % 2]) + "".join(sentences(700 + i, 2))))
    assert cleaned(spark, rows) == plain(rows)


def test_no_earlier_text_has_the_whole_run(spark):
    a, b, c, e = ("".join(sentences(20 + i, 1, 11)) for i in range(4))
    around = lambda i, text: "".join(sentences(300 + i, 2)) + text + "".join(sentences(400 + i, 2))
    rows = [(i, around(i, text)) for i, text in enumerate([a + b, b + c, c + e, a + b + c + e])]
    assert len(a + b) < d.LEAST_CHARACTERS < len(a + b + c + e)
    assert cleaned(spark, rows) == dict(rows)


@pytest.mark.parametrize("key", [None, 7])
def test_different_rows_with_one_id(spark, key):
    shared = "".join(sentences(8, 6))
    rows = [(key, shared + "".join(sentences(500 + i, 3))) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r.text for r in d.without_repeated_lines(docs).collect()]
    assert sorted(shared in text for text in left) == [False, False, True]


def test_very_long_text(spark):
    text = "".join(sentences(9, 10_000, 6))
    assert cleaned(spark, [(1, text), (2, "First. " + text + "Last.")]) == {1: text, 2: "First. Last."}


def test_only_passages_with_a_common_hash_are_compared(spark):
    """Two long made-up texts share three lines, so only the passages there can occur twice."""
    shared = "".join(sentences(30, 3, 10))
    rows = [(i, "".join(sentences(800 + i, 100)) + shared + "".join(sentences(900 + i, 100))) for i in range(2)]
    lines = d._lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", d.LEAST_CHARACTERS)
    found = d._passages(lines.join(d._shared(lines), "row")).collect()
    assert len(found) == 2 and all(1 <= len(r.passages) <= 6 for r in found)
    assert cleaned(spark, rows) == {0: rows[0][1], 1: rows[1][1].replace(shared, "")}
