"""Repairs against a search over all edits, and odd rows."""

import hashlib
import random
import re
from heapq import heappop, heappush

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import conversation_repair as c

WELL_FORMED = re.compile("(s?(ua)+)?")
PREFIX = re.compile("(s?(ua)*u?)?")


def plain_audit(turns):
    """Cost and edits of the cheapest repair: tries all edits in order of cost, then of letters."""
    waiting = [(0, "", 0, "")]
    seen = set()
    while waiting:
        cost, audit, place, roles = heappop(waiting)
        if place == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, audit
        if (audit, place, roles) in seen:
            continue
        seen.add((audit, place, roles))

        def go(more, letter, step, role):
            if PREFIX.fullmatch(roles + role):
                heappush(waiting, (cost + more, audit + letter, place + step, roles + role))

        if len(audit) < 2 * len(turns) + 3:
            go(2, "I", 0, "u")
            go(2, "I", 0, "a")
        if place < len(turns):
            role, fault = turns[place]
            go(3, "D", 1, "")
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role:
                    go(extra, "K", 1, role)
                go(2 + extra, "R", 1, "u")
                go(2 + extra, "R", 1, "a")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suat"), st.sampled_from([None, None, None, "blank", "truncated"])), max_size=6))
def test_cheapest_edits(turns):
    done = list(c.edits({"role": r, "fault": f} for r, f in turns))
    assert (sum(e.cost for e in done), "".join(e.kind for e in done)) == plain_audit(turns)
    assert WELL_FORMED.fullmatch("".join(e.role[0] for e in done if e.kind != "D"))


def test_long_conversations_are_given_out_in_pieces(monkeypatch):
    draw = random.Random(3)
    turns = [{"role": draw.choice("uuaas"), "fault": draw.choice([None] * 9 + ["truncated"])} for _ in range(3000)]
    whole = [(e.kind, e.role) for e in c.edits(turns)]
    monkeypatch.setattr(c, "SETTLE_EVERY", 10**9)
    assert whole == [(e.kind, e.role) for e in c.edits(turns)]
    monkeypatch.setattr(c, "SETTLE_EVERY", 7)
    found = c.edits(dict(t) for t in turns)
    assert [next(found).kind for _ in range(20)] == [kind for kind, _ in whole[:20]]


def test_reports(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello.", "x"), (1, 2, "assistant", "Hello!", "x"),
        (2, 5, "assistant", "Well", "x"), (2, 2, "user", "How?", "x"), (2, 3, "user", "How?", "x"), (2, None, "user", " \t", "x"),
        (3, 1, None, "Who?", "x"), (3, 1, "user", None, "x"), (3, 1, "user", None, "x"),
        (None, 1, "user", "Lost.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string")
    wanted = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (4,)], "conv_id int")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r[0]: tuple(r[1:]) for r in c.reports(turns, wanted).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello.\nassistant:Hello!")),
        2: (1, 1, 1, 1, 2, 7, "DKDK", sha("user:How?\nassistant:Well")),
        3: (0, 2, 0, 0, 2, 9, "DDD", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Lost.\nassistant:")),
    }
    assert c.reports(turns.limit(0), wanted).count() == 5
    assert c.repairs(turns.limit(0)).count() == 0
    edits = c.repairs(turns).where("conv_id is null").orderBy("place").collect()
    assert [(e.edit, e.role, e.text, e.new_role) for e in edits] == [("K", "user", "Lost.", "user"), ("I", None, "", "assistant")]
