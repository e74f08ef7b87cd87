"""Small hand-built cases for the pattern, window, parsing and line-count rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.functions.parsing import accepted_behaviors, parse_behavior
from eventlens.plans.hot_items import item_counts, rank_items, render_reports
from eventlens.plans.lines import line_counts
from eventlens.plans.logins import alerts_of, bursts_of, fail_sequences

# Made up for the test: failures of two users, three of one within two seconds.
LOGINS = [(7, 100), (7, 101), (7, 102), (4, 103), (7, 105), (4, 107), (7, 109), (4, 110)]


def _fails(spark, rows):
    """rows: (user_id, status, ts_s) in arrival order; line_id is the arrival position."""
    data = [(i, u, st, t) for i, (u, st, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "line_id long, user_id long, status string, ts_s long")
    return df.where(F.col("status") == "fail")


def _alert_seconds(spark, rows, bound=3):
    alerts = alerts_of(bursts_of(fail_sequences(_fails(spark, rows)), bound))
    return sorted(r.ts_s for r in alerts.collect())


def test_one_burst_gives_two_alerts(spark):
    rows = [(u, "fail", t) for u, t in LOGINS]
    alerts = alerts_of(bursts_of(fail_sequences(_fails(spark, rows))))
    assert sorted(r.message for r in alerts.collect()) == ["7有风险 时间戳：101", "7有风险 时间戳：102"]


@pytest.mark.parametrize("events,expected", [
    ("f0 s1 f1 f2", [1, 2]),          # a success does not reset the run
    ("f0 f1 f2 f3", [1, 2, 2, 3]),    # overlapping matches repeat alerts
    ("f0 f0 f0 f0", [0, 0, 0, 0]),    # failures are never skipped: two matches
    ("f0 f1 f3", []),                 # the bound is strict
    ("f0 f1", []),                    # too few
    ("f2 f0 f1", [1, 2]),             # arrival disorder is ordered by event time
])
def test_pattern_cases(spark, events, expected):
    rows = [(7, "fail" if e[0] == "f" else "success", int(e[1:])) for e in events.split()]
    assert _alert_seconds(spark, rows) == expected


def test_hot_user_chunks_match_plain_lead(spark):
    """One user with thousands of failures across many chunks gives the same runs as a
    single ordered list."""
    ts = [i // 3 * 2 for i in range(3000)]
    rows = [(1, "fail", t) for t in ts] + [(2, "fail", t * 7) for t in range(50)]
    seq = fail_sequences(_fails(spark, rows)).collect()
    assert len(seq) == (3000 - 2) + (50 - 2)
    by_user = {}
    for r in seq:
        by_user.setdefault(r.user_id, []).append((r.t1, r.line_id1, r.t2, r.line_id2, r.t3, r.line_id3))
    order = sorted((t, i) for i, t in enumerate(ts))
    want = [(order[k][0], order[k][1], order[k + 1][0], order[k + 1][1], order[k + 2][0], order[k + 2][1])
            for k in range(len(order) - 2)]
    assert sorted(by_user[1]) == want


B = 1511654400  # 2017-11-26 00:00:00 UTC

# made up for the test: user, item, category, behaviour, seconds after B
BEHAVIOR_FIXTURE = [
    (1, 10, 1, "pv", 0), (1, 10, 1, "pv", 10), (2, 20, 1, "pv", 20), (3, 30, 2, "pv", 30),
    (4, 40, 2, "pv", 40), (5, 50, 3, "pv", 50), (6, 60, 3, "pv", 60), (6, 60, 3, "buy", 70),
    (7, 10, 1, "pv", 299), (8, 20, 1, "pv", 300),
]


def test_sliding_top5_fixture(spark):
    df = spark.createDataFrame(
        [(u, i, c, b, B + s) for u, i, c, b, s in BEHAVIOR_FIXTURE],
        "user_id long, item_id long, category_id long, behavior string, ts_s long",
    ).where(F.col("behavior") == "pv")
    ranked = rank_items(item_counts(df))
    rows = ranked.collect()
    assert len(rows) == 61
    by_end = {}
    for r in rows:
        by_end.setdefault(r.window_end_ms // 1000 - B, []).append((r.rnk, r.item_id, r.cnt))
    assert len(by_end) == 13
    assert sorted(by_end[300]) == [(1, 10, 3), (2, 20, 1), (3, 30, 1), (4, 40, 1), (5, 50, 1)]
    for end in range(600, 3601, 300):
        assert sorted(by_end[end]) == [(1, 10, 3), (2, 20, 2), (3, 30, 1), (4, 40, 1), (5, 50, 1)]
    assert by_end[3900] == [(1, 20, 1)]
    report = render_reports(ranked).where(F.col("window_end_ms") == (B + 3900) * 1000).first().report
    assert report == "======2017-11-26 01:05:00.0======\n商品编号：20\n点击量：1\n"


@pytest.mark.parametrize("value,reason", [
    ("1,2,3,pv,4,extra", None),       # extra fields are ignored
    ("+1,2,3,pv,4", None),            # a leading plus is a number
    ("1,2,3,,4", None),               # an empty behaviour is kept
    ('1,2,3,"pv",4', None),           # quotes are kept
    ("1,2,3,pv,4,,,", None),          # trailing empty fields are dropped
    ("1,2,3,pv,4,\r", None),          # a carriage-return field after the time is ignored
    ("1, 2,3,pv,4", "bad_number"),    # no spaces inside numbers
    ("1,2,3,pv,4\r", "bad_number"),   # no carriage return inside numbers
    ("1,2,3,pv,", "too_few_fields"),  # missing time
    ("x,2,3,pv,4", "bad_number"),
    ("1,2,3,pv,99999999999999999999", "bad_number"),  # beyond 64 bits
    ("1,2,3,pv,4.0", "bad_number"),
    ("1,2,3", "too_few_fields"),
    ("user_id,item_id,category_id,behavior,ts_s", "bad_number"),  # a header line
    ("", "too_few_fields"),
    (None, "null"),
])
def test_strict_parse(spark, value, reason):
    df = spark.createDataFrame([(value,)], "value string")
    got = parse_behavior(df, []).first()
    assert got.reason == reason
    accepted = accepted_behaviors(df, []).collect()
    assert len(accepted) == (1 if reason is None else 0)
    if reason is None:
        assert got.behavior == value.split(",")[3]


def test_whole_line_keys(spark):
    lines = ["oak", "elm", "oak", "a b", "a", "A", "a,b", "", "tavo\r", " tavo"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.cnt for r in line_counts(df).collect()}
    assert got == {"oak": 2, "elm": 1, "a b": 1, "a": 1, "A": 1, "a,b": 1, "": 1, "tavo\r": 1, " tavo": 1}


def test_text_jobs_write_new_folders(spark, sf0001, tmp_path):
    from eventlens.plans.hot_items import hot_items_report, run_hot_items_report
    from eventlens.plans.lines import run_line_count

    out = str(tmp_path / "reports")
    written = run_hot_items_report(spark, sf0001, out).collect()
    text = "\n".join(r.value for r in written) + "\n"
    assert all(r.report.strip() in text for r in hot_items_report(spark, sf0001).collect())
    counts = run_line_count(spark, sf0001, str(tmp_path / "lines"))
    texts = spark.read.option("lineSep", "\n").text(str(tmp_path / "lines")).collect()
    assert len(texts) == counts.count()
    with pytest.raises(Exception):
        run_line_count(spark, sf0001, str(tmp_path / "lines"))
