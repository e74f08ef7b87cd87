"""Text renderings of results: ranking reports, count labels, alert messages, (key,count) lines.

The literal texts below are output formats that downstream consumers parse, so they are
kept exactly; the colons are full-width (U+FF1A).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.timecols import utc_text

# Ranking report: a header line with the window end, then two lines per ranked item
# ("item id", "clicks").
REPORT_HEADER_MARK = "======"
REPORT_ITEM_LABEL = "商品编号："
REPORT_COUNT_LABEL = "点击量："

# Count label of one item in one window ("id", "times").
COUNT_LABEL_ID = "编号："
COUNT_LABEL_TIMES = " 次数："

# Login-risk alert ("<user> at risk, timestamp: <seconds>").
ALERT_AT_RISK = "有风险 时间戳："


def report_header(window_end_s: Column) -> Column:
    """``======yyyy-MM-dd HH:mm:ss.0======\\n`` for the (exclusive) window end, in UTC."""
    return F.concat(
        F.lit(REPORT_HEADER_MARK),
        utc_text(window_end_s),
        F.lit(".0" + REPORT_HEADER_MARK + "\n"),
    )


def report_entry(item_id: Column, cnt: Column) -> Column:
    return F.concat(
        F.lit(REPORT_ITEM_LABEL), item_id.cast("string"), F.lit("\n"),
        F.lit(REPORT_COUNT_LABEL), cnt.cast("string"), F.lit("\n"),
    )


def report_body(ranked: Column) -> Column:
    """Join an array of struct(rnk, item_id, cnt) into the report body, in rank order."""
    ordered = F.array_sort(ranked)
    return F.array_join(F.transform(ordered, lambda e: report_entry(e["item_id"], e["cnt"])), "")


def count_label(item_id: Column, cnt: Column) -> Column:
    return F.concat(
        F.lit(COUNT_LABEL_ID), item_id.cast("string"), F.lit(COUNT_LABEL_TIMES), cnt.cast("string")
    )


def alert_message(user_id: Column, ts_s: Column) -> Column:
    return F.concat(user_id.cast("string"), F.lit(ALERT_AT_RISK), ts_s.cast("string"))


def key_count_line(key: Column, cnt: Column) -> Column:
    """``(key,count)``: the printed form of a grouped count."""
    return F.concat(F.lit("("), key, F.lit(","), cnt.cast("string"), F.lit(")"))
