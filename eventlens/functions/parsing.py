"""Strict parsing of the CSV records carried by the feed and the login log.

The rules follow Java's ``String.split(",")`` and ``Long.parseLong``:

* the value is split on ``,`` and trailing empty fields are dropped (inner ones stay);
* a numeric field is an optional ``+`` or ``-`` followed by ASCII digits only, inside the
  signed 64-bit range - no spaces, no carriage return, no decimal point;
* text fields are kept byte for byte;
* fields past the last one used are ignored.

Everything is a built-in expression, so parsing stays inside whole-stage codegen.  The
parse runs in three projections - split once, type each field once, then judge - so no
field is split or checked twice per record; every output column depends on the verdict,
so column pruning can never skip the validation of a field that is not selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A whole-field match: \A and \z rather than ^ and $, because Java's $ also matches in
# front of a final line terminator and would accept "4\r".
NUMBER_PATTERN = r"\A[+-]?[0-9]+\z"

REASON_NULL = "null"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"

BEHAVIOR_LAYOUT = [
    ("user_id", "long"),
    ("item_id", "long"),
    ("category_id", "long"),
    ("behavior", "text"),
    ("ts_s", "long"),
]

LOGIN_LAYOUT = [
    ("user_id", "long"),
    ("ip", "text"),
    ("status", "text"),
    ("ts_s", "long"),
]


def csv_fields(value: Column) -> Column:
    """Split on commas, dropping trailing empty fields like Java's ``split``."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def strict_long(field: Column) -> Column:
    """The field as a bigint, or null unless it is a strict 64-bit decimal integer."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("bigint"))


def _judged(df: DataFrame, value_col: str, layout: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    split = df.select(*keep, F.col(value_col).isNull().alias("_null"), csv_fields(F.col(value_col)).alias("_parts"))
    typed = split.select(
        *keep, "_null", F.size("_parts").alias("_n"),
        *[
            (strict_long(F.get(F.col("_parts"), i)) if kind == "long" else F.get(F.col("_parts"), i)).alias(name)
            for i, (name, kind) in enumerate(layout)
        ],
    )
    numbers_ok = F.lit(True)
    for name, kind in layout:
        if kind == "long":
            numbers_ok = numbers_ok & F.col(name).isNotNull()
    reason = (
        F.when(F.col("_null"), F.lit(REASON_NULL))
        .when(F.col("_n") < len(layout), F.lit(REASON_TOO_FEW_FIELDS))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
    )
    return typed.select(*keep, *[name for name, _ in layout], reason.alias("reason"))


def parse_csv(df: DataFrame, value_col: str, layout: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``reason`` (null when accepted) and the typed ``layout`` fields
    (null unless accepted)."""
    judged = _judged(df, value_col, layout, keep)
    return judged.select(
        *keep, "reason", *[F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name, _ in layout]
    )


def accepted_csv(df: DataFrame, value_col: str, layout: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Only the accepted records: ``keep`` columns plus the typed ``layout`` fields.

    Accepted rows leave through a zero-or-one element ``inline`` rather than a filter on
    the verdict: the optimizer would push such a filter below the parse and evaluate the
    whole parse twice per record.
    """
    judged = _judged(df, value_col, layout, keep)
    fields = [*keep, *[name for name, _ in layout]]
    one = F.array(F.struct(*[F.col(c) for c in fields]))
    return judged.select(F.inline(F.when(F.col("reason").isNull(), one)))


def parse_behavior(df: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """``user_id,item_id,category_id,behavior,ts_s`` -> reason, user_id, ..., ts_s."""
    return parse_csv(df, value_col, BEHAVIOR_LAYOUT, keep)


def parse_login(df: DataFrame, keep: list[str], value_col: str = "line") -> DataFrame:
    """``user_id,ip,status,ts_s`` -> reason, user_id, ip, status, ts_s."""
    return parse_csv(df, value_col, LOGIN_LAYOUT, keep)


def accepted_behaviors(df: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    return accepted_csv(df, value_col, BEHAVIOR_LAYOUT, keep)


def accepted_login_lines(df: DataFrame, keep: list[str], value_col: str = "line") -> DataFrame:
    return accepted_csv(df, value_col, LOGIN_LAYOUT, keep)
