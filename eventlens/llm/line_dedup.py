"""Remove runs of lines that an earlier document, or the same one earlier, already has.

A line ends at a line break and after a sentence, so passages are also found inside long
paragraphs; empty lines belong to the line before them.  Repeated runs are found by winnowing:

1. From every line on, the fewest lines with ``LEAST_CHARACTERS`` make a passage.
2. Every two neighbouring lines are hashed together, and the smallest hash in each passage is
   selected (that of the line, if it is only one).  It depends on the passage alone, so documents
   that share a passage have its selected hash in common.
3. Passages with a selected hash that occurs more than once, and likewise the shortest ones up to
   every line, are compared exactly: the first place of each passage is looked up among all texts.

A passage is deleted unless it is the first of its kind, and passages that overlap or touch make one
run.  So a line goes exactly if some earlier place has it within a run of at least
``LEAST_CHARACTERS``; the first copy of everything stays.

First is the smallest integer id, then the smaller hash of the row, then the place in the text;
null ids come last.  Equal rows count as one row: nothing is deleted from one because of the
other.  A null text stays null, and a document whose whole text is repeated stays with an empty
text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text import read, row_hash, unused_name, written

# Characters of a repeated run, at least: some twenty-five words.
LEAST_CHARACTERS = 150
LINE_END = r"(?<=\n|[.!?]\s)(?!\s*?\n)"
NO_ID = 2**63 - 1
# Most passages have no more lines than this; looking at few lines first saves time.
FEW_LINES = 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is worked out once, also if it is used for every line."""
    return F.transform(F.array(value), use)[0]


def _reach(at: Column, least: int) -> Column:
    """How many lines from ``at`` on have ``least`` characters together; null if all have too few."""
    characters = {n: sum((F.get("sizes", at + i) for i in range(1, n)), F.get("sizes", at)) for n in range(1, FEW_LINES + 1)}
    state = lambda lines, characters: F.struct(lines.alias("lines"), characters.alias("characters"))
    add = lambda s, size: F.when(s.characters >= least, s).otherwise(state(s.lines + 1, s.characters + size))
    among = lambda most: F.aggregate(
        F.slice("sizes", at + 1, F.lit(most)), state(F.lit(0), F.lit(0)), add, lambda s: F.when(s.characters >= least, s.lines)
    )
    # Only the first and the last line of a text can be empty.
    from_lines = lambda first: F.coalesce(*(F.when(characters[n] >= least, n) for n in range(first, FEW_LINES + 1)), among(4 * FEW_LINES), among(least + 2))
    half = FEW_LINES // 2
    return F.when(characters[half] < least, from_lines(half + 1)).otherwise(from_lines(1))


def _lines(docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """``row``, ``doc``, of each line the hash and the number of lines of the passage from there on
    (``reach``), and the selected hashes (``gram``) with their lines."""
    trimmed = F.transform(F.split(F.col(text), LINE_END), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))
    lines = (
        docs.where(F.length(text) >= least)
        .select(row_hash(docs).alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc"), trimmed.alias("lines"))
        .select("row", "doc", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("lines", lambda x: F.length(x)).alias("sizes"))
        .select("row", "doc", "hashes", F.transform("sizes", lambda _, at: _reach(at, least)).alias("reach"))
    )

    def selected(pairs: Column) -> Column:
        smallest = lambda inside: F.array_position(inside, F.array_min(inside)).cast("int") - 1
        # A line that is a passage alone has a negative number.
        chosen = F.transform("reach", lambda n, at: F.when(n == 1, -1 - at).when(n > 1, at + _once(F.slice(pairs, at + 1, n - 1), smallest)))
        gram = lambda at: F.when(at < 0, F.struct(F.get("hashes", -1 - at).alias("gram"), (-1 - at).alias("line"))).otherwise(
            F.struct(F.get(pairs, at).alias("gram"), at.alias("line"))
        )
        return _once(chosen, lambda chosen: F.transform(F.filter(chosen, lambda c, at: c.isNotNull() & ~c.eqNullSafe(F.get(chosen, at - 1))), gram))

    pairs = F.transform("hashes", lambda line, at: F.xxhash64(line, F.get("hashes", at + 1)))
    return lines.withColumn("selected", _once(pairs, selected))


def _shared(lines: DataFrame) -> DataFrame:
    """``row``, and for each line up to the last one with a selected hash that occurs more than once,
    the number of the ``next`` such line, itself included."""
    grams = lines.select("row", F.inline("selected"))
    common = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    marked = grams.join(common, "gram", "left_semi").groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("found"))
    up_to = lambda line, n: F.array_repeat(line, line - F.coalesce(F.get("found", n - 1), F.lit(-1)))
    return marked.select("row", F.flatten(F.transform("found", up_to)).alias("next"))


def _passages(lines: DataFrame) -> DataFrame:
    """``row``, ``doc`` and the ``passages`` that can occur more than once: the hash of each, and its
    place, which is the number of its first line and that of the line behind it in one long."""
    marked = lambda start, end: F.struct(
        F.xxhash64(F.slice("hashes", start + 1, end - start)).alias("passage"), (F.shiftleft(start.cast("long"), 32) + end).alias("place")
    )

    def begun(n: Column, at: Column) -> Column:
        """The passage from ``at`` on, and those that end before the next line's passage does: no
        shorter ones end there.  Who shares one of them also shares the first."""
        behind = F.coalesce(at + 1 + F.get("reach", at + 1), F.size("hashes") + 1)
        ends = F.sequence(at + n, F.greatest(at + n, behind - 1))
        return F.when(F.get("next", at) < at + n, F.transform(ends, lambda end: marked(at, end)))

    return lines.select("row", "doc", F.flatten(F.array_compact(F.transform("reach", begun))).alias("passages"))


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_CHARACTERS) -> DataFrame:
    """``row`` (the hash of a whole row of ``docs``) and its ``runs`` to delete, each with the
    numbers of its first line and of the line behind it, from 0."""
    lines = written(_lines(docs, key, text, least), "line_dedup")
    passages = written(_passages(lines.join(_shared(lines), "row")), "line_dedup")

    # Only the first places go back to their texts, where all others are deleted.
    first = passages.select("row", "doc", F.inline("passages")).groupBy("passage").agg(F.min(F.struct("doc", "row", "place")).alias("first"))
    stay = first.select("first.row", "first.place").groupBy("row").agg(F.collect_list("place").alias("stay"))
    gone = F.array_except("places", F.coalesce("stay", F.array().cast("array<bigint>")))
    repeated = passages.select("row", F.col("passages.place").alias("places")).join(stay, "row", "left").select("row", gone.alias("gone")).where(F.size("gone") > 0)

    def runs(found: Column) -> Column:
        """A run begins where the line before isn't found, and ends likewise."""
        ends = lambda step: F.filter(found, lambda line, at: ~(line + step).eqNullSafe(F.get(found, at + step)))
        return F.zip_with(ends(-1), ends(1), lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")))

    inside = lambda place: F.sequence(F.shiftright(place, 32).cast("int"), place.bitwiseAND(F.lit(2**32 - 1)).cast("int") - 1)
    found = F.sort_array(F.array_distinct(F.flatten(F.transform("gone", inside))))
    # Equal rows have the same runs.
    deleted = repeated.select("row", _once(found, runs).alias("runs")).dropDuplicates(["row"])
    # Written, so that the optimizer knows the size before it moves any texts.
    return written(deleted, "line_dedup")


def _rest(text: str, runs: str) -> Column:
    """The text without its runs; all other lines stay as they are."""
    return F.array_join(F.filter(F.split(F.col(text), LINE_END), lambda _, n: ~F.exists(runs, lambda r: (r.start <= n) & (n < r.end))), "")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_CHARACTERS) -> DataFrame:
    """All rows and columns of ``docs``, the texts without their repeated runs."""
    row, runs = unused_name(docs, "row"), unused_name(docs, "runs")
    found = repeated_runs(docs, key, text, least).toDF(row, runs)
    kept = F.when(F.col(runs).isNull(), F.col(text)).otherwise(_rest(text, runs))
    return docs.withColumn(row, row_hash(docs)).join(found, row, "left").withColumn(text, kept).select(*docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat earlier lines: the runs to delete and the text that is left."""
    docs = read(spark, data_dir, "documents")
    found = repeated_runs(docs)
    return docs.select("doc_id", "text", row_hash(docs).alias("row")).join(found, "row").select("doc_id", "runs", _rest("text", "runs").alias("text"))
