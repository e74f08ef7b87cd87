"""Text-file jobs: line scans and line / word frequencies.

Uploaded files are landed as ``word_lines(line_id, file_name, line_no, line)``, one row
per line.  The line count keys on the whole line exactly as stored - nothing is trimmed,
split, case-folded or normalised - so ``tavo``, ``Tavo``, `` tavo`` and ``tavo\\r`` are
four keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.render import key_count_line
from eventlens.functions.text import WHITESPACE_RUN, tidy_line
from eventlens.session import ensure_checkpoint_dir, new_run_dir
from eventlens.sources.tables import read_table


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line, unchanged."""
    return read_table(spark, data_dir, "word_lines").select("file_name", "line_no", "line")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one record per line (``file_name``, ``line``)."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def line_counts(lines: DataFrame) -> DataFrame:
    """(line, cnt) per distinct whole line; map-side partial counts absorb hot lines."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("cnt"))


def line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole lines with their counts and the ``(line,count)`` text."""
    counts = line_counts(read_table(spark, data_dir, "word_lines").select("line"))
    return counts.select("line", "cnt", key_count_line(F.col("line"), F.col("cnt")).alias("text"))


def line_count_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, write ``(line,count)`` lines to a new folder of the shared work folder,
    and return the counts."""
    ensure_checkpoint_dir(spark)
    counts = line_count_job(spark, data_dir).checkpoint()
    counts.select("text").write.text(new_run_dir(spark, "line_count"))
    return counts


def run_line_count(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the ``(line,count)`` lines to a new folder ``out_dir`` and return the counts."""
    result = line_count_job(spark, data_dir)
    result.select("text").write.mode("errorifexists").text(out_dir)
    return result


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens split on runs of Unicode white space, with their counts."""
    lines = read_table(spark, data_dir, "word_lines").select("line")
    words = lines.select(F.explode(F.split("line", WHITESPACE_RUN)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def line_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line frequencies after NFC, Unicode lower-casing and trimming.

    Lines are first counted as stored (JVM-side, partial aggregation); only the distinct
    lines go through the Python normaliser, then counts are summed per tidy form.
    """
    exact = line_counts(read_table(spark, data_dir, "word_lines").select("line"))
    tidy = exact.withColumn("tidy", tidy_line(F.col("line"))).where(F.col("tidy") != "")
    return tidy.groupBy(F.col("tidy").alias("line")).agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("variants")
    )


def distinct_lines_per_file_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct lines per file (HyperLogLog++, never above the rows)."""
    lines = read_table(spark, data_dir, "word_lines")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("line", rsd).alias("est")
    ).select("file_name", "lines", F.least("est", "lines").alias("distinct_lines"))
