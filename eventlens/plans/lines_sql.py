"""Expected results of the text-file jobs stated in SQL (DuckDB dialect), over ``word_lines`` as a view."""

TEXT_SCAN = "SELECT file_name, line_no, line FROM word_lines"

LINE_COUNT_JOB = (
    "SELECT line, count(*) AS cnt, concat('(', line, ',', count(*), ')') AS text FROM word_lines GROUP BY line")

LINE_COUNTS = "SELECT line, count(*) AS cnt FROM word_lines GROUP BY line"

# Unicode white space: ASCII space and controls, NEL, and the separator categories.
WORD_COUNT = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(line, '[\s\x{0B}\x{85}\p{Z}]+')) AS word FROM word_lines)
WHERE word <> '' GROUP BY word
"""

LINE_COUNT_NORMALIZED = r"""
SELECT tidy AS line, count(*) AS cnt, count(DISTINCT line) AS variants
FROM (SELECT line, regexp_replace(lower(nfc_normalize(line)),
                                  '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS tidy
      FROM word_lines)
WHERE tidy <> '' GROUP BY tidy
"""
