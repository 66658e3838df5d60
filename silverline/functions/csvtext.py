"""CSV text handling for whole-file contents held in a string column.

Landing files arrive as one text value per file. These helpers turn that text
into lines and fields with built-in expressions only, so parsing runs in the
JVM next to the scan instead of in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_lines(content: str | Column) -> Column:
    """Array of lines: split at LF, one CR before it dropped, an empty last line ignored.

    The final line end is removed first (``\\z`` is the very end of the text),
    so a single split yields the lines without a trailing empty one.
    """
    body = F.regexp_replace(_c(content), r"\r?\n\z", "")
    return F.split(body, r"\r?\n", -1)


def first_line(content: str | Column) -> Column:
    """The first line that :func:`file_lines` gives, found without cutting the rest of the text."""
    c = _c(content)
    return F.when(c.contains("\n"), F.regexp_replace(F.substring_index(c, "\n", 1), r"\r\z", "")).otherwise(c)


def line_count(content: str | Column) -> Column:
    """How many lines :func:`file_lines` gives, counted by their ends."""
    c = _c(content)
    ends = F.octet_length(c) - F.octet_length(F.replace(c, F.lit("\n")))
    return ends + F.when(c.endswith("\n"), F.lit(0)).otherwise(F.lit(1))


def split_fields(line: str | Column) -> Column:
    """Fields of one CSV line: commas inside double quotes do not split; quotes are removed;
    an empty field becomes NULL.

    A quote that is never closed reaches to the end of the line.
    """
    c = _c(line)
    # with a comma before the line, each field is a comma and what follows it up to the next one outside quotes
    quoted = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(r',((?:[^",]++|"[^"]*+"?+)*+)'), F.lit(1))
    fields = F.when(F.instr(c, '"') == 0, F.split(c, ",", -1)).otherwise(
        F.transform(quoted, lambda p: F.replace(p, F.lit('"'), F.lit(""))))
    return F.transform(fields, lambda p: F.when(p != F.lit(""), p))
