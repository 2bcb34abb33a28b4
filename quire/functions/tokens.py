"""Column expressions that cut text into lines and lines into tokens.

Tokens follow Java's ``String.split(" ")``: a line is split at every U+0020
space, leading and inner empty tokens are kept and trailing empty tokens are
dropped.  Hence ``''`` gives ``['']``, a line made only of spaces gives ``[]``
and ``'a  a'`` gives ``['a', '', 'a']``.  Tabs and other white space stay
inside tokens; case, punctuation and Unicode form are untouched.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+FEFF, the byte-order mark a text file may start with.
BYTE_ORDER_MARK = "\ufeff"
CR = "\r"
SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """ARRAY<STRING> of the space-separated tokens of ``line``.

    ``rtrim`` removes trailing U+0020 only, which is exactly the set of
    trailing empty tokens Java drops.  A non-empty line of only spaces has
    no tokens at all, while the empty line has one empty token.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPACE, -1))
    )


def drop_file_bom(value: Column | str, is_first_line: Column) -> Column:
    """Drop a byte-order mark at the very start of a file (first line only)."""
    value = _col(value)
    return F.when(
        is_first_line & value.startswith(BYTE_ORDER_MARK),
        value.substr(F.lit(2), F.length(value)),
    ).otherwise(value)


def cr_pieces(value: Column | str) -> Column:
    """ARRAY<STRING> of the lines inside one LF-terminated record.

    A record may still hold carriage returns: a CR at its very end only
    completes a CRLF line end, any other CR ends a line of its own (old
    Macintosh line ends).
    """
    value = _col(value)
    without_crlf = F.when(
        value.endswith(CR), value.substr(F.lit(1), F.length(value) - 1)
    ).otherwise(value)
    return F.split(without_crlf, CR, -1)
