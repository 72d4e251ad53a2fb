"""Split CSV text into lines and fields.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting. Each input
file has its own header and malformed lines must be reported, so parsing is done here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTF-8 byte-order mark, and the same three bytes decoded as Latin-1.
BYTE_ORDER_MARK_PATTERN = "\\A(?:\ufeff|ï»¿)"

_LINE_END = r"\r?\n"

# Possessive quantifiers prevent a regex stack overflow on lines with thousands of fields.
_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^,"]*+))'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return F.regexp_replace(text, BYTE_ORDER_MARK_PATTERN, "")


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(text, _LINE_END)


def first_line(text: Column) -> Column:
    """Return the first line of the text."""
    return F.split(text, _LINE_END, 2)[0]


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, returning null if its quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    # Lines never contain LF, so it is a safe replacement delimiter for commas outside quotes.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), f",{_FIELD}", "\n$1$2")
    unquoted = F.split(
        F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"')), "\n"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, unquoted
    )
