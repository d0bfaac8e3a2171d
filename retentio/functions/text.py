"""Text cleaning helpers for raw extract columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as surrounding white space when trimming text fields
# (the characters for which Python's str.isspace() is true): tab, line feed,
# vertical tab, form feed, carriage return, the four ASCII separators, space,
# next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces included).

    Most texts begin and end with a visible ASCII character; seeing that is much cheaper than trimming.
    """
    visible = [end.between("!", "~") for end in (F.left(col, F.lit(1)), F.right(col, F.lit(1)))]
    return F.when(visible[0] & visible[1], col).otherwise(F.btrim(col, F.lit(WHITESPACE_CHARS)))


def parse_text_timestamp(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Anything else - other layouts, impossible dates such as February 30th,
    placeholders like ``N/A`` - becomes null instead of failing the job.
    """
    text = strip_text(col)
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _integer_digits(num: Column) -> Column:
    """Integer part of a finite double as text (``20417.0`` -> ``20417``)."""
    small = num.cast("long").cast("string")
    large = num.try_cast("decimal(38,0)").cast("string")
    return F.when(F.abs(num) < F.lit(1e18), small).otherwise(large)


def normalize_customer_id(col: Column, numeric: bool) -> Column:
    """Normalise a customer number to text.

    Numeric values keep only their integer digits (``13085.0`` -> ``13085``);
    other text is trimmed; null, blank, NaN and the text ``nan`` become null.
    ``numeric`` tells whether the source column is a double.
    """
    if numeric:
        return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string")).otherwise(_integer_digits(col))
    text = strip_text(col)
    # a cast alone would also take digits with a type suffix, such as 20417D
    as_num = F.when(text.rlike(NUMBER_PATTERN) | (F.lower(text) == "nan"), text.try_cast("double"))
    finite = as_num.isNotNull() & ~F.isnan(as_num) & (F.abs(as_num) != F.lit(float("inf")))
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(finite, _integer_digits(as_num))
        .when(as_num.isNotNull() & F.isnan(as_num), F.lit(None).cast("string"))
        .when((text == "") | (F.lower(text) == "nan"), F.lit(None).cast("string"))
        .otherwise(text)
    )
