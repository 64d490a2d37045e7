"""Column expressions for the text rules of the cleaning steps.

All of them stay in the JVM (regexp, substring, when), so they fuse into
whole-stage code generation with the scan that feeds them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the four
# information separators, NEL, no-break space and the Unicode spaces.
WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
#: The same characters one by one.
WS_CHARS = "".join(map(chr, (*range(0x09, 0x0e), *range(0x1c, 0x21), 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b),
                             0x2028, 0x2029, 0x202f, 0x205f, 0x3000)))

# A plain decimal number, as float() reads one: sign, digits, fraction, exponent.
NUMBER_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer as int() reads one: optional sign and ASCII digits.
INTEGER_RE = "^[+-]?[0-9]+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (CR and Unicode spaces included)."""
    return F.btrim(col(c), F.lit(WS_CHARS))


def strip_chars(c, chars: str) -> Column:
    """Remove the given characters from both ends."""
    cls = "[" + re.escape(chars) + "]"
    return F.regexp_replace(col(c), f"^{cls}+|{cls}+$", "")


def lstrip_chars(c, chars: str) -> Column:
    return F.ltrim(col(c), F.lit(chars))


def rstrip_chars(c, chars: str) -> Column:
    cls = "[" + re.escape(chars) + "]"
    return F.regexp_replace(col(c), f"{cls}+$", "")


def once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def compiled_apart(df: DataFrame) -> DataFrame:
    """The same rows, with the steps before and after this one compiled apart.

    Spark fuses neighbouring projections into one Java method, and Java runs
    methods beyond 8 KB of bytecode without compiling them, many times slower.
    A higher-order function in a generator ends the fused part.
    """
    one = F.filter(F.array(F.col(df.columns[0]).isNull()), lambda _: F.lit(True))
    return df.select("*", F.explode(one).alias("_one")).drop("_one")


def packed(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """The same rows, with the given columns in one struct."""
    return df.select(*[c for c in df.columns if c not in columns], F.struct(*columns).alias(name))


def settled(df: DataFrame) -> DataFrame:
    """The same rows, with all columns from a generator.

    Later filters stay behind it. They would otherwise be moved in front of
    the steps that make the columns, with copies of all those steps.
    """
    return df.select(F.inline(F.filter(F.array(F.struct("*")), lambda row: row.isNotNull())))


def nullif_empty(c) -> Column:
    c = col(c)
    return F.when(c != "", c)


def is_int_text(c) -> Column:
    """True when the text reads as an integer (white space around is allowed)."""
    return strip(c).rlike(INTEGER_RE)


def int_text(c) -> Column:
    """Canonical integer text: sign kept only when negative, leading zeros dropped.

    NULL when the value is not an integer; callers turn that into a rule error.
    """
    t = strip(c)
    neg = t.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(t, "^[+-]", ""), "^0+(?=[0-9])", "")
    canon = F.when(neg & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(t.rlike(INTEGER_RE), canon)


def digits_text(c) -> Column:
    """The number without leading zeros if the text is ASCII digits only, else NULL."""
    c = col(c)
    return F.when(c.rlike("^[0-9]+$") & ~c.endswith("\n"), F.regexp_replace(c, "^0+(?=[0-9])", ""))


def signed_digits_text(c) -> Column:
    """The integer without '+', leading zeros and the ASCII white space around it, else NULL."""
    number = F.regexp_extract(col(c), "\\A[ \\t-\\r]*([+-]?[0-9]+)[ \\t-\\r]*\\z", 1)
    digits = F.regexp_replace(number, "^[+-]?0*(?=[0-9])", "")
    return F.when(number != "", F.when(number.startswith("-") & (digits != "0"), F.concat(F.lit("-"), digits))
                  .otherwise(digits))


def is_number_text(c) -> Column:
    return strip(c).rlike(NUMBER_RE)


def number_value(c) -> Column:
    """Double value of a plain decimal number, else NULL (ranges such as 3-5)."""
    t = strip(c)
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))


def chop_end(c, n: int) -> Column:
    """Drop the last n characters (Python's s[:-n])."""
    c = col(c)
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - n, F.lit(0)))
