"""Column expressions for cleaning and normalising text.

All of these build JVM-side expressions (``regexp_replace``, ``try_cast`` and
friends), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values read as missing, as in pandas' default NA tokens, the empty cell included.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Unicode white space as Python's str.strip sees it, for Java regular expressions:
# ASCII white space, the file/group/record/unit separators, NEL, NBSP, Ogham space,
# the en/em space block, line and paragraph separators, narrow NBSP,
# medium math space and the ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a literal set, for Spark's character-set trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_INNER_RUN_PATTERN = f"{WHITESPACE_CLASS}+"

# A signed decimal with an optional exponent; nothing else counts as a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def null_if_token(c: Column, null_tokens=NULL_TOKENS) -> Column:
    """Null when the raw cell is exactly one of the null tokens."""
    return F.when(~c.isin(list(null_tokens)), c)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A character-set trim touches only the two ends of the text, unlike an
    anchored regular expression, which is tried at every position of long
    descriptions.
    """
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def collapse_whitespace(c: Column) -> Column:
    """Strip, then turn each inner run of white space into one space."""
    return F.regexp_replace(strip(c), _INNER_RUN_PATTERN, " ")


def has_padding(c: Column) -> Column:
    """True when the text starts or ends with white space."""
    return c.rlike(f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$")


def parse_amount(c: Column) -> Column:
    """Lenient decimal parse of already stripped text: junk and non-finite values are null."""
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_whole_number(c: Column) -> Column:
    """Parse like ``parse_amount`` and keep only whole numbers, as a long (``1.0`` is 1)."""
    d = parse_amount(c)
    return F.when(d == F.floor(d), d.try_cast("long"))


def normalise_country(c: Column) -> Column:
    """Country name as the map lookups compare it.

    Lower-case; ``&`` becomes ``and``; parenthesised text and apostrophes go;
    every run outside a-z and 0-9 becomes one space; trimmed. Accented letters
    fall outside a-z and so become spaces.
    """
    s = F.lower(c)
    s = F.regexp_replace(s, "&", "and")
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.regexp_replace(s, "['’]", "")
    s = F.regexp_replace(s, "[^a-z0-9]+", " ")
    return F.trim(s)


def money_display(amount: Column) -> Column:
    """``$x.xM`` for USD millions, or ``$x.xB`` from an absolute 1,000 million."""
    a = F.coalesce(amount, F.lit(0.0))
    return F.when(
        F.abs(a) >= 1000, F.format_string("$%.1fB", a / 1000)
    ).otherwise(F.format_string("$%.1fM", a))


def count_display(n: Column) -> Column:
    """Whole number with comma thousands separators; null reads 0."""
    return F.format_number(F.coalesce(n, F.lit(0)).cast("long"), 0)


def normal_name(name: Column) -> Column:
    """A name in lower case, with every stretch of white space as one space."""
    return F.regexp_replace(F.lower(name), _INNER_RUN_PATTERN, " ")
