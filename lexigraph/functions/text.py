"""Column expressions for the line formats the jobs read and write.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the corpus and stage readers trim from
# both ends of a line (space, tab, CR, LF and the other control characters).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Delimiters between the fields of an adjacency line: space, tab, LF, CR, FF.
FIELD_PATTERN = r"[^ \t\n\r\f]+"

# A decimal number as the rank field must spell it: optional sign, digits
# with an optional point (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# White space removed around lexicon entries: ASCII white space and the
# ideographic space U+3000.
LEXICON_TRIM_PATTERN = r"^[\s\x{3000}]+|[\s\x{3000}]+\z"

# A whole adjacency line that parses: a node field, then a decimal rank
# field, then anything after a delimiter.  One match per line, so a filter on
# it stays cheap wherever the optimizer places it.
VALID_RANK_LINE = (
    r"^[ \t\n\r\f]*[^ \t\n\r\f]+[ \t\n\r\f]+[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"(?:[ \t\n\r\f][\s\S]*)?\z"
)

# Pattern of the score text: thousands commas, up to five decimals rounded
# half-even, no trailing zeros ('0' for zero).
SCORE_FORMAT = "#,##0.#####"


def ctrl_trim(col: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def space_words(col: Column | str) -> Column:
    """Split a line at single spaces the way ``String.split(" ")`` does.

    Inner and leading empty pieces stay, trailing ones go; an empty line is
    one empty word and a line of spaces is no word at all.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def whitespace_fields(col: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(FIELD_PATTERN), 0)


def is_decimal(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DECIMAL_PATTERN)


def lexicon_trim(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, LEXICON_TRIM_PATTERN, "")


def format_score(col: Column | str) -> Column:
    """Render a score in US style with at most five decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("format_number", c, F.lit(SCORE_FORMAT))


def format_entries(terms: Column | str) -> Column:
    """``term_score<TAB>`` for each (term, score) struct of an array, joined."""
    c = F.col(terms) if isinstance(terms, str) else terms
    return F.array_join(
        F.transform(c, lambda x: F.concat(x["term"], F.lit("_"), format_score(x["score"]), F.lit("\t"))),
        "",
    )
