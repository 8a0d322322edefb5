"""Splitting a line of text into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words: space, tab, line feed,
# vertical tab, form feed, carriage return. Other spaces (U+00A0, U+3000) stay inside words.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
NON_WHITESPACE = r"[^ \t\n\x0B\f\r]"


def lower_case(text: Column) -> Column:
    """Lower case by the Unicode rules, whatever locale the JVM has; plain ``lower`` follows that locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column) -> Column:
    """Upper case by the Unicode rules, whatever locale the JVM has."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def line_words(line: Column) -> Column:
    """The lower-cased words of a line, as an array.

    Lower-casing follows the full Unicode mapping (a capital dotted I becomes
    ``i`` plus U+0307, a word-final capital sigma becomes a final sigma). Splitting follows a
    regex split that drops trailing empty pieces: an empty line gives one empty word, leading
    white space gives an empty first word, and trailing white space or a line of white space only
    gives no word for it. Punctuation stays attached. A null line gives null (no words).
    """
    pieces = F.split(lower_case(line), WHITESPACE_RUN)
    has_text = line.rlike(NON_WHITESPACE)
    kept = F.filter(pieces, lambda w, i: (w != F.lit("")) | ((i == 0) & has_text))
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(kept)
