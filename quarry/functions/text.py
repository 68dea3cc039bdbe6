"""Column expressions for the four tokenizers and the shared text rules.

Each tokenizer returns an ``array<string>`` column, so callers choose between
``explode`` (words only) and ``posexplode`` (words with their position).  All of
them are JVM built-ins and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the whitespace tokenizer: space, tab, line feed, carriage return, form feed.
WHITESPACE_TOKEN = "[^ \\t\\n\\r\\f]+"

# The 19 single-character field separators: space, tab and ,;.?!-:@[](){}_*/
FIELD_SEPARATORS = " \t,;.?!-:@[](){}_*/"

# Sentence separators: white space, decimal digits and every ASCII punctuation mark
# except the hyphen and the vertical bar.
SENTENCE_SEPARATORS = " \t\n\x0B\f\r0123456789!\"#$%&'()*+,./:;<=>?@[\\]^_`{}~"

# Code points trimmed from both ends of a delimited token: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def char_class(chars: str, negate: bool = False) -> str:
    """A Java regex character class matching exactly the given characters."""
    body = "".join(f"\\x{{{ord(c):X}}}" for c in dict.fromkeys(chars))
    return f"[{'^' if negate else ''}{body}]"


def java_split(col: Column, separators: str, runs: bool = False) -> Column:
    """Split like ``String.split`` in Java: trailing empty tokens are dropped.

    Splits at each character of ``separators``, or at ``runs`` of them.  An empty string gives
    one empty token; a string made only of separators gives none; leading and inner empty
    tokens are kept.
    """
    stripped = F.rtrim(col, F.lit(separators))
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, char_class(separators) + "+" * runs, -1)))


def whitespace_tokens(col: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF; case kept."""
    return F.regexp_extract_all(col, F.lit(WHITESPACE_TOKEN), 0)


def trim_controls(col: Column) -> Column:
    """Trim code points up to U+0020 from both ends."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def delimited_tokens(col: Column, delimiters: str) -> Column:
    """Runs of non-delimiter characters (line feed always delimits), trimmed, lower-cased.

    A token made only of control characters trims to the empty word.
    """
    pattern = char_class(delimiters + "\n", negate=True) + "+"
    raw = F.regexp_extract_all(col, F.lit(pattern), 0)
    return F.transform(raw, lambda t: F.lower(trim_controls(t)))


def field_tokens(col: Column, separators: str = FIELD_SEPARATORS) -> Column:
    """Split at every single separator, keep leading and inner empty tokens, lower-case."""
    return F.transform(java_split(col, separators), F.lower)


def sentence_tokens(col: Column) -> Column:
    """Split on runs of whitespace, digits and punctuation except '-' and '|'; case kept."""
    return java_split(col, SENTENCE_SEPARATORS, runs=True)
