"""The term rule: how text becomes index terms.

A term is a maximal run of characters other than the five separators below,
taken from lower-cased text in which every ``--`` has become a space, with its
leading and trailing characters outside ASCII ``a``-``z`` stripped. Empty runs
are dropped. Inner digits, hyphens, apostrophes, ``@``, ``=`` and non-ASCII
letters stay, so ``me@example.org`` and ``key=value`` are single terms.
Vertical tab and no-break space do not separate. There is no stemming.

The whole rule is one regular expression over the prepared text: a match starts
at the first ASCII letter of a run and ends at its last one, so it is exactly a
stripped, non-empty run. It runs inside the JVM (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return, form feed.
SEPARATORS = " \t\n\r\f"

# One stripped token: an ASCII letter, optionally followed by non-separators ending in an ASCII letter.
TERM_PATTERN = r"[a-z](?:[^ \t\n\r\f]*[a-z])?"


def prepared(text: Column) -> Column:
    """Lower-case the text and turn every double dash into a space."""
    return F.replace(F.lower(text), F.lit("--"), F.lit(" "))


def terms_of(text: Column) -> Column:
    """Array of the terms of ``text`` in order of occurrence; NULL text gives NULL (no terms)."""
    return F.regexp_extract_all(prepared(text), F.lit(TERM_PATTERN), F.lit(0))
