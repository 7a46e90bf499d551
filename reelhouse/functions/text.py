"""Column functions for the catalogue's text conventions.

Every dump column is text. Missing values are the two-character token ``\\N``,
lists are comma-joined, and names are free Unicode text. These helpers build
JVM-side ``Column`` expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dump's missing-value token: a backslash followed by a capital N.
NULL_TOKEN = "\\N"

# A word is a run of Unicode letters, digits, underscores and apostrophes that
# does not start with an apostrophe. Java's \w is ASCII-only, so the classes are
# spelled out to keep accented and non-Latin letters whole.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token_to_null(c: str | Column, token: str = NULL_TOKEN) -> Column:
    """The value, or NULL when it equals ``token`` exactly (no trimming, case-sensitive)."""
    return F.nullif(_col(c), F.lit(token))


def is_missing(c: str | Column, token: str = NULL_TOKEN) -> Column:
    """True when the value is NULL or exactly the missing token."""
    col = _col(c)
    return col.isNull() | (col == F.lit(token))


def first_token(c: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``, or the whole value when it has none."""
    return F.substring_index(_col(c), sep, 1)


def split_tokens(c: str | Column, sep: str = ",") -> Column:
    """The list as an array, keeping empty tokens; NULL stays NULL."""
    return F.split(_col(c), re.escape(sep), -1)


def explode_tokens(c: str | Column, sep: str = ",") -> Column:
    """One output row per token of a comma list; a NULL list gives no rows."""
    return F.explode(split_tokens(c, sep))


def tokenize_words(c: str | Column, stopwords: Iterable[str] = ()) -> Column:
    """Words of a name, in order, for word counting.

    Words follow ``WORD_PATTERN``; a trailing ``'s`` (any case) is cut, words made
    only of digits are dropped, and so are stop words, compared ignoring case.
    A NULL input gives an empty array.
    """
    words = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_PATTERN), 0)
    words = F.transform(words, lambda w: F.regexp_replace(w, r"(?i)'s$", ""))
    stop = sorted({w.lower() for w in stopwords})

    def keep(w: Column) -> Column:
        return ~w.rlike(r"^\p{Nd}+$")

    if stop:
        stop_arr = F.array(*[F.lit(s) for s in stop])
        words = F.filter(words, lambda w: keep(w) & ~F.array_contains(stop_arr, F.lower(w)))
    else:
        words = F.filter(words, keep)
    return words


def english_stopwords() -> list[str]:
    """Spark ML's standard English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))
