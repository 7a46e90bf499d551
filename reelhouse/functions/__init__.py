"""Scalar ``Column`` functions: missing tokens, number parsing, lists, words and paths."""

from reelhouse.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_integer_text,
    parse_int,
    parse_number,
)
from reelhouse.functions.text import (
    NULL_TOKEN,
    WORD_PATTERN,
    english_stopwords,
    explode_tokens,
    first_token,
    is_missing,
    null_token_to_null,
    split_tokens,
    tokenize_words,
)

__all__ = [
    "INTEGER_PATTERN",
    "NULL_TOKEN",
    "NUMBER_PATTERN",
    "WORD_PATTERN",
    "english_stopwords",
    "explode_tokens",
    "first_token",
    "is_integer_text",
    "is_missing",
    "null_token_to_null",
    "parse_int",
    "parse_number",
    "split_tokens",
    "tokenize_words",
]
