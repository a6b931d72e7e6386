"""Cleaning and tokenization of forum text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
)

# Matches a URL: the scheme, then any of "!", the ASCII range "$" to "_", and lowercase letters.
URL_PATTERN = r"https?://[!$-_a-z]+"

# Character classes are explicit because the JVM's \w and \s match only ASCII, so using them
# would strip Korean text.
WHITESPACE = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\p{Z}"
LETTER_OR_NUMBER = r"\p{L}\p{N}"
SYMBOL_PATTERN = f"[^{LETTER_OR_NUMBER}_{WHITESPACE}]"


def _remove_urls_and_symbols(text: Column | str) -> Column:
    # URLs never start with a symbol, so one pass is equivalent to removing URLs and then symbols.
    return regexp_replace(text, f"{URL_PATTERN}|{SYMBOL_PATTERN}", "")


def clean_text(text: Column | str) -> Column:
    """Remove URLs and symbols, and replace newlines with spaces. Whitespace is not trimmed."""
    return replace(_remove_urls_and_symbols(text), lit("\n"), lit(" "))


def words(text: Column | str) -> Column:
    """Split the cleaned text into lowercase words, so "Don't" becomes "dont"."""
    lowercased = lower(_remove_urls_and_symbols(text))
    return array_remove(split(lowercased, f"[{WHITESPACE}]+"), "")


def name_words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, so "J.Lee" matches "j lee"."""
    space_separated = regexp_replace(text, f"[^{LETTER_OR_NUMBER}]+", " ")
    return array_remove(split(lower(space_separated), " "), "")
