"""Locale-independent case conversion."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def upper_ascii(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def lower_ascii(text: Column | str) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
