"""Word and letter-case expressions shared by the operators that stay in Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but letters and digits stands between words.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def word_list(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case; none for a null.

    Separators are turned into spaces and the text is cut at those, which takes
    a fraction of the time that a pattern search needs.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")
