"""The line tokeniser and word-list membership.

Lines are split on the plain space U+0020 only, with the rules of Java's
``Pattern.split``: leading and inner empty tokens are kept, trailing empty
tokens are dropped, an empty line yields one empty token and a line made only
of spaces yields none.  Spark's ``split`` keeps trailing empties, so the line is
right-trimmed of spaces first (``rtrim`` strips U+0020 only; tabs and no-break
spaces stay inside tokens).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed blacklist of the SQL word-count job: the strings "3" and "5".
WORD_LIST_3_5 = ("3", "5")

def _no_tokens() -> Column:
    return F.array().cast("array<string>")


def tokens(line: Column | str) -> Column:
    """``array<string>`` of the tokens of ``line``; a null line gives no tokens."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), _no_tokens())
            .when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), _no_tokens())
            .otherwise(F.split(trimmed, " ", -1)))


def in_word_list(word: Column | str, words: Iterable[str] = WORD_LIST_3_5) -> Column:
    """Exact, case-sensitive membership in a literal word list; never null."""
    word = F.col(word) if isinstance(word, str) else word
    listed = [w for w in words if w is not None]
    if not listed:
        return F.lit(False)
    return F.coalesce(word.isin(listed), F.lit(False))
