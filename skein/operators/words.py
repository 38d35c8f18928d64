"""Word-level transforms over text lines.

Every function is a pure DataFrame -> DataFrame transform of built-in
expressions, so the same code runs on a stored table and inside a streaming
``foreachBatch``.  Grouping columns are parameters: nothing inside a batch,
a time bucket on tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import WORD_LIST_3_5, in_word_list, tokens
from skein.operators.common import checked_broadcast, one_per_key


def distinct_lines(lines: DataFrame, *cols: str) -> DataFrame:
    """One row per ``line_id`` with ``cols`` (rows sharing a line id are copies)."""
    return one_per_key(lines.select("line_id", *cols), ["line_id"])


def explode_tokens(lines: DataFrame, keep: Sequence[str] = ("line_id",),
                   line: str = "line", with_pos: bool = True) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    cols = [F.col(c) for c in keep]
    if with_pos:
        return lines.select(*cols, F.posexplode(tokens(line)).alias("pos", "word"))
    return lines.select(*cols, F.explode(tokens(line)).alias("word"))


def flag_words(df: DataFrame, words: Iterable[str] = WORD_LIST_3_5,
               out: str = "blackListed") -> DataFrame:
    """Mark (never remove) words on a literal list; the flag is never null."""
    return df.withColumn(out, in_word_list("word", tuple(words)))


def listed_words(watch_words: DataFrame) -> DataFrame:
    """Distinct non-null entries of a watch list, exactly as stored."""
    return (watch_words.select("word").filter(F.col("word").isNotNull()).distinct()
            .withColumn("_listed", F.lit(True)))


def flag_by_table(df: DataFrame, watch_words: DataFrame, out: str = "listed") -> DataFrame:
    """Mark words that equal some watch-list entry exactly.

    The list is deduplicated first, so the left join yields exactly one row per
    input row; it is broadcast when its size was checked to be small.
    """
    listed = checked_broadcast(listed_words(watch_words))
    return (df.join(listed, "word", "left")
            .select(*df.columns, F.col("_listed").isNotNull().alias(out)))


def word_counts(tokens_df: DataFrame, by: Sequence[str] = (), out: str = "total") -> DataFrame:
    """Occurrences of each word per ``by`` group (partial counts before the shuffle)."""
    return tokens_df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(out))


def top_words(counts: DataFrame, by: Sequence[str], k: int, total: str = "total",
              rank: str = "rank") -> DataFrame:
    """The ``k`` most frequent words per ``by`` group, ties by word (code point order).

    ``row_number() <= k`` lets the optimizer cut every group to ``k`` rows in
    each task before the shuffle, so a busy group never lands whole in one task.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(total), F.asc("word"))
    return (counts.withColumn(rank, F.row_number().over(w))
            .filter(F.col(rank) <= k))


def cut_cell(word: str = "word", width: int = 20):
    """A cell as a 20-character table preview shows it: longer text is cut to
    ``width - 3`` characters followed by '...'."""
    w = F.col(word)
    return F.when(F.char_length(w) <= width, w).otherwise(
        F.concat(F.substring(w, 1, width - 3), F.lit("...")))
