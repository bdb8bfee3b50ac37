"""Counts of words, symbols and repetition within each text, from built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def with_text_statistics(rows: DataFrame) -> DataFrame:
    """Add `STATISTICS` of the column ``text``; all are 0 for a null or empty text.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words inside any three-word window that the text holds more than once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = rows.withColumns(
        {"_words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), "_lines": lines}
    )
    covered = F.flatten(
        F.transform(
            "_repeated",
            lambda window: F.sequence(window.at, window.at + WINDOW_WORDS - 1),
        )
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.concat_ws("", "_words")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.size(F.array_distinct(covered)),
    }
    counted = _with_repeated_windows(split).withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return counted.select(*rows.columns, *STATISTIC_COLUMNS)


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Add ``_repeated``, the windows of ``_words`` that occur twice or more, each with its position ``at``.

    Sorting numbers is far cheaper than sorting texts. So each window becomes one number, a hash above its
    position, and only the few windows whose hashes tie are sorted and compared by their words.
    """
    words, hashed = F.col("_words"), F.col("_hashed")
    windows = F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    position_bits = F.col("_mask")
    hash_bits = F.bitwise_not("_mask")

    def window_at(at: Column) -> list[Column]:
        return [words[at + offset] for offset in range(WINDOW_WORDS)]

    def numbered(_: Column, at: Column) -> Column:
        return (
            F.xxhash64(*window_at(at)).bitwiseAND(hash_bits).bitwiseOR(at.cast("long"))
        )

    def spelt_out(number: Column) -> Column:
        at = number.bitwiseAND(position_bits).cast("int")
        return F.struct(F.concat_ws(" ", *window_at(at)).alias("words"), at.alias("at"))

    suspects = F.transform(
        _elements_with_duplicate_keys(
            hashed, lambda number: number.bitwiseAND(hash_bits)
        ),
        spelt_out,
    )
    return (
        rows.withColumn(
            "_mask", F.expr("shiftleft(1L, coalesce(length(bin(size(_words))), 0)) - 1")
        )
        .withColumn(
            "_hashed",
            F.sort_array(F.transform(F.array_repeat(F.lit(0), windows), numbered)),
        )
        .withColumn("_suspects", F.sort_array(suspects))
        .withColumn(
            "_repeated",
            _elements_with_duplicate_keys(
                F.col("_suspects"), lambda window: window.words
            ),
        )
    )


def _elements_with_duplicate_keys(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array that share their key with a neighbour."""

    def is_tied(item: Column, at: Column) -> Column:
        return (key(item) == key(F.get(ordered, at - 1))) | (
            key(item) == key(F.get(ordered, at + 1))
        )

    return F.filter(ordered, is_tied)
