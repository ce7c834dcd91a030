"""Text structure metrics in pure Spark SQL. Each runs in roughly linear time in the text length."""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.functions.arrays import bind
from authsift.llm.batches import sanitize_text

ASCII_WHITESPACE = " \t\n\v\f\r"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
# (word offset, bit shift) for each step that extends single-word hashes to windows of two, four and five words.
HASH_STEPS = ((1, 5), (2, 17), (1, 9))

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it was for with as on be "
    "der die das und zu den von mit ist nicht ein eine für auf sich "
    "de la le et les des en un une du que est pour dans pas "
    "el y los del las por con una para se es no"
).split()


def compute_text_metrics(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """Return the ``keep`` column with the metrics and ``family`` of each full ``text``, treating null as empty.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``family`` is the MinHash of the word windows,
    shared by all exact duplicates and most near-duplicates. It is null if the text is shorter than one window.
    """
    text, words, lines, hashes, spaced, rest = map(
        F.col, ("text", "words", "lines", "hashes", "spaced", "rest")
    )
    single_line = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        ASCII_WHITESPACE[1:],
        text,
    )
    tokenized = docs.select(keep, sanitize_text()).withColumns(
        {
            "words": F.array_remove(F.split(single_line, " "), ""),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
            ),
        }
    )
    # Strip lowercase ASCII letters first, so that character classification scans a much shorter string.
    tokenized = (
        _with_window_hashes(tokenized)
        .withColumn("spaced", F.concat_ws(" ", F.lit(""), words))
        .withColumn(
            "rest",
            F.array_join(
                F.regexp_extract_all(spaced, F.lit(f"[^{ascii_lowercase} ]+"), 0), " "
            ),
        )
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(spaced) - F.size(words),
        "n_symbols": _count_characters(rest, SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_lines": F.size(lines),
        "n_sentence_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_letter_words": F.size(words)
        - F.regexp_count(spaced, F.lit(r" [^\p{L} ]++(?![^ ])")),
        "n_non_letters": _count_characters(rest, r"[^\p{L}\p{M} ]"),
        "n_capitals": _count_characters(rest, r"\p{Lu}"),
        "n_mark_runs": F.regexp_count(rest, F.lit(r"[\p{Punct}&&[^\"'().,]]{2,}")),
    }
    metric_columns = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    return tokenized.select(keep, *metric_columns, F.array_min(hashes).alias("family"))


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Add ``hashes`` for all sliding windows of ``words`` by hashing each word once and combining shifted arrays."""
    hashes, size = F.col("hashes"), F.size("hashes")

    def combine_hashes(word_offset: int, bit_shift: int) -> Column:
        shifted = F.slice(hashes, word_offset + 1, size)
        return F.zip_with(
            hashes,
            shifted,
            lambda left, right: F.shiftleft(left, bit_shift).bitwiseXOR(right),
        )

    hashed = df.withColumn("hashes", F.transform("words", lambda word: F.crc32(word)))
    for step in HASH_STEPS:
        hashed = hashed.withColumn("hashes", combine_hashes(*step))
    return hashed.withColumn(
        "hashes", F.slice(hashes, 1, F.greatest(size - WINDOW_WORDS + 1, F.lit(0)))
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the ``words`` covered by duplicate windows, including the first occurrence of each.

    Windows are compared as text. Hashes only select the candidates to compare, and most texts have none.
    """
    starts = F.sequence(F.lit(1), F.size(hashes))

    def find_duplicates(
        positions: Column, key_fn: Callable[[Column], Column]
    ) -> Column:
        windows = F.transform(
            positions,
            lambda start: F.struct(key_fn(start).alias("key"), start.alias("start")),
        )
        return bind(F.sort_array(windows), find_adjacent_duplicates)

    def find_adjacent_duplicates(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["key"] == F.get(windows, i - 1)["key"]) | (
                window["key"] == F.get(windows, i + 1)["key"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        spans = F.transform(
            positions,
            lambda start, i: F.least(
                F.get(positions, i + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(spans, F.lit(0), lambda acc, span: acc + span)

    candidates = find_duplicates(starts, lambda start: F.element_at(hashes, start))
    repeats = find_duplicates(
        candidates, lambda start: F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        bind(repeats, count_covered_words)
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0), "")
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r\"')]»”")), F.lit(1)).isin(*".!?。")
