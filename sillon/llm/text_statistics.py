"""Word, line and character statistics for text, computed with built-in Spark functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sillon.llm.frames import index_range, let, sanitize_text

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^a-z\x20\p{L}\p{M}\x09-\x0D]"
_WINDOW_WORDS = 3


def _filter_adjacent_duplicates(
    sorted_array: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Keep the elements of a sorted array that match the previous or next element according to ``equals``."""

    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: equals(item, F.get(items, i - 1))
            | equals(item, F.get(items, i + 1)),
        )

    return let(sorted_array, keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Trigrams are first sorted as integers that pack a hash and a position. Only those that share a hash are
    then sorted and compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def to_hash_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 31) + start

    def to_text_key(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    hash_keys = F.sort_array(
        F.transform(index_range(F.size(words) - _WINDOW_WORDS + 1), to_hash_key)
    )
    candidates = _filter_adjacent_duplicates(
        hash_keys, lambda left, right: F.shiftright(left.bitwiseXOR(right), 31) == 0
    )
    text_keys = F.sort_array(
        F.transform(
            candidates, lambda key: to_text_key(key.bitwiseAND(2**31 - 1).cast("int"))
        )
    )
    repeated = _filter_adjacent_duplicates(
        text_keys, lambda left, right: left["text"] == right["text"]
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


def text_statistics(text: str | Column = "text") -> Column:
    """Return a struct of counts over the full text; all are 0 for a null, empty or blank text.

    Words are split on ASCII whitespace and lines on line feeds; only lines that contain a word are counted.

    - ``n_words``, ``n_lines``, and ``word_chars``, the code points in words;
    - ``n_symbols``, the characters among ``#*$%&|<>``, and ``n_non_letters``, the non-letter characters in words;
    - ``n_dup_lines``, the lines that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by repeated trigrams, including their first occurrence.
    """

    def compute_counts(tokenized: Column) -> Column:
        content = tokenized["text"]
        words = tokenized["words"]
        lines = tokenized["lines"]
        metrics = {
            "n_words": F.size(words),
            "n_lines": F.size(lines),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(content, F.lit(_SYMBOL)),
            "n_non_letters": F.regexp_count(content, F.lit(_NON_LETTER)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def tokenize(content: Column) -> Column:
        words = F.regexp_extract_all(content, F.lit(_WORD), 0)
        lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(_WORD))
        return F.struct(
            content.alias("text"), words.alias("words"), lines.alias("lines")
        )

    return let(let(sanitize_text(text), tokenize), compute_counts)
