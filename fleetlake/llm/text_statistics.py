"""Counts that describe a text, as built-in expressions that need no shuffle and no Python."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.arrays import let

WINDOW_WORDS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}
_POSITION_BITS = 32


def text_statistics(text: Column) -> Column:
    """A struct of longs for a text that is not null. Words are what ASCII white space separates.

    - ``n_words``, the ``word_chars`` in them, ``n_distinct_words``, and ``n_doubled_words``, which
      equal the word before them.
    - ``n_repeat_words``: the words in windows of three that the text has more than once.
    - ``n_lines`` with a word, and ``n_dup_lines`` among them that equal an earlier one.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_stops`` (any of ``.!?``).
    """

    def counts(text: Column, words: Column, lines: Column) -> Column:
        doubled = F.filter(words, lambda word, place: word == F.get(words, place - 1))
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_doubled_words": F.size(doubled),
            "n_repeat_words": _count_covered_words(_find_repeated_windows(words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _CHARACTER_CLASSES.items()
            },
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in named.items())
        )

    def of_text(text: Column) -> Column:
        all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
        filled_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        return let(
            all_words,
            lambda words: let(filled_lines, lambda lines: counts(text, words, lines)),
        )

    return let(text, of_text)


def _find_repeated_windows(words: Column) -> Column:
    """The places of the windows that occur more than once.

    Sorting numbers is much cheaper than sorting words. So windows are first sorted by a hash that is
    packed with their place, and only those that share their hash are then compared by their words.
    """

    def window(place: Column) -> list[Column]:
        return [F.get(words, place + step) for step in range(WINDOW_WORDS)]

    def hash_and_place(_: Column, place: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(place)), _POSITION_BITS).bitwiseOR(place)

    def words_and_place(packed: Column) -> Column:
        place = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(place)).alias("words"), place.alias("place")
        )

    firsts = F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))
    suspects = _keep_duplicates(
        F.transform(firsts, hash_and_place),
        lambda packed: F.shiftright(packed, _POSITION_BITS),
    )
    return _keep_duplicates(
        F.transform(suspects, words_and_place), lambda entry: entry["words"]
    )["place"]


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their ``key``, by which they sort first, with another."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: (key(value) == key(F.get(ordered, at - 1)))
            | (key(value) == key(F.get(ordered, at + 1))),
        )

    return let(F.sort_array(values), with_equal_neighbour)


def _count_covered_words(places: Column) -> Column:
    """How many words lie in the windows that start at the distinct ``places``."""

    def total(ordered: Column) -> Column:
        new_words = F.transform(
            ordered,
            lambda place, at: F.least(
                place - F.get(ordered, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda so_far, more: so_far + more)

    return let(F.sort_array(places), total)
