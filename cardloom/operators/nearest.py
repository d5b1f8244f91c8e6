"""Equi-joins that find, for typed words, the dictionary words that contain them or are within two edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import char_ngrams
from cardloom.operators.joins import lookup_join

MAX_EDITS = 2

# From this length on a word's thirds are selective, while its deletions grow with the square of its length.
_LONG_WORD_LENGTH = 12


def find_similar_words(typed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every `typed` and dictionary `word` within `MAX_EDITS` of each other, with their `distance`.

    Two such words become equal once up to two letters are deleted from each; short words meet on those
    remainders. Two edits also leave one third of a word intact and nearly in place; long words meet on that.
    Neither rule loses a pair, and every pair that meets is measured in full.
    """
    wanted, word = F.col("typed"), F.col("word")
    typed_keys = F.when(
        F.length(wanted) < _LONG_WORD_LENGTH, _deletion_hashes(wanted)
    ).otherwise(_candidate_segment_hashes(wanted))
    word_keys = F.concat(
        F.when(
            F.length(word) < _LONG_WORD_LENGTH + MAX_EDITS, _deletion_hashes(word)
        ).otherwise(F.array()),
        F.when(
            F.length(word) >= _LONG_WORD_LENGTH - MAX_EDITS,
            _segment_hashes(word, F.length(word), F.lit(0)),
        ).otherwise(F.array()),
    )
    pairs = _join_on_blocking_keys(typed, typed_keys, dictionary, word_keys)
    measured = pairs.withColumn("distance", F.levenshtein(wanted, word, MAX_EDITS))
    return measured.filter(F.col("distance") >= 0).distinct()


def find_substring_matches(
    typed: DataFrame, dictionary: DataFrame, shortest: int
) -> DataFrame:
    """The `typed` words, all at least `shortest` long, that are part of some dictionary `word`.

    A short word is looked up whole, and so meets only words that do contain it. A long one goes by its ending.
    """
    parts = F.concat(
        *(
            char_ngrams(F.col("word"), size)
            for size in range(shortest, _LONG_WORD_LENGTH + 1)
        )
    )
    pairs = _join_on_blocking_keys(
        typed.select("typed"),
        F.array(F.right("typed", F.lit(_LONG_WORD_LENGTH))),
        dictionary.select("word"),
        parts,
    )
    return (
        pairs.filter(F.col("word").contains(F.col("typed"))).select("typed").distinct()
    )


def _join_on_blocking_keys(
    typed: DataFrame, typed_keys: Column, dictionary: DataFrame, word_keys: Column
) -> DataFrame:
    left = dictionary.withColumn("_key", F.explode(F.array_distinct(word_keys)))
    right = typed.withColumn("_key", F.explode(F.array_distinct(typed_keys)))
    # Size estimates don't show how far the keys fan out, so a shuffle is asked for by name.
    return lookup_join(left, right.hint("merge"), ["_key"], "inner").drop("_key")


def _deletion_hashes(word: Column) -> Column:
    """Hashes of what is left of `word` after deleting none, one or two letters."""

    def without(text: Column, place: Column) -> Column:
        return F.overlay(text, F.lit(""), place, 1)

    # Deleting at the place after the last letter deletes nothing.
    end = F.length(word) + 1
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), end),
            lambda first: F.transform(
                F.sequence(first, end),
                lambda second: F.xxhash64(without(without(word, first), second)),
            ),
        )
    )


def _segment_hashes(text: Column, length: Column, shift: Column) -> Column:
    """Hashes of the pieces of `text` that lie `shift` places from the thirds of a word of `length`."""

    def cut(part: Column) -> Column:
        return (length * part / (MAX_EDITS + 1)).cast("int")

    return F.transform(
        F.sequence(F.lit(0), F.lit(MAX_EDITS)),
        lambda part: F.xxhash64(
            length,
            part,
            F.substring(text, cut(part) + shift + 1, cut(part + 1) - cut(part)),
        ),
    )


def _candidate_segment_hashes(typed: Column) -> Column:
    """`_thirds` for every length and shift that two edits allow."""
    slack = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))

    def at_every_shift(extra: Column) -> Column:
        return F.flatten(
            F.transform(
                slack,
                lambda shift: _segment_hashes(typed, F.length(typed) + extra, shift),
            )
        )

    return F.flatten(F.transform(slack, at_every_shift))
