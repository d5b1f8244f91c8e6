"""Match many searches against many cards without a cross join.

Equivalent searches are deduplicated into one pattern, whose regex runs only on cards that contain one of its
needles (literal substrings). The strategy for finding candidates depends on the pattern count, based on benchmarks:

* a small set is inlined in the scan as a literal;
* a larger set is broadcast as an Aho-Corasick automaton that finds all needles in one pass over a card;
* a set too large to broadcast is joined to the cards on n-grams of the needles.

All three strategies return the same rows.
"""

import json
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import itemgetter, or_
from typing import NamedTuple, Self

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cardloom.functions.engines import (
    FIELD_SEPARATOR,
    MAX_JVM_REGEX_LENGTH,
    arrow_rlike,
)
from cardloom.functions.patterns import (
    MalformedSearch,
    Pattern,
    fold_case,
    in_any_case,
    plain_pattern,
    search_pattern,
)
from cardloom.functions.text import char_ngrams
from cardloom.operators.joins import lookup_join, prefilter_by_bitmap, create_small_df
from cardloom.operators.ranking import first_per_group
from cardloom.schemas import SEARCHED_FIELDS, make_struct
from cardloom.storage.workspace import materialize, materialize_with_metrics

MAX_INLINE_PATTERNS = 64
MAX_BROADCAST_TEXTS = 200_000
MAX_BROADCAST_BYTES = 4 * 2**20

_NGRAM_SIZES = (6, 3, 1)
# A prefix this long is enough for prefiltering. Java's regex engine uses a stack frame per case-insensitive character.
_MAX_NEEDLE_CHARS = 64
_PATTERN_SCHEMA = make_struct(
    regex=StringType(),
    needles=ArrayType(StringType()),
    is_plain=BooleanType(),
    fits_jvm=BooleanType(),
)
_PATTERN_WITH_ID_SCHEMA = StructType(
    [StructField("pattern_id", IntegerType()), *_PATTERN_SCHEMA]
)
_CASE_FOLDED_COLUMNS = [f"_folded_{field}" for field in SEARCHED_FIELDS]
_MATCH_FLAG_COLUMNS = [f"in_{field}" for field in SEARCHED_FIELDS]
# Constructs that could match half of a UTF-16 surrogate pair, or between its halves: negations and placeholders.
_NEEDS_CASE_FOLDING = re.compile(r"\[\^|\(\?<?!|[\U00010000-\U0010ffff]")


class SearchDialect(NamedTuple):
    """Rules for normalizing and parsing search texts.

    `separator` is a letter that never appears in case-folded text. No pattern matches it, so the searched fields
    can be concatenated with it and scanned as one string.
    """

    prepare_text: Callable[[Column], Column]
    pattern: Callable[[str], Pattern]
    fold_field: Callable[[Column], Column]
    separator: str


PATTERN_DIALECT = SearchDialect(
    lambda text: text, search_pattern, fold_case, separator=FIELD_SEPARATOR
)
LITERAL_DIALECT = SearchDialect(F.lower, plain_pattern, F.lower, separator="A")


def is_match(pattern: Pattern) -> Column:
    """Return a predicate for cards that match a single pattern, inlined in the query plan as a literal."""
    is_searchable = F.coalesce(*SEARCHED_FIELDS).isNotNull()
    if not pattern.regex:
        return is_searchable
    if (
        pattern.fits_jvm
        and len(pattern.regex) <= MAX_JVM_REGEX_LENGTH
        and not _NEEDS_CASE_FOLDING.search(pattern.regex)
    ):
        return _matches_any_raw_field(pattern.regex)
    haystack = F.concat_ws(
        FIELD_SEPARATOR, *(fold_case(F.col(field)) for field in SEARCHED_FIELDS)
    )
    rlike = F.rlike if pattern.fits_jvm else arrow_rlike
    return is_searchable & _may_match(pattern) & rlike(haystack, F.lit(pattern.regex))


def prepare_searches(
    rows: DataFrame, dialect: SearchDialect = PATTERN_DIALECT
) -> "Searches":
    """Parse the distinct values of `search_text` into patterns. Null and malformed texts get no pattern."""
    text_counts = rows.groupBy("search_text").count().dropna()
    texts, metrics = materialize_with_metrics(
        text_counts.withColumn("prepared", dialect.prepare_text(F.col("search_text"))),
        bytes=F.zeroifnull(F.sum(F.octet_length("search_text"))),
        uses=F.zeroifnull(F.sum("count")),
    )
    if (
        metrics["rows"] <= MAX_BROADCAST_TEXTS
        and metrics["bytes"] <= MAX_BROADCAST_BYTES
    ):
        return BroadcastSearches.of(
            rows.sparkSession,
            dict(texts.drop("count").collect()),
            dialect,
            metrics["uses"],
        )
    return JoinedSearches.of(texts, dialect, metrics["uses"])


@dataclass(frozen=True)
class Searches(ABC):
    """A set of patterns, each identified by a `pattern_id`.

    `texts` maps `search_text` to that id, and `n_uses` is the number of source rows the texts came from.
    """

    texts: DataFrame
    dialect: SearchDialect
    n_uses: int
    n_patterns: int

    def identify(self, rows: DataFrame) -> DataFrame:
        """Add the `pattern_id` of each row's `search_text`, or null if the text is invalid."""
        return self.attach(rows, self.texts, "search_text")

    def matches(self, cards: DataFrame) -> DataFrame:
        """Return one row per matching card and pattern, with `pattern_id`, `in_name`, `in_text` and `in_artist`."""
        folded = {
            name: self.dialect.fold_field(F.col(field))
            for name, field in zip(_CASE_FOLDED_COLUMNS, SEARCHED_FIELDS)
        }
        searchable = cards.dropna("all", subset=SEARCHED_FIELDS).withColumns(folded)
        searchable = searchable.withColumn(
            "_haystack", F.concat_ws(self.dialect.separator, *_CASE_FOLDED_COLUMNS)
        )
        match_dfs = [
            _verify_candidates(
                self._candidates(searchable, fits_jvm=True), self._jvm_rlike
            )
        ]
        if self._needs_python():
            match_dfs.append(
                _verify_candidates(
                    self._candidates(searchable, fits_jvm=False), arrow_rlike
                )
            )
        return reduce(
            DataFrame.union,
            (
                df.select(*cards.columns, "pattern_id", *_MATCH_FLAG_COLUMNS)
                for df in match_dfs
            ),
        )

    def _jvm_rlike(self, text: str, expression: str) -> Column:
        return F.rlike(text, expression)

    @abstractmethod
    def attach(
        self, rows: DataFrame, values: DataFrame, key: str = "pattern_id"
    ) -> DataFrame:
        """Left-join `values`, which must have one small, fixed-width row per pattern or text."""

    @abstractmethod
    def without(self, completed: DataFrame) -> Self:
        """Return a copy without the patterns in `completed`, which must list each at most once."""

    @abstractmethod
    def _needs_python(self) -> bool:
        """Return whether any pattern can't run on the JVM regex engine."""

    @abstractmethod
    def _candidates(self, cards: DataFrame, fits_jvm: bool) -> DataFrame:
        """Return one row per card and pattern where the card contains one of the pattern's needles."""


@dataclass(frozen=True)
class BroadcastSearches(Searches):
    """A set of searches small enough to broadcast to every task."""

    patterns: dict[int, Pattern]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        prepared: dict[str, str],
        dialect: SearchDialect,
        n_uses: int,
    ) -> Self:
        ids: dict[Pattern, int] = {}
        parsed = (
            (text, _try_parse_pattern(dialect.pattern, prepared_text))
            for text, prepared_text in sorted(prepared.items())
        )
        text_ids = [
            (text, ids.setdefault(pattern, len(ids)))
            for text, pattern in parsed
            if pattern
        ]
        texts = create_small_df(spark, text_ids, "search_text string, pattern_id int")
        return cls(
            texts,
            dialect,
            n_uses,
            len(ids),
            {pattern_id: pattern for pattern, pattern_id in ids.items()},
        )

    def attach(
        self, rows: DataFrame, values: DataFrame, key: str = "pattern_id"
    ) -> DataFrame:
        return rows.join(F.broadcast(values), key, "left")

    def without(self, completed: DataFrame) -> Self:
        completed_ids = {
            row.pattern_id for row in completed.select("pattern_id").collect()
        }
        remaining = {
            pattern_id: pattern
            for pattern_id, pattern in self.patterns.items()
            if pattern_id not in completed_ids
        }
        return replace(self, patterns=remaining, n_patterns=len(remaining))

    def _needs_python(self) -> bool:
        return not all(pattern.fits_jvm for pattern in self.patterns.values())

    def _jvm_rlike(self, text: str, expression: str) -> Column:
        """Inline the regexes if there are few: Spark compiles a literal once, but a column value for every row."""
        regexes = {
            pattern_id: pattern.regex
            for pattern_id, pattern in self.patterns.items()
            if pattern.fits_jvm and not pattern.is_plain
        }
        if len(regexes) > MAX_INLINE_PATTERNS:
            return F.rlike(text, expression)
        id_col = F.col("pattern_id")
        text_col = F.col(text)
        cases = (
            F.when(id_col == pattern_id, text_col.rlike(regex))
            for pattern_id, regex in regexes.items()
        )
        return F.coalesce(*cases, F.lit(False))

    def _candidates(self, cards: DataFrame, fits_jvm: bool) -> DataFrame:
        patterns = {
            pattern_id: pattern
            for pattern_id, pattern in self.patterns.items()
            if pattern.fits_jvm == fits_jvm
        }
        find_candidates = (
            _inline_candidates
            if len(patterns) <= MAX_INLINE_PATTERNS
            else _automaton_candidates
        )
        return find_candidates(cards, patterns)


@dataclass(frozen=True)
class JoinedSearches(Searches):
    """A set of searches of any size, backed by a DataFrame."""

    patterns: DataFrame
    all_fit_jvm: bool

    @classmethod
    def of(cls, texts: DataFrame, dialect: SearchDialect, n_uses: int) -> Self:
        parser = dialect.pattern
        arrow_type = to_arrow_type(_PATTERN_SCHEMA)

        @F.arrow_udf(_PATTERN_SCHEMA)
        def parse_patterns(prepared_texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _try_parse_pattern(parser, text)
                    for text in prepared_texts.to_pylist()
                ],
                arrow_type,
            )

        parsed = materialize(
            texts.select("search_text", parse_patterns("prepared").alias("pattern"))
        ).dropna()
        unique_patterns, metrics = materialize_with_metrics(
            parsed.select("pattern")
            .distinct()
            .withColumn("pattern_id", F.monotonically_increasing_id()),
            unfit=F.count_if(~F.col("pattern.fits_jvm")),
        )
        text_ids = lookup_join(parsed, unique_patterns, ["pattern"]).select(
            "search_text", "pattern_id"
        )
        patterns = unique_patterns.select("pattern_id", "pattern.*")
        return cls(
            text_ids,
            dialect,
            n_uses,
            metrics["rows"],
            patterns,
            all_fit_jvm=metrics["unfit"] == 0,
        )

    def attach(
        self, rows: DataFrame, values: DataFrame, key: str = "pattern_id"
    ) -> DataFrame:
        return lookup_join(rows, values, [key])

    def without(self, completed: DataFrame) -> Self:
        remaining, metrics = materialize_with_metrics(
            self.patterns.join(completed, "pattern_id", "left_anti")
        )
        return replace(self, patterns=remaining, n_patterns=metrics["rows"])

    def _needs_python(self) -> bool:
        return not self.all_fit_jvm

    def _candidates(self, cards: DataFrame, fits_jvm: bool) -> DataFrame:
        return _joined_candidates(
            cards, self.patterns.where(F.col("fits_jvm") == fits_jvm)
        )


def _may_match(pattern: Pattern) -> Column:
    """Build a prefilter on the raw fields with no false negatives, so most cards skip expensive case folding."""
    needle_regex = plain_pattern(
        *(needle[:_MAX_NEEDLE_CHARS] for needle in pattern.needles)
    ).regex
    return (
        F.lit(True)
        if _NEEDS_CASE_FOLDING.search(needle_regex)
        else _matches_any_raw_field(needle_regex)
    )


def _matches_any_raw_field(expression: str) -> Column:
    case_insensitive_regex = in_any_case(expression)
    return reduce(
        or_, (F.col(field).rlike(case_insensitive_regex) for field in SEARCHED_FIELDS)
    ).eqNullSafe(True)


def _try_parse_pattern(parser: Callable[[str], Pattern], text: str) -> Pattern | None:
    try:
        return parser(text)
    except MalformedSearch:
        return None


def _contains_any(text: str, needles: Column) -> Column:
    return F.exists(needles, lambda needle: F.contains(text, needle))


def _inline_candidates(cards: DataFrame, patterns: dict[int, Pattern]) -> DataFrame:
    """Find candidates by checking each needle, with the patterns inlined in the query plan as one literal."""
    patterns_json = json.dumps(
        [
            {"pattern_id": pattern_id, **pattern._asdict()}
            for pattern_id, pattern in patterns.items()
        ]
    )
    patterns_literal = F.from_json(
        F.lit(patterns_json), ArrayType(_PATTERN_WITH_ID_SCHEMA)
    )
    candidate_patterns = F.filter(
        patterns_literal, lambda pattern: _contains_any("_haystack", pattern["needles"])
    )
    return cards.select("*", F.inline(candidate_patterns))


def _automaton_candidates(cards: DataFrame, patterns: dict[int, Pattern]) -> DataFrame:
    """Find candidates with an Aho-Corasick automaton, whose scan cost is nearly independent of the needle count."""
    ids_by_needle = defaultdict(list)
    for pattern_id, pattern in patterns.items():
        for needle in pattern.needles:
            ids_by_needle[needle].append(pattern_id)
    unconditional_ids = set(ids_by_needle.pop("", []))
    automaton = ahocorasick.Automaton()
    for needle, pattern_ids in ids_by_needle.items():
        automaton.add_word(needle, tuple(pattern_ids))
    automaton.make_automaton()
    broadcast_automaton = cards.sparkSession.sparkContext.broadcast(
        automaton if ids_by_needle else None
    )

    @F.arrow_udf(ArrayType(IntegerType()))
    def find_pattern_ids(haystacks: pa.Array) -> pa.Array:
        scan = (
            broadcast_automaton.value.iter
            if broadcast_automaton.value
            else lambda text: ()
        )
        candidate_ids = [
            list(unconditional_ids.union(*map(itemgetter(1), scan(text))))
            for text in haystacks.to_pylist()
        ]
        return pa.array(candidate_ids, pa.list_(pa.int32()))

    patterns_df = create_small_df(
        cards.sparkSession,
        ((pattern_id, *fields) for pattern_id, fields in patterns.items()),
        _PATTERN_WITH_ID_SCHEMA,
    )
    # A plain explode would make the optimizer infer a filter that evaluates the UDF a second time.
    return cards.withColumn(
        "pattern_id", F.explode_outer(find_pattern_ids("_haystack"))
    ).join(F.broadcast(patterns_df), "pattern_id")


def _joined_candidates(cards: DataFrame, patterns: DataFrame) -> DataFrame:
    """Find candidates by joining on one n-gram per needle, using n-gram and card hashes until the final check."""
    anchors = materialize(_select_anchor_ngrams(patterns))
    hashed_cards = cards.withColumn("_content", F.xxhash64("_haystack"))
    ngrams = F.concat(
        F.array(F.lit("")),
        *(char_ngrams(F.col("_haystack"), size) for size in _NGRAM_SIZES),
    )
    card_ngrams = _explode_ngram_hashes(
        hashed_cards.select("_content", "_haystack").distinct(), ngrams
    ).drop("_haystack")

    # Hint sort-merge joins: both joins fan out, which Spark's size estimates don't reflect.
    anchor_matches = lookup_join(
        prefilter_by_bitmap(card_ngrams, anchors, "piece"),
        anchors.hint("merge"),
        ["piece"],
        "inner",
    )
    pairs = lookup_join(
        anchor_matches.select("_content", "pattern_id").distinct(),
        patterns,
        ["pattern_id"],
    )
    return lookup_join(hashed_cards, pairs.hint("merge"), ["_content"], "inner").where(
        _contains_any("_haystack", F.col("needles"))
    )


def _select_anchor_ngrams(patterns: DataFrame) -> DataFrame:
    """Among each needle's longest n-grams, select the one shared by the fewest needles to limit join fan-out."""
    longest_ngrams = (
        F.when(F.length("needle") >= size, char_ngrams(F.col("needle"), size))
        for size in _NGRAM_SIZES
    )
    needles = patterns.select("pattern_id", F.explode("needles").alias("needle"))
    needle_ngrams = _explode_ngram_hashes(
        needles, F.coalesce(*longest_ngrams, F.array(F.lit("")))
    )
    with_counts = lookup_join(
        needle_ngrams, needle_ngrams.groupBy("piece").count(), ["piece"]
    )
    anchors = first_per_group(with_counts, ["pattern_id", "needle"], ["count", "piece"])
    return anchors.select("pattern_id", "piece").distinct()


def _explode_ngram_hashes(rows: DataFrame, ngrams: Column) -> DataFrame:
    return rows.withColumn(
        "piece", F.explode_outer(F.array_distinct(ngrams))
    ).withColumn("piece", F.xxhash64("piece"))


def _verify_candidates(
    candidates: DataFrame, rlike: Callable[[str, str], Column]
) -> DataFrame:
    """Filter candidates to actual matches. The per-field match flags are only evaluated if selected."""
    is_plain = F.col("is_plain")
    needles = F.col("needles")
    flags = {
        flag: F.when(is_plain, _contains_any(field, needles))
        .otherwise(rlike(field, "regex"))
        .eqNullSafe(True)
        for flag, field in zip(_MATCH_FLAG_COLUMNS, _CASE_FOLDED_COLUMNS)
    }
    return candidates.where(is_plain | rlike("_haystack", "regex")).withColumns(flags)
