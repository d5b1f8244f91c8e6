"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from cardloom.llm.line_dedup import dedupe_lines
from cardloom.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    documents,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows, values


def within(left: list[str], right: list[str], edits: int) -> bool:
    if abs(len(left) - len(right)) > edits:
        return False
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return True
    suffix_pairs = (
        (left[first_mismatch + a :], right[first_mismatch + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return edits > 0 and any(within(*pair, edits - 1) for pair in suffix_pairs)


def brute_force_line_dedup(
    rows: list[tuple[int, str]], max_edits: int, min_words: int
) -> list[tuple[int, str]]:
    seen_lines, result = [], []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = split_words(line)
            edit_limits = (
                max_edits if min(len(words), len(other)) >= min_words else 0
                for other in seen_lines
            )
            if not words or not any(
                map(within, [words] * len(seen_lines), seen_lines, edit_limits)
            ):
                retained_lines.append(line)
            seen_lines.append(words)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


@pytest.mark.parametrize(
    ("max_edits", "min_words"), [(0, 3), (1, 1), (1, 4), (2, 1), (2, 5)]
)
def test_matches_brute_force_on_random_edits(spark, max_edits, min_words):
    rng = random.Random(max_edits)
    base_lines = [
        rng.choices("abcde", k=length)
        for length in (*range(1, 24), 31, 32, 39, 40, 63, 64)
    ]

    def generate_line() -> str:
        words = list(rng.choice(base_lines))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                "abcde", k=rng.randrange(2)
            )
        return rng.choice((" ", " ", "  ", "\t")).join(words) + rng.choice(
            ("", "", " ", "\r")
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6)))
        for doc_id in range(-40, 40)
    ]
    deduped_df = dedupe_lines(documents(spark, rows[::-1]), max_edits, min_words)
    assert values(deduped_df, "doc_id", "text") == brute_force_line_dedup(
        rows, max_edits, min_words
    )


def test_keeps_lines_two_edits_apart_despite_shared_variant(spark):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f h g")]
    assert values(dedupe_lines(documents(spark, rows)), "doc_id", "text") == rows


@pytest.mark.parametrize("copies", [(2, 1), (1, 2), (300, 3)])
def test_removes_near_duplicate_lines_when_rows_are_duplicated(spark, copies):
    rows = [(1, "a b c d e f g")] * copies[0] + [(2, "a b c d e X g")] * copies[1]
    assert (
        values(dedupe_lines(documents(spark, rows)), "n_removed_lines")
        == [0] * copies[0] + [1] * copies[1]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x\n\n \nx\ny"),
        (3, "x\n\n \nx\ny"),
        (None, "y"),
        (4, "x\ny"),
        (5, "p"),
        (5, "q"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = dedupe_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_removed_lines"]
    assert values(deduped_df, "doc_id", "text", "n_lines", "n_removed_lines") == [
        (None, "y", 1, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "x\n\n ", 5, 2),
        (3, "x\n\n ", 5, 2),
        (4, "", 2, 2),
        (5, "p", 1, 0),
        (5, "q", 1, 0),
    ]
    assert dedupe_lines(documents(spark, [])).isEmpty()


def test_handles_long_lines_and_many_templated_lines(spark):
    long_line = generate_prose(1, 100_000)
    repeated_word = "la " * 30_000
    templated_text = "\n".join(
        f"this page was made in {n} seconds" for n in range(30_000)
    )
    rows = [
        (1, long_line),
        (2, "new " + long_line),
        (3, repeated_word),
        (4, repeated_word + "la"),
        (5, templated_text),
    ]
    deduped_df = dedupe_lines(documents(spark, rows))
    assert values(deduped_df, "doc_id", "n_removed_lines") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 29_999),
    ]


def test_corpus_dedup_matches_brute_force_without_python_udf(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    deduped_df = deduplicated_lines(spark, data_dir)
    assert values(deduped_df, "doc_id", "text") == brute_force_line_dedup(rows, 1, 6)
    assert not uses_python_udf(deduped_df)
