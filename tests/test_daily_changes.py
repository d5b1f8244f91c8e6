"""Test change detection across daily snapshots with nulls, duplicates and conflicting records. Cards are synthetic."""

from unittest.mock import patch

import pytest

from cardloom.operators import joins
from cardloom.operators.joins import create_small_df
from cardloom.plans.catalogue.history import detect_daily_changes
from cardloom.schemas import FINAL_CARDS
from tests.support import DAY_1, DAY_2, DAY_3, card, values


@pytest.mark.parametrize(
    "n_lone, sieve_words", [(0, joins.SIEVE_WORDS), (200, joins.SIEVE_WORDS), (200, 1)]
)
def test_changes_are_independent_of_duplicate_ratio_and_prefilter_size(
    spark, n_lone, sieve_words
):
    unique_names = [f"lone {n:03}" for n in range(n_lone)]
    rows = [
        *(card(name, day) for name in unique_names for day in (DAY_1, DAY_2)),
        *[card("twin"), card("twin", DAY_2, artist="new")] * 2,
        *(
            card("conflict", day, text=text)
            for day, text in [(DAY_1, "b"), (DAY_1, "a"), (DAY_2, "a"), (DAY_2, "c")]
        ),
        *(
            card(None, day, text=text)
            for day, text in [(DAY_1, ""), (DAY_1, None), (DAY_2, "")]
        ),
        card("no id", DAY_2, multiverseid=None),
        card("no id", DAY_3, multiverseid=""),
    ]
    cards_df = create_small_df(
        spark,
        ([row[name] for name in FINAL_CARDS.names] for row in rows),
        FINAL_CARDS.toNullable(),
    )
    with patch.object(joins, "SIEVE_WORDS", sieve_words):
        changes_df = detect_daily_changes(cards_df.repartition(3))
    assert values(changes_df, "run_date", "name", "change_kind", "changed_fields") == [
        (DAY_2, None, "changed", "text"),
        (DAY_2, "twin", "changed", "artist"),
        *(
            (DAY_3, name, "removed", "")
            for name in [None, "conflict", *unique_names, "twin"]
        ),
    ]
