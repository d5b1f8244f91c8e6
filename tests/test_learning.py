"""Tests that the models outperform naive baselines on held-out examples without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from cardloom.plans.learning.cost import predict_costs, learn_card_cost
from cardloom.plans.learning.settling import (
    learn_settled_requests,
    predict_settled_requests,
)
from cardloom.plans.learning.subtypes import learn_subtypes, predict_subtypes
from cardloom.plans.learning.themes import learn_text_themes, cluster_text_themes
from cardloom.sources.tables import read_table
from tests.support import read_distinct_requests, table, read_table_rows, values


def card_examples(data_dir: str, get_labels) -> list[tuple]:
    labels_by_card = defaultdict(list)
    for page in read_table_rows(data_dir, "raw_pages"):
        for card in page["cards"] or []:
            if card and card["name"] and card["text"]:
                labels_by_card[card["name"], card["text"]] += get_labels(card)
    return [
        (name, text, min(labels, default=None), len(name) % 5 == 0)
        for (name, text), labels in labels_by_card.items()
    ]


def subtype_examples(data_dir: str) -> list[tuple]:
    return card_examples(
        data_dir, lambda card: filter(None, (card["subtypes"] or [])[:1])
    )


def cost_examples(data_dir: str) -> list[tuple]:
    return card_examples(
        data_dir,
        lambda card: (
            [cmc] if (cmc := card["cmc"]) is not None and 0 <= cmc <= 20 else []
        ),
    )


def last_days_requests(data_dir: str) -> list[tuple]:
    requests = read_distinct_requests(data_dir, "visitor_id")
    sorted_requests = sorted(
        map(itemgetter("visitor_id", "requested_at", "request_id"), requests)
    )
    last_day = max((ts.date() for _, ts, _ in sorted_requests), default=None)
    return [
        (request_id, visitor != next_visitor or next_ts - ts > timedelta(seconds=2))
        for (visitor, ts, request_id), (next_visitor, next_ts, _) in pairwise(
            [*sorted_requests, (None, None, None)]
        )
        if ts.date() == last_day
    ]


def served_documents(data_dir: str) -> list[tuple]:
    return list(
        map(itemgetter("doc_id", "name"), read_table_rows(data_dir, "served_cards"))
    )


# Reference implementations for each query's leading columns, which do not depend on the trained model.
EXAMPLES = {
    learn_subtypes: subtype_examples,
    learn_card_cost: cost_examples,
    learn_settled_requests: last_days_requests,
    learn_text_themes: served_documents,
}


@pytest.fixture(params=["data_dir", "large_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def run_and_check_labels(spark, query, data_dir):
    """Run the query, verify its examples and labels, and return the result as a pandas DataFrame."""
    actual = query(spark, data_dir).toArrow()
    expected = EXAMPLES[query](data_dir)
    n_columns = max(map(len, expected), default=0)
    assert Counter(
        tuple(row.values())[:n_columns] for row in actual.to_pylist()
    ) == Counter(expected)
    return actual.to_pandas()


@pytest.mark.parametrize("query", EXAMPLES)
def test_models_handle_small_or_empty_training_sets(
    spark, query, awkward_dir, empty_dir
):
    run_and_check_labels(spark, query, awkward_dir)
    run_and_check_labels(spark, query, empty_dir)


def test_subtype_model_beats_majority_class_baseline(spark, tables):
    predictions = run_and_check_labels(spark, learn_subtypes, tables)
    train_df, test_df = (
        split for _, split in predictions.dropna(subset="subtype").groupby("held_out")
    )
    baseline_accuracy = (test_df.subtype == train_df.subtype.mode()[0]).mean()
    assert (test_df.subtype == test_df.predicted).mean() >= baseline_accuracy + 0.2
    assert set(predictions.predicted) <= set(train_df.subtype)


def test_cost_model_beats_median_baseline(spark, tables):
    predictions = run_and_check_labels(spark, learn_card_cost, tables)
    train_df, test_df = (
        split for _, split in predictions.dropna(subset="cmc").groupby("held_out")
    )
    baseline_mae = (test_df.cmc - train_df.cmc.median()).abs().mean()
    assert (test_df.cmc - test_df.predicted).abs().mean() < baseline_mae * (
        0.85 if len(train_df) >= 2000 else 1
    )
    assert predictions.predicted.between(0, 20).all()
    assert predictions.groupby("text").predicted.nunique().max() == 1


def test_settled_request_model_meets_auc_threshold(spark, tables):
    predictions = run_and_check_labels(spark, learn_settled_requests, tables)
    positive_ranks = predictions.score.rank()[predictions.settled]
    u_statistic = (
        positive_ranks.sum() - len(positive_ranks) * (len(positive_ranks) + 1) / 2
    )
    assert (
        u_statistic / (len(positive_ranks) * (len(predictions) - len(positive_ranks)))
        >= 0.85
    )
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out = {"name": "fives", "text": "words", "cmc": 9.0, "subtypes": ["Secret"]}
    training = {"name": "one", "text": "other", "cmc": 2.0, "subtypes": ["Open"]}
    for cards, subtype, cost in [
        ([held_out], None, None),
        ([held_out, training], "Open", 2.0),
    ]:
        pages = table(spark, "raw_pages", [{"cards": cards}])
        assert set(values(predict_subtypes(pages), "predicted")) == {subtype}
        assert set(values(predict_costs(pages), "predicted")) == {cost}


def test_score_does_not_depend_on_future_requests(spark, data_dir):
    requests = read_table(spark, data_dir, "search_requests")
    cutoff = requests.agg(F.max("requested_at")).first()[0] - timedelta(hours=6)
    scores = dict(values(predict_settled_requests(requests), "request_id", "score"))
    early_scores = dict(
        values(
            predict_settled_requests(requests.where(F.col("requested_at") < cutoff)),
            "request_id",
            "score",
        )
    )
    assert 0 < len(early_scores) < len(scores)
    assert early_scores == pytest.approx(
        {request_id: scores[request_id] for request_id in early_scores}
    )


def test_distinct_rules_cluster_into_separate_themes(spark):
    rules = [
        "deal harm to a rival",
        "draw scrolls from your archive",
        "mend wounds on an ally",
    ]
    texts = [
        f"{rule} {chr(ord('α') + n)}{rule_index * 'x'}"
        for rule_index, rule in enumerate(rules)
        for n in range(10)
    ]
    documents = [
        {"doc_id": n, "text": text} for n, text in enumerate([*texts, None, ""])
    ]
    actual = values(
        cluster_text_themes(table(spark, "served_cards", documents), n_themes=3),
        "doc_id",
        "theme_words",
    )
    themes = [words and set(words.split(", ")) for _, words in actual]
    assert themes == [
        *(set(rule.split()) for rule in rules for _ in range(10)),
        None,
        None,
    ]


def test_texts_with_shared_words_get_a_theme_regardless_of_vocabulary_size(spark):
    vocabulary = [
        str(n).translate(str.maketrans("0123456789", "abcdefghij"))
        for n in range(30_001)
    ]
    documents = [
        {"doc_id": n, "text": f"{vocabulary[n]} {vocabulary[n + 1]}"}
        for n in range(30_000)
    ]
    assert (
        cluster_text_themes(table(spark, "served_cards", documents))
        .dropna(subset="theme_words")
        .count()
        == 30_000
    )
