"""Test each stage on edge-case rows, and the full pipeline on injected low-quality and duplicate documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardloom.operators.joins import create_small_df
from cardloom.sources.tables import table_path
from corpus_pipeline import STAGES, run
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "xx", "web", len(text or "")


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text: uppercase with excessive punctuation."""
    return generate_prose(seed, 80 + seed % 50).upper().replace(" ", "!! ")


LABELLED_DOCUMENTS = [
    document(n, generate_prose(n, 80 + 3 * n) if n < 40 else generate_junk_text(n))
    for n in range(60)
]


@pytest.fixture(scope="module")
def labels_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    pq.write_table(
        pa.table({"doc_id": range(60), "quality": [1] * 40 + [0] * 20}),
        table_path(data_dir, "labels"),
    )
    return data_dir


def test_each_stage_filters_expected_documents(spark, labels_dir):
    original = generate_prose(100, 150)
    footer = generate_prose(101, 12)
    injected_rows = [
        document(100, original),
        document(101, generate_junk_text(101)),
        document(102, generate_prose(102, 150) + " " + generate_prose(102, 20)),
        document(103, original),
        document(104, f"bado {original} kilu meno"),
        document(105, f"{generate_prose(105, 200)}\n{footer}"),
        document(106, f"{generate_prose(106, 200)}\n{footer} rati"),
    ]
    create_small_df(
        spark, LABELLED_DOCUMENTS + injected_rows, DOCUMENTS_SCHEMA
    ).write.parquet(table_path(labels_dir, "documents"))
    docs = spark.read.parquet(table_path(labels_dir, "documents"))
    ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs = create_small_df(
            spark, stage(spark, docs, labels_dir).collect(), DOCUMENTS_SCHEMA
        )
        ids_by_stage.append(values(docs.filter("doc_id >= 100"), "doc_id"))
    assert ids_by_stage == [
        [100, 102, 103, 104, 105, 106],
        [100, 103, 104, 105, 106],
        [100, 104, 105, 106],
        [100, 105, 106],
    ]
    assert values(docs) == [
        *LABELLED_DOCUMENTS[:40],
        injected_rows[0],
        injected_rows[5],
        document(106, generate_prose(106, 200)),
    ]
    assert values(run(spark, labels_dir), "doc_id") == values(docs, "doc_id")


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", [None, 101, 102, 103, 103, 104, 105]),
        ("quality_rules", [None, 103, 103, 104, 105]),
        ("line_dedup", [None, 101, 102, 103, 103, 104]),
        ("near_duplicates", [None, 101, 102, 103, 104]),
        ("packing", [None, 101, 102, 103, 103, 104, 105]),
    ],
)
def test_stage_handles_unlabelled_edge_cases_and_empty_input(
    spark, labels_dir, name, expected
):
    rows = [
        (None, generate_prose(1, 50), None, None, None),
        (101, None, None, None, None),
        document(102, ""),
    ]
    rows += [document(103, generate_prose(2, 50))] * 2 + [
        document(104, generate_prose(3, 60_000)),
        document(105, generate_prose(2, 50)),
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
    stage = dict(STAGES)[name]
    result_df = stage(spark, docs, labels_dir)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes
        assert set(values(result_df)) <= set(values(docs))
    assert values(result_df, "doc_id") == expected
    assert stage(
        spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), labels_dir
    ).isEmpty()
