"""Test queries against their DuckDB SQL equivalents, and run every query on edge-case and empty tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from cardloom.llm import queries
from cardloom.operators.joins import create_small_df
from cardloom.sources.tables import table_path
from cardloom.statements import statement_path
from corpus_pipeline import run
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows

EDGE_CASE_TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [
            (None,) * 5,
            (1, "", "xx", "web", 0),
            (2, None, "xx", None, None),
            *[(5, generate_prose(5, 60), "xx", "web", 9)] * 2,
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(None,) * 3, (1, None, 0), (5, 1, None), (5, 1, None)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(None, None), (0, [1.0]), *[(1, [1.0])] * 2, (20, None)],
    ),
    "pages": (
        "page_id long, url string",
        [(None, None), (1, ""), *[(2, "http://a.com/de/")] * 2],
    ),
}
# Expected row count for each query on the edge-case tables.
EXPECTED_ROW_COUNTS = {
    queries.divergence_verdicts: 5,
    queries.nearest_vectors: 1,
    queries.packed_pieces: 5,
    queries.near_duplicates: 5,
    queries.token_digests: 5,
    queries.url_verdicts: 4,
    queries.deduplicated_lines: 5,
    queries.predicted_languages: 5,
    queries.document_shards: 5,
    queries.quality_scores: 5,
    run: 1,
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(spark, tmp_path_factory, request) -> tuple[str, bool]:
    data_dir = str(tmp_path_factory.mktemp(request.param))
    has_rows = request.param == "odd"
    extra_columns = dict.fromkeys(
        "held_out predicted target host verdict shard slot law ids offset".split(),
        F.lit("extra"),
    )
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        input_df = with_conflicting_columns(
            create_small_df(spark, rows if has_rows else [], schema)
        ).withColumns(extra_columns)
        input_df.write.parquet(table_path(data_dir, name))
    return data_dir, has_rows


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_handles_edge_case_and_empty_tables(spark, tables, query):
    data_dir, has_rows = tables
    actual = query(spark, data_dir).collect()
    assert len(actual) == (EXPECTED_ROW_COUNTS[query] if has_rows else 0)
    assert not any("extra" in tuple(row) for row in actual)


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.near_duplicates])
def test_query_matches_duckdb_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        assert_same_rows(
            query(spark, data_dir),
            conn.sql(statement_path(query).read_text()).to_arrow_table(),
        )
