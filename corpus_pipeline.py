"""Build training sequences from raw documents: two quality filters, two deduplication stages, and sequence packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels` tables. Its output is
written as Parquet to the shared directory and read back as the next stage's `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.divergence import fit_references, evaluate_documents
from cardloom.llm.jaccard import drop_near_duplicates
from cardloom.llm.line_dedup import dedupe_lines
from cardloom.llm.quality_model import fit_quality_model, score_quality
from cardloom.llm.queries import (
    build_packing_plan,
    read_corpus_table,
    read_training_labels,
)
from cardloom.storage.workspace import Workspace, scratch_scope


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled rows and return the rows predicted to be good, unchanged.

    All rows pass if there are no labels. Null text is scored as empty, and duplicate rows get the same prediction.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return (
        score_quality(_pack_original_row(docs), model)
        .filter(F.col("predicted") == 1)
        .select("document.*")
    )


def keep_language_like(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the base rules and match a language profile fitted on `docs`, unchanged.

    Null and empty texts are dropped, a null language is allowed, and duplicate rows get the same verdict.
    """
    return (
        evaluate_documents(_pack_original_row(docs), fit_references(docs))
        .filter("kept")
        .select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match an earlier line exactly or differ by one word, and drop rows that lose all their words.

    `n_chars` is recomputed where lines were removed. Other rows, including null and empty texts, pass through
    unchanged. Rows with the same id and text get the same result.
    """
    other_cols = F.struct(
        *(f"`{name}`" for name in docs.columns if name != "text")
    ).alias("others")
    text = F.col("text")
    has_removed_lines = F.col("n_removed_lines") > 0
    deduplicated_df = dedupe_lines(docs.select("doc_id", "text", other_cols)).filter(
        ~has_removed_lines | text.rlike(r"\S")
    )
    updated_cols = {
        "text": text,
        "n_chars": F.when(has_removed_lines, F.length(text)).otherwise(
            F.col("others.n_chars")
        ),
    }
    return deduplicated_df.select(
        [
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate cluster, unchanged.

    Null and empty texts never count as near-duplicates and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences. Null or empty text yields only an EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_language_like),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table. An empty table produces an empty packing plan."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = Workspace(spark, "corpus").root
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet((output_dir / name).path)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the original row in a struct to avoid name collisions with columns added by operators."""
    return docs.select("text", F.struct("*").alias("document"))
