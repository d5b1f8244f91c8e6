"""Queries that run each operator on a full table with production settings. Each takes `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `embeddings` and `pages`, each as a file or directory `NAME.parquet`. Large
outputs, such as token ids, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm.bpe import encode_documents, get_tokenizer_path
from cardloom.llm.divergence import fit_references, evaluate_documents
from cardloom.llm.inner_products import quantize_embeddings, top_inner_products
from cardloom.llm.jaccard import near_duplicate_classes
from cardloom.llm.language_id import fit_language_model, identify_languages
from cardloom.llm.line_dedup import dedupe_lines
from cardloom.llm.packing import chunk_documents, pack_chunks
from cardloom.llm.quality_model import fit_quality_model, score_quality
from cardloom.llm.sharding import assign_shards, rendezvous_shard
from cardloom.llm.url_rules import (
    ALLOW,
    BLOCK,
    apply_listed_rules,
    filter_urls,
    mine_rules,
)
from cardloom.sources.tables import table_path
from cardloom.storage.files import Location
from cardloom.storage.workspace import materialize

_MIN_TASK_BYTES = 2 * 2**20
END_OF_DOCUMENT = 2
NUM_SHARDS = 16
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Tables of a few megabytes often have one row group, so they are repartitioned for parallelism."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_partitions = 1 + Location(spark, path).size() // _MIN_TASK_BYTES
    return (
        df.repartition(num_partitions)
        if 1 < num_partitions <= spark.sparkContext.defaultParallelism
        else df
    )


def held_out() -> Column:
    """Flag the third of the documents held out from training, by checksum of `doc_id`. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed 4,096-token sequences, with a checksum in place of its token ids."""
    chunks = chunk_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT)
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, and whether it passes the base rules and resembles a language in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_documents(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every twentieth vector."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        round_trip=True,
    )
    digests = (
        F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256")
        for name in ("ids", "decoded")
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL. Pages matched by `SITE_RULES` serve as labels to mine rules for the rest."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(apply_listed_rules(pages, SITE_RULES))
    return filter_urls(pages, SITE_RULES, mined_rules).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that duplicate an earlier line, exactly or within one word edit."""
    return dedupe_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned after adding one more shard."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(materialize(doc_metadata), "doc_id", NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), NUM_SHARDS + 1)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a model fitted on the training labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")
