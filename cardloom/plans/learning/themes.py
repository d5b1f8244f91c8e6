"""Cluster cards into gameplay themes based on their rules text."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import words
from cardloom.operators.joins import lookup_join
from cardloom.operators.ranking import top_per_group
from cardloom.sources.tables import read_table
from cardloom.storage.workspace import materialize, materialize_with_metrics

NUM_HASHED_FEATURES = 2**13
WORDS_PER_THEME = 6


def cluster_text_themes(
    documents: DataFrame, n_themes: int = 12, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `name`, `theme_no` and `theme_words`. Theme columns are null for documents without keywords.

    Themes are k-means clusters of TF-IDF vectors. Texts are deduplicated so that reprints don't bias the
    centroids, and the card's own name is removed because it is unrelated to gameplay. A keyword is a word that
    occurs in at least two and at most half of the distinct texts. All keywords are hashed, with no vocabulary limit.
    """
    name_tokens = words(F.lower(F.coalesce("name", F.lit(""))))
    text_tokens = F.coalesce(
        F.array_except(words(F.lower("text")), name_tokens), F.array()
    )
    tokenized = documents.select("doc_id", "name", text_tokens.alias("words"))
    tokenized = tokenized.withColumn("wording", F.xxhash64("words"))
    text_keywords, metrics = materialize_with_metrics(_extract_keywords(tokenized))
    if not metrics["rows"]:
        null_theme_cols = {
            "theme_no": F.lit(None).cast("int"),
            "theme_words": F.lit(None).cast("string"),
        }
        return tokenized.select("doc_id", "name").withColumns(null_theme_cols)

    hashing_tf = HashingTF(
        numFeatures=NUM_HASHED_FEATURES, inputCol="words", outputCol="counts"
    )
    term_frequencies = hashing_tf.transform(
        text_keywords.withColumn("words", F.col("telling.word"))
    )
    tfidf = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(term_frequencies)
        .transform(term_frequencies)
    )
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    model = KMeans(k=n_themes, seed=seed, maxIter=15).fit(vectors)
    theme_no = (F.col("prediction") + 1).alias("theme_no")
    clustered = materialize(
        model.transform(vectors).select("wording", "telling", theme_no)
    )
    text_themes = clustered.drop("telling").join(
        _describe_themes(clustered), "theme_no"
    )
    return lookup_join(tokenized, text_themes, ["wording"]).select(
        "doc_id", "name", "theme_no", "theme_words"
    )


def learn_text_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules text theme of each served card, with the theme's top keywords."""
    return cluster_text_themes(read_table(spark, data_dir, "served_cards"))


def _extract_keywords(tokenized: DataFrame) -> DataFrame:
    """Collect keywords and their IDF (`telling`) per distinct text (`wording`), dropping texts without keywords."""
    distinct_texts, metrics = materialize_with_metrics(
        tokenized.select("wording", "words").distinct()
    )
    tokens = distinct_texts.select("wording", F.explode("words").alias("word"))
    vocab = (
        tokens.groupBy("word")
        .count()
        .filter(F.col("count").between(2, metrics["rows"] / 2))
    )
    entry = F.struct("word", F.log(metrics["rows"] / F.col("count")).alias("rarity"))
    return (
        lookup_join(tokens, vocab, ["word"], "inner")
        .groupBy("wording")
        .agg(F.collect_list(entry).alias("telling"))
    )


def _describe_themes(clustered: DataFrame) -> DataFrame:
    """Return each theme's highest-weighted keywords as a comma-separated string."""
    keywords = clustered.select(
        "theme_no", F.size("telling").alias("n_words"), F.inline("telling")
    )
    weight = F.round(F.sum(F.col("rarity") / F.sqrt("n_words")), 6)
    weights = keywords.groupBy("theme_no", "word").agg(weight.alias("weight"))
    top_words = top_per_group(
        weights, ["theme_no"], [F.desc("weight"), "word"], WORDS_PER_THEME, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("theme_no").agg(
        F.array_join(sorted_words, ", ").alias("theme_words")
    )
