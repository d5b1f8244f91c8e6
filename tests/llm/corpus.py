"""Small synthetic corpora and reference implementations for checking results."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import create_small_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key place line lines number document group label tile digest block serial position size first words "
    "tokens items token kept score reason n_words n_lines length start rank vector others"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ba", "do", "ki", "lu", "me", "no", "ra", "ti"),
) -> str:
    """Generate text from synthetic words, about a third of which are short and frequent."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 4, 5)))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def make_labelled_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string, lang string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
