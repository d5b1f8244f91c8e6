"""Build a paginated mirror of the catalogue from the final cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.documents import card_struct
from cardloom.operators.ordered import paginate
from cardloom.schemas import CARD_ORDER
from cardloom.sources.tables import read_table
from cardloom.storage.layers import DatePartitionedLayer
from cardloom.storage.workspace import Workspace, scratch_scope

CARDS_PER_PAGE = 100


def paginate_cards(cards: DataFrame, page_size: int = CARDS_PER_PAGE) -> DataFrame:
    """Paginate each day's cards in name order. Each page includes the day's card count and the next page number."""
    page_no = F.col("page_no")
    total_cards = F.col("group_size")
    return paginate(cards, ["run_date"], CARD_ORDER, card_struct(), page_size).select(
        "run_date",
        page_no,
        F.array_size("items").alias("n_cards"),
        total_cards.alias("total_cards"),
        F.when(page_no * page_size < total_cards, page_no + 1).alias("next_page"),
        F.col("items").alias("cards"),
    )


def write_mirror(
    cards: DataFrame, mirror: DatePartitionedLayer, page_size: int = CARDS_PER_PAGE
) -> DataFrame:
    """Overwrite the mirror partition for each day in `cards`, one JSON line per page, and read the mirror back."""
    with scratch_scope():
        pages = paginate_cards(cards, page_size)
        mirror.write(pages)
    return mirror.read(pages.drop("run_date").schema.toNullable())


def repage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every day in the final layer as pages of 100 cards."""
    mirror = DatePartitionedLayer(Workspace(spark, "mirror").root)
    return write_mirror(read_table(spark, data_dir, "final_cards"), mirror)
