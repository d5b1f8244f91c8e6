"""URL filtering by allow/block lists and association rules mined from labelled URLs. No Python runs on the executors."""

import math
from collections.abc import Iterator, Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join, repeated
from cardloom.operators.ranking import first_per_group
from cardloom.storage.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the `host` (ASCII-lowercased), `path` and `query` after the first '://'. All are empty if it is missing."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)
        for group in (1, 2, 3)
    )
    return {
        "host": F.translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
        "query": query,
    }


def tokenize_url(url: Column) -> Column:
    """Return a URL's sorted, distinct, lowercase alphabetic tokens, each prefixed with its part, e.g. 'host:casino'."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                *(
                    tokenize_part(name, part)
                    for name, part in parse_url_parts(url).items()
                )
            )
        )
    )


def apply_listed_rules(pages: DataFrame, listed_rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of `url`, plus the longest matching `rule` and its `verdict` (both null if no match).

    `listed_rules` maps rules like 'example.org/en/' to 'allow' or 'block'. A rule matches its host and all subdomains
    by path prefix. Ties in length go to the first rule listed. Existing columns of the same name are overwritten.
    """
    match_exprs = []
    for rule in sorted(listed_rules, key=len, reverse=True):
        host, slash, path_prefix = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(slash + path_prefix)
        match_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(listed_rules[rule]).alias("verdict"),
                ),
            )
        )
    best_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parts = parse_url_parts(F.col("url"))
    parsed = pages.withColumns({"host": parts["host"], "path": parts["path"]})
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_count: int = 5,
    max_basket_size: int = 10,
) -> DataFrame:
    """Mine the minimal token itemsets (`items`) that imply 'block', with their `support` count and `confidence`.

    `labelled_urls` has `url` and `verdict`. A rule must match at least a `min_support` fraction of the blocked rows,
    and at least `min_count` of them. Rows with a null or unknown verdict are ignored, duplicate rows are all counted,
    and the result is empty if no rows are blocked.

    A long, frequently repeated URL has exponentially many frequent itemsets. FP-growth therefore receives only the
    `max_basket_size` highest-confidence frequent tokens of each blocked URL, and URLs with more also get a level-wise
    search. The limit only divides the work and never changes the rules. Support and confidence cover all rows.
    """
    blocked_sum = F.sum("blocked").alias("blocked")
    seen_sum = F.sum("seen").alias("seen")
    by_tokens = labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy(
        tokenize_url(F.col("url")).alias("tokens")
    )
    label_counts = by_tokens.agg(
        F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
        F.count("*").alias("seen"),
    )
    examples, example_metrics = materialize_with_metrics(
        label_counts, blocked=F.zeroifnull(F.sum("blocked"))
    )
    min_support_count = max(
        math.ceil(min_support * example_metrics["blocked"]), min_count, 1
    )

    exploded = examples.withColumn("token", F.explode("tokens"))
    frequent_tokens = (
        exploded.groupBy("token")
        .agg(blocked_sum, seen_sum)
        .filter(F.col("blocked") >= min_support_count)
    )
    token_confidence = frequent_tokens.select(
        "token", (F.col("blocked") / F.col("seen")).alias("share")
    )
    blocked_tokens = exploded.filter(F.col("blocked") > 0).select(
        F.xxhash64("tokens").alias("example"), "blocked", "token"
    )
    scored_tokens = lookup_join(blocked_tokens, token_confidence, ["token"], "inner")
    ranked_tokens = F.sort_array(F.collect_set(F.struct("share", "token")), asc=False)[
        "token"
    ]
    is_oversized = F.size("tokens") > max_basket_size
    baskets, basket_metrics = materialize_with_metrics(
        scored_tokens.groupBy("example", "blocked").agg(ranked_tokens.alias("tokens")),
        total=F.zeroifnull(F.sum("blocked")),
        long=F.count_if(is_oversized),
    )

    truncated_baskets = baskets.select(
        "example", "blocked", F.slice("tokens", 1, max_basket_size).alias("items")
    )
    transactions = repeated(
        truncated_baskets, F.col("blocked"), basket_metrics["total"]
    )
    # FP-growth rounds minSupport up to a row count, so subtracting half a row gives exactly min_support_count.
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=(min_support_count - 0.5)
        / max(basket_metrics["total"], min_support_count),
    )
    candidates = materialize(fp_growth.fit(transactions).freqItemsets.select("items"))

    scored_itemsets = _score_itemsets(examples, candidates)
    if basket_metrics["long"]:
        levels = _iter_frequent_itemsets(
            examples,
            baskets.filter(is_oversized).select("tokens"),
            min_support_count,
            min_confidence,
        )
        all_itemsets = reduce(
            DataFrame.unionByName, levels, scored_itemsets
        ).withColumn("sorted", F.sort_array("items"))
        scored_itemsets = first_per_group(all_itemsets, ["sorted"], ["items"])
    strong_rules = materialize(
        scored_itemsets.filter(F.col("confidence") >= min_confidence).select(
            "items", "support", "confidence"
        )
    )
    redundant_rules = _match_rules(
        strong_rules.select(F.col("items").alias("tokens")), strong_rules
    ).filter(F.size("items") < F.size("tokens"))
    return materialize(
        strong_rules.join(
            redundant_rules.select(F.col("tokens").alias("items")), "items", "left_anti"
        )
    )


def filter_urls(
    pages: DataFrame, listed_rules: Mapping[str, str], mined_rules: DataFrame
) -> DataFrame:
    """Run `apply_listed_rules`, then block unmatched pages that match one of `mined_rules` and allow the rest.

    Also adds the tokens of the highest-confidence matching `mined_rule` (ties go to the last in sort order) and its
    `confidence`. A null or malformed URL has no tokens and is allowed. Each input row yields one row, even duplicates.
    Existing columns of the same name are overwritten. All others pass through one join, so drop wide columns first.
    """
    tokens = tokenize_url(F.col("url")).alias("tokens")
    best_rule = F.max(
        F.struct("confidence", F.sort_array("items").alias("items"))
    ).alias("best")
    mined_matches = (
        _match_rules(pages.select(tokens), mined_rules).groupBy("tokens").agg(best_rule)
    )
    with_listed_rule = apply_listed_rules(
        pages.drop("mined_rule", "confidence"), listed_rules
    )
    joined = lookup_join(
        with_listed_rule.select(F.struct("*").alias("row"), tokens),
        mined_matches,
        ["tokens"],
    )
    with_mined_rule = joined.select(
        "row.*", F.col("best.items").alias("mined_rule"), "best.confidence"
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return with_mined_rule.withColumn("verdict", F.coalesce("verdict", mined_verdict))


def _score_itemsets(examples: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add each itemset's matching row count (`seen`), blocked row count (`support`) and their ratio (`confidence`)."""
    counts = F.sum("seen").alias("seen"), F.sum("blocked").alias("support")
    itemset_counts = (
        _match_rules(examples, itemsets).groupBy(itemsets.columns).agg(*counts)
    )
    return itemset_counts.withColumn("confidence", F.col("support") / F.col("seen"))


def _iter_frequent_itemsets(
    examples: DataFrame,
    baskets: DataFrame,
    min_support_count: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield the scored frequent itemsets in `baskets` that could be minimal rules, one DataFrame per itemset size.

    No proper subset of a minimal rule reaches `min_confidence`, or has a token it could drop and still match the same
    rows (the free sets of Boulicaut, Bykowski and Rigotti, 2003). Tokens that always co-occur are thus pruned as pairs.
    """
    baskets = baskets.distinct()
    is_extendable = F.col("confidence") < min_confidence
    tokens = baskets.select(F.explode("tokens").alias("token")).distinct()
    candidates = tokens.select(
        F.array("token").alias("items"), F.lit(math.inf).alias("part_seen")
    )
    while True:
        free_itemsets = _score_itemsets(examples, candidates).filter(
            (F.col("support") >= min_support_count)
            & (F.col("seen") < F.col("part_seen"))
        )
        level, metrics = materialize_with_metrics(
            free_itemsets.drop("part_seen"), open=F.count_if(is_extendable)
        )
        yield level
        if metrics["open"] < 2:
            return
        subsets = _match_rules(baskets, level.filter(is_extendable))
        extensions = subsets.select(
            "items", "seen", F.explode(F.array_except("tokens", "items")).alias("added")
        ).distinct()
        extended_items = F.concat("items", F.array("added"))
        rarest = F.min(
            F.struct(F.col("seen").alias("part_seen"), extended_items.alias("items"))
        ).alias("rarest")
        supersets = extensions.groupBy(F.sort_array(extended_items)).agg(
            rarest, F.count("*").alias("open_parts")
        )
        candidates = materialize(
            supersets.filter(F.col("open_parts") == F.size("rarest.items")).select(
                "rarest.*"
            )
        )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `items` are a subset of its `tokens`.

    The inverted index keys each rule by its first item only, which the mining step arranges to be a rare one.
    """
    inverted_index = rules.withColumn("token", F.col("items")[0])
    candidates = lookup_join(
        df.withColumn("token", F.explode("tokens")), inverted_index, ["token"], "inner"
    )
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)
