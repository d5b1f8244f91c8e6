"""Corpus-wide exact and near-duplicate line removal, using only built-in DataFrame functions.

Two lines within k word edits become equal once at most k words are deleted from each (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007). Each line's deletion variants are hashed into join keys to generate
candidate pairs, which are then verified by edit distance.

The `place` column identifies a line by document key and line number. The smallest `place` is the first occurrence.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join, prefilter_by_bitmap
from cardloom.operators.ranking import first_per_group
from cardloom.storage.workspace import materialize

_OTHER_WHITESPACE = "\t\x0b\x0c\r"


def dedupe_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 6) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `n_removed_lines`, keeping every row of `docs`.

    Lines are compared word by word, ignoring whitespace differences. A line is removed if any earlier line, retained
    or not, has the same words, or if both have at least `min_words` words and differ by at most `max_edits` word
    insertions, deletions or substitutions. Lines are ordered by `doc_id`, then by line number.

    Blank lines and null texts are preserved, and a text with all lines removed becomes empty. Null ids sort first.
    Different texts with the same id are ordered by hash, while rows with the same id and text are treated as one
    document and get the same result. The two added columns are overwritten if present; all others pass through.
    """
    # Compute the document key before the explode to avoid rehashing the text for every line.
    keyed_docs = docs.select(_document_key().alias("document"), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.select(F.struct("document", "number").alias("place"), "line")
    first_occurrences = materialize(
        _find_first_occurrences(lines.filter(~_is_blank(F.col("line"))), min_words)
    )
    retained_lines = first_occurrences.select("place")
    if max_edits:
        candidates = materialize(
            _with_text(_find_candidate_lines(first_occurrences, max_edits), lines)
        )
        retained_lines = retained_lines.join(
            _find_near_duplicates(candidates, max_edits), "place", "left_anti"
        )
    return _rebuild_documents(docs, retained_lines)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _normalize_whitespace(line: Column) -> Column:
    # The regex is much more expensive than the substring checks, so apply it only to the few lines that need it.
    needs_regex = reduce(
        or_, (line.contains(space) for space in ("  ", *_OTHER_WHITESPACE))
    )
    return F.trim(
        F.when(needs_regex, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _find_first_occurrences(lines: DataFrame, min_words: int) -> DataFrame:
    """Return the first `place` of each distinct line, with blocking keys (`halves`) if it has at least `min_words`.

    A single edit leaves either the first or the last half of a line unchanged. Both halves are hashed for the line's
    word count and for that count plus one. Half lengths are rounded down to three significant bits so that the two
    cases usually produce the same keys.
    """
    line = F.col("line")
    normalized = lines.withColumn("line", _normalize_whitespace(line))
    with_counts = normalized.withColumn(
        "words", F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    )
    half_hashes = []
    for word_count in (F.col("words"), F.col("words") + 1):
        half = F.shiftright(word_count, 1)
        dropped_bits = F.greatest(F.length(F.bin(half)) - 3, F.lit(0))
        half = F.call_function(
            "shiftleft", F.call_function("shiftright", half, dropped_bits), dropped_bits
        )
        half_hashes += [
            F.xxhash64(n, F.call_function("substring_index", line, F.lit(" "), n))
            for n in (half, -half)
        ]
    hashed = with_counts.select(
        "place",
        F.xxhash64(line).alias("hash"),
        F.crc32(line.cast("binary")).alias("checksum"),
        F.when(
            F.col("words") >= min_words, F.array_distinct(F.array(*half_hashes))
        ).alias("halves"),
    )
    deduped = hashed.groupBy("hash", "checksum").agg(
        F.min("place").alias("place"), F.first("halves").alias("halves")
    )
    return deduped.select("place", "halves")


def _find_candidate_lines(first_occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each distinct line that may have a near duplicate. Only these need deletion variants."""
    if max_edits > 1:
        return first_occurrences.filter(F.col("halves").isNotNull()).select("place")
    blocking_keys = first_occurrences.select("place", F.explode("halves").alias("key"))
    return materialize(_filter_duplicate_keys(blocking_keys).select("place").distinct())


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs more than once. For the many rows with a unique key, only the key is shuffled."""
    duplicate_keys = materialize(
        df.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    return prefilter_by_bitmap(df, duplicate_keys, "key").join(
        duplicate_keys, "key", "left_semi"
    )


def _with_text(line_ids: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the normalized line for each `place`, returning one row even if the source row is duplicated."""
    key = F.xxhash64("place").alias("key")
    candidates = first_per_group(
        prefilter_by_bitmap(lines.select("*", key), line_ids.select(key), "key"),
        ["place"],
        [F.lit(0)],
    )
    return candidates.join(line_ids, "place", "left_semi").select(
        "place", _normalize_whitespace(F.col("line")).alias("line")
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate each line's variants with up to `max_edits` words deleted.

    Returns `place`, `key` (a hash of the remaining words) and `gaps` (a hash of the deleted positions).

    A key is the XOR of the hashes of all (word, position) pairs. Deleting a word shifts the following words left, so
    a cumulative XOR computes all of a line's keys in time linear in its length.
    """
    words = F.col("words")
    pos = F.col("at")
    word = F.col("word")
    next_gaps_hash = F.xxhash64("gaps").bitwiseXOR(pos)
    variants = frontier = lines.select(
        "place", "line", F.lit(0).cast("long").alias("gaps"), F.lit(0).alias("start")
    )
    for _ in range(max_edits - 1):
        tokenized = frontier.withColumn("words", F.split("line", " ")).filter(
            F.size(words) > F.greatest("start", F.lit(1))
        )
        variant_line = F.array_join(F.filter(words, lambda _, index: index != pos), " ")
        deletions = tokenized.withColumn(
            "at", F.explode(F.sequence("start", F.size(words) - 1))
        )
        frontier = deletions.select(
            "place",
            variant_line.alias("line"),
            next_gaps_hash.alias("gaps"),
            pos.alias("start"),
        )
        variants = variants.unionByName(frontier)

    # A trailing null sentinel means no further deletion. Repartition before the explode to avoid shuffling each word.
    padded = F.array_append(F.split("line", " "), F.lit(None).cast("string"))
    exploded = variants.repartition("place").select(
        "place", "gaps", "start", F.posexplode(padded).alias("at", "word")
    )
    word_hash, shifted_hash = (
        F.when(word.isNull(), 0).otherwise(F.xxhash64(word, pos - shift))
        for shift in (0, 1)
    )
    window = Window.partitionBy("place", "gaps").orderBy("at")
    shifted_xor = F.bit_xor(shifted_hash).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prefix_delta = F.bit_xor(word_hash.bitwiseXOR(shifted_hash)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    keyed = exploded.withColumn(
        "key", shifted_xor.bitwiseXOR(prefix_delta).bitwiseXOR(word_hash)
    ).filter(pos >= F.col("start"))
    return keyed.select(
        "place",
        "key",
        F.when(word.isNull(), F.col("gaps")).otherwise(next_gaps_hash).alias("gaps"),
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line within `max_edits` of an earlier line. `lines` must be distinct.

    Lines with the same variant and deleted positions align identically with any other line, so the earliest one
    represents the group. A million lines from one template thus produce a million pairs instead of a cross product.
    """
    variants = materialize(
        _filter_duplicate_keys(_generate_deletion_variants(lines, max_edits))
    )
    representatives = (
        variants.groupBy("key", "gaps")
        .agg(F.min("place").alias("earlier"))
        .drop("gaps")
        .distinct()
    )
    matches = lookup_join(
        variants.drop("gaps").distinct(), representatives, ["key"], "inner"
    ).filter(F.col("earlier") < F.col("place"))
    pairs = lookup_join(
        matches.drop("key").distinct(),
        lines.toDF("earlier", "other"),
        ["earlier"],
        "inner",
    )
    word_arrays = F.split("line", " ").alias("a"), F.split("other", " ").alias("b")
    pairs = pairs.join(lines, "place").select("place", *word_arrays)

    def slice_from_mismatch(col_name: str, skip: int) -> Column:
        return F.slice(col_name, F.col("differs") + skip, F.size(col_name)).alias(
            col_name
        )

    # For each edit, try substitution, deletion and insertion at the first mismatch. The remaining suffixes must match.
    for _ in range(max_edits):
        first_mismatch = F.array_position(
            F.zip_with("a", "b", lambda a, b: a.eqNullSafe(b)), False
        ).cast("int")
        edits = F.array(
            *(
                F.struct(slice_from_mismatch("a", a), slice_from_mismatch("b", b))
                for a, b in ((1, 1), (1, 0), (0, 1))
            )
        )
        pairs = pairs.withColumn(
            "differs", F.greatest(first_mismatch, F.lit(1))
        ).select("place", F.inline(edits))
    return pairs.filter(F.col("a") == F.col("b")).select("place")


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    line_numbers = retained_lines.groupBy("place.document").agg(
        F.collect_list("place.number").alias("numbers")
    )
    joined = lookup_join(
        docs.select(F.struct("*").alias("row"), _document_key().alias("document")),
        line_numbers,
        ["document"],
    )
    lines = F.col("lines")
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
    )
    retained_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("numbers", F.array()))
    )
    joined = joined.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "staying", retained_indices
    )
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.array_join(F.transform("staying", lambda index: lines[index]), "\n"),
        )
        .withField("n_lines", F.zeroifnull(F.array_size(lines)).cast("long"))
        .withField(
            "n_removed_lines",
            F.zeroifnull(F.array_size(lines) - F.array_size("staying")).cast("long"),
        )
    )
    return joined.select(F.inline(F.array(updated_row)))
