"""Detect benchmark contamination in documents, using only built-in functions.

A window with the same word count as a benchmark item slides over each document. Its SimHash is
looked up among those of the items of that size (see ``hamming``), and each candidate is verified by
the exact weighted Jaccard similarity of their shingles. Case and punctuation are ignored.

Shingles shared by many items, such as question boilerplate, have a weight below 1; shingles not in
the item have weight 1. A window's similarity is therefore at most the fraction of its shingles that
occur in items of its size, and windows where that fraction is too low are pruned before
fingerprinting. This loses no matches, and nearly all of the corpus skips fingerprints and shuffles.

Similar passages can still have distant fingerprints. Beyond the index radius, prefix filtering is
used: a window is verified against an item if it contains one of that item's rarest shingles, as
every match must.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import integer_range, let
from stayline.llm.corpus import pack_rows, row_key, unpack_rows, text_or_empty
from stayline.llm.hamming import hamming_join, simhash
from stayline.operators.joins import prepare_lookup, lookup_join
from stayline.operators.unions import union_all
from stayline.sources.scratch import materialise

# Use integer weights so that similarities do not depend on summation order.
_FULL_WEIGHT = 1000

# Thai, Lao, Burmese, Khmer, kana and Han have no spaces between words, so tokenise by character.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿々-ヿ㐀-鿿" r"豈-﫿ｦ-ﾟ\x{20000}-\x{3FFFF}"
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = (
    f"[a-z[{_WORD_CHARACTERS}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_WORD_CHARACTERS}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    At a similarity of 0.8, fingerprints differ in about 10 bits, and in over 14 bits 5% of the time.
    ``radius`` and ``blocks`` only determine which search finds a match and do not affect results.
    Items longer than ``max_item_words`` are split into even chunks that are matched separately.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    max_item_words: int = 200


def _extract_lowercase_words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_shingle_hashes(
    df: DataFrame, width: int, *passthrough_columns: str
) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its position (``at``) and ``hash``."""
    positions = df.withColumn(
        "at", F.explode(integer_range(0, F.size("words") - width + 1))
    )
    shingle = [F.col("words")[F.col("at") + offset] for offset in range(width)]
    return positions.select(
        *passthrough_columns, "at", F.xxhash64(*shingle).alias("hash")
    )


def _build_shingles(words: Column, width: int) -> Column:
    """Build shingles from a word array, numbering duplicates so that set operations count them."""

    def number_duplicates(sorted_shingles: Column) -> Column:
        def suffix_if_duplicate(shingle: Column, i: Column) -> Column:
            suffixed = F.concat_ws(
                "#", shingle, i + 1 - F.array_position(sorted_shingles, shingle)
            )
            return F.when(F.get(sorted_shingles, i - 1) == shingle, suffixed).otherwise(
                shingle
            )

        return F.transform(sorted_shingles, suffix_if_duplicate)

    starts = integer_range(1, F.size(words) - width + 2)
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )
    return let(F.sort_array(shingles), number_duplicates)


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Chunk, deduplicate and fingerprint benchmark items. ``size`` is the shingle count."""
    width = config.shingle_words
    n_words = F.size("words")
    n_parts = F.ceil(n_words / config.max_item_words)
    start, end = (
        F.floor((F.col("part") + offset) * n_words / n_parts) for offset in (-1, 0)
    )
    return materialise(
        benchmark.select("item_id", _extract_lowercase_words())
        .filter(n_words >= width)
        .withColumn("part", F.explode(F.sequence(F.lit(1), n_parts)))
        .withColumn("words", F.slice("words", start + 1, end - start))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {
                "item": F.xxhash64("words"),
                "shingles": _build_shingles(F.col("words"), width),
            }
        )
        .withColumns(
            {
                "size": F.size("shingles"),
                "target_fingerprint": simhash(F.col("shingles")),
            }
        )
    )


def _weight_shingles(items: DataFrame) -> DataFrame:
    """Weight each item's shingles by rarity and group them into ``levels`` of equal ``weight``."""
    shingles = items.select("item", "item_id", F.explode("shingles").alias("shingle"))
    shared_counts = shingles.groupBy("shingle").count().filter("count > 1")
    weight = F.expr(f"ceil({_FULL_WEIGHT} / (1 + ln(coalesce(count, 1)))) AS weight")
    return (
        lookup_join(shingles, shared_counts, ["shingle"], "left")
        .repartition("item")
        .groupBy("item", "item_id", weight)
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item", "item_id")
        .agg(F.collect_list(F.struct("weight", "shingles")).alias("levels"))
    )


def _min_shared_shingles(min_similarity: float) -> Column:
    """Return the minimum shingle overlap for a window to match an item of the same ``size``."""
    return F.greatest(
        F.lit(1), F.ceil(F.col("size") * min_similarity - 1e-9).cast("int")
    )


def _candidate_window_starts(min_similarity: float) -> Column:
    """Return the starts of windows that contain enough of the sorted positions in ``hits``."""
    hits = F.col("hits")
    size = F.col("size")
    min_hits = _min_shared_shingles(min_similarity)

    def starts_for_first_hit(i: Column) -> Column:
        min_start = F.greatest(
            F.lit(0), F.get(hits, i - 1) + 1, hits[i + min_hits - 1] - size + 1
        )
        return integer_range(min_start, hits[i] + 1)

    return F.flatten(
        F.transform(integer_range(0, F.size(hits) - min_hits + 1), starts_for_first_hit)
    )


def _build_candidate_windows(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``passage`` and ``fingerprint`` of every window that could match an item."""
    width = config.shingle_words
    item_hashes = (
        _explode_shingle_hashes(items, width, "size").select("hash", "size").distinct()
    )
    doc_hashes = _explode_shingle_hashes(
        docs.select(row_key(), _extract_lowercase_words()), width, "row_key"
    )
    candidates = (
        lookup_join(doc_hashes, item_hashes, ["hash"])
        .groupBy("row_key", "size")
        .agg(F.sort_array(F.collect_set("at")).alias("hits"))
        .withColumn("at", F.explode(_candidate_window_starts(config.min_similarity)))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("size", "at")).alias("windows"))
    )
    passages = materialise(
        docs.select(row_key(), text_or_empty())
        .join(prepare_lookup(candidates), "row_key")
        .select("row_key", "windows", _extract_lowercase_words())
        .select("row_key", "words", F.inline("windows"))
        .selectExpr(
            "row_key",
            "size",
            "at",
            f"slice(words, at + 1, size + {width - 1}) AS passage",
        )
    )
    fingerprint = simhash(_build_shingles(F.col("passage"), width))
    return materialise(passages.withColumn("fingerprint", fingerprint))


def _with_prefix_filter_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """Select each item's rarest shingles as ``marks``, taking one more than a match can miss."""
    item_columns = ["item", "size", "target_fingerprint"]
    shingles = items.select(*item_columns, F.explode("shingles").alias("shingle"))
    shared_counts = shingles.groupBy("size", "shingle").count().filter("count > 1")
    rarest_first = F.sort_array(
        F.collect_list(F.struct(F.coalesce("count", F.lit(1)), "shingle"))
    )
    prefix_length = F.greatest(
        F.lit(1), F.col("size") - _min_shared_shingles(min_similarity) + 1
    )
    return (
        lookup_join(shingles, shared_counts, ["size", "shingle"], "left")
        .groupBy(*item_columns)
        .agg(F.slice(rarest_first["shingle"], 1, prefix_length).alias("marks"))
    )


def _find_candidate_pairs(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each candidate (window, item) pair once, with its Hamming ``distance``."""
    targets = items.select("item", "size", "target_fingerprint")
    hamming_pairs = hamming_join(
        windows, targets, ["size"], config.radius, config.blocks
    )

    shingled = windows.withColumn(
        "shingles", _build_shingles(F.col("passage"), config.shingle_words)
    )
    probes = shingled.withColumn("shingle", F.explode_outer("shingles"))
    prefix_index = _with_prefix_filter_shingles(
        items, config.min_similarity
    ).withColumn("shingle", F.explode("marks"))
    prefix_pairs = (
        lookup_join(probes, prefix_index, ["size", "shingle"])
        .withColumn("distance", F.expr("bit_count(fingerprint ^ target_fingerprint)"))
        .filter(F.col("distance") > config.radius)
        .filter(F.col("shingle") == F.get(F.array_intersect("marks", "shingles"), 0))
    )
    return hamming_pairs.unionByName(prefix_pairs.select(*hamming_pairs.columns))


def _match_short_items(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> list[DataFrame]:
    """Return exact matches of items with fewer than ``width`` words, one DataFrame per length."""
    items = materialise(
        benchmark.select("item_id", _extract_lowercase_words())
        .filter(F.size("words").between(1, width - 1))
        .groupBy(
            F.size("words").alias("length"), F.array_join("words", " ").alias("shingle")
        )
        .agg(F.min("item_id").alias("item_id"))
    )

    def find_exact_matches(length: int) -> DataFrame:
        shingle = F.array_join(F.slice("words", F.col("first_word") + 1, length), " ")
        doc_shingles = (
            docs.select(row_key(), _extract_lowercase_words())
            .withColumn(
                "first_word", F.explode(integer_range(0, F.size("words") - length + 1))
            )
            .select("row_key", "first_word", shingle.alias("shingle"))
        )
        matches = lookup_join(
            doc_shingles, items.filter(F.col("length") == length), ["shingle"]
        )
        return matches.selectExpr(
            "row_key", "item_id", "first_word", "0 distance", "1D similarity"
        )

    return [
        find_exact_matches(length)
        for (length,) in items.select("length").distinct().collect()
    ]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return all matches: ``row_key``, ``item_id``, ``first_word``, ``distance``, ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Items with identical words are deduplicated to the
    smallest id. An item shorter than a shingle is treated as one shingle, and an item with no words
    never matches. A window may extend past the end of its text; missing words count as mismatches.
    """
    items = _prepare_benchmark_items(benchmark, config)
    candidates = _find_candidate_pairs(
        _build_candidate_windows(docs, items, config), items, config
    )

    def weighted_jaccard(shingles: Column) -> Column:
        def add_level(acc: Column, level: Column) -> Column:
            n_shared = F.size(F.array_intersect(level.shingles, shingles))
            union_delta = (
                level.weight * F.size(level.shingles) - _FULL_WEIGHT * n_shared
            )
            return F.array(acc[0] + level.weight * n_shared, acc[1] + union_delta)

        initial_sums = F.array(F.lit(0), F.col("size").cast("long") * _FULL_WEIGHT)
        return F.aggregate(
            "levels", initial_sums, add_level, lambda acc: acc[0] / acc[1]
        )

    similarity = let(
        _build_shingles(F.col("passage"), config.shingle_words), weighted_jaccard
    )
    scored = lookup_join(candidates, _weight_shingles(items), ["item"]).select(
        "row_key",
        "item_id",
        F.col("at").alias("first_word"),
        "distance",
        similarity.alias("similarity"),
    )
    short_item_matches = _match_short_items(docs, benchmark, config.shingle_words)
    matches = materialise(union_all([scored, *short_item_matches]))
    return matches.filter(F.col("similarity") >= config.min_similarity)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the best match, if any, for every row.

    Similarity ties go to the earliest window. Each row is checked by its own text, regardless of id.
    """
    match_columns = ["item_id", "first_word", "distance", "similarity"]
    sort_key = F.struct(-F.col("similarity"), "first_word", "item_id", "distance")
    best_matches = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("row_key")
        .agg(F.min_by(F.struct(*match_columns), sort_key).alias("best"))
    )
    joined = docs.select(row_key()).join(
        prepare_lookup(best_matches), "row_key", "left"
    )
    return joined.selectExpr(
        "row_key.doc_id", "best IS NOT NULL AS contaminated", "best.*"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, config).select("row_key").distinct()
    )
    return unpack_rows(
        pack_rows(docs, row_key()).join(
            prepare_lookup(contaminated_keys), "row_key", "left_anti"
        )
    )
