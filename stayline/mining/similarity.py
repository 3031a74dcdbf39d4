"""Set similarity search that matches each stay to another patient's stay by diagnosis codes.

Two stays are neighbours when their code sets have a Jaccard similarity of at least 0.5. Only one
neighbour per stay is required, which avoids an all-pairs comparison.

* Narrow stays (at most ``MAX_NARROW_CODES`` codes, the vast majority) enumerate every subset that
  could be their intersection with a neighbour. Stays that share a subset are neighbours if their
  code sets are small enough, so each is only compared with a few representatives of that subset.
* Pairs involving a wide stay are blocked on a signature: their few rarest shared codes. Each stay
  enumerates its possible signatures and is first compared with a few representatives of each.
* Stays that remain unmatched are compared with all stays that share a signature. A bitmap filter
  prunes nearly all dissimilar pairs within that join, so they are never shuffled.

The number of blocking keys per stay depends only on its own codes, not on the number of stays.
Every stay that has a neighbour is matched, and every match is verified with the exact similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.operators.joins import lookup_join, salted_join
from stayline.operators.skew import estimate_num_partitions
from stayline.plans.codes import code_sets
from stayline.sources.scratch import materialise, materialise_and_count

MIN_CODES = 3
MAX_NARROW_CODES = 8
# Signature length, keyed by the minimum code count of a pair's larger stay. Wider stays have more
# combinations to enumerate, so they use shorter signatures.
SIGNATURE_CODES = {MAX_NARROW_CODES + 1: 4, 13: 3, 33: 2, 129: 1}
SIGNATURE_REPRESENTATIVES = 8
BITMAP_WORDS = 4
STAYS_PER_TASK = 50_000
PROBES_PER_TASK = 5_000


def _build_stay_profiles(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Build code profiles for eligible stays, with surrogate keys ``stay`` and ``patient``."""
    eligible_stays, stay_count = materialise_and_count(
        stays.join(code_sets(diagnoses), "encounter_id")
        .selectExpr("encounter_id", "patient_key", "codes", "size(codes) AS size")
        .filter(F.col("size") >= MIN_CODES)
    )
    id_columns = ["patient_key", "encounter_id"]
    indexed_stays = materialise(
        eligible_stays.repartitionByRange(
            estimate_num_partitions(stays.sparkSession, stay_count, STAYS_PER_TASK),
            *id_columns,
        )
        .sortWithinPartitions(*id_columns)
        .withColumn("stay", F.monotonically_increasing_id())
    )
    return indexed_stays.selectExpr(
        "*",
        "if(patient_key IS NULL, NULL, xxhash64(patient_key)) AS patient",
        "transform(codes, code -> xxhash64(code)) AS hashes",
    )


def _build_subset_buckets(profiles: DataFrame) -> DataFrame:
    """Explode narrow stays into one row per subset containing at least half of their codes."""
    hash_exprs = (
        f"if(bit_get(subset, {i}) = 1, hashes[{i}], 0)" for i in range(MAX_NARROW_CODES)
    )
    return (
        profiles.filter(F.col("size") <= MAX_NARROW_CODES)
        .withColumn("subset", F.expr("explode(sequence(1, shiftleft(1, size) - 1))"))
        .withColumn("shared", F.bit_count("subset"))
        .filter("2 * shared >= size")
        .selectExpr(
            "stay", "patient", "size", "shared", f"{' ^ '.join(hash_exprs)} AS bucket"
        )
    )


def _match_by_subset(buckets: DataFrame) -> DataFrame:
    """Pair each stay with its most similar representatives from other patients.

    At most one representative per bucket and code set size is considered for each stay.
    """
    representatives = buckets.groupBy("bucket", F.col("size").alias("other_size")).agg(
        F.min("stay").alias("low"),
        F.min_by("patient", "stay").alias("low_patient"),
        F.max("stay").alias("high"),
        F.max_by("patient", "stay").alias("high_patient"),
    )
    representatives = representatives.withColumn(
        "high", F.expr("if(high_patient <> low_patient, high, NULL)")
    )
    similarity_window = Window.partitionBy("stay").orderBy(
        F.expr("shared / (size + other_size)").desc()
    )
    return (
        salted_join(buckets, representatives, ["bucket"])
        .filter("other_size <= 3 * shared - size")
        .filter("patient IS NOT NULL AND low_patient IS NOT NULL")
        .withColumn("other_stay", F.expr("if(low_patient = patient, high, low)"))
        .filter("other_stay IS NOT NULL")
        .withColumn("place", F.rank().over(similarity_window))
        .filter("place = 1")
        .select("stay", "other_stay")
    )


def _rank_codes_by_rarity(profiles: DataFrame) -> DataFrame:
    """Sort codes rarest first and build a bitmap, for wide stays and their possible neighbours."""
    codes = profiles.filter(2 * F.col("size") > MAX_NARROW_CODES).select(
        "stay", "patient", "size", F.explode("hashes").alias("code")
    )
    word_index = f"pmod(code >> 6, {BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(code & 63))"
    bitmap_exprs = (
        f"bit_or(if({word_index} = {i}, {bit_mask}, 0)) AS bits{i}"
        for i in range(BITMAP_WORDS)
    )
    ranked_codes = F.sort_array(F.collect_list(F.struct("count", "code")))["code"]
    return (
        lookup_join(codes, codes.groupBy("code").count(), ["code"])
        .repartition(
            estimate_num_partitions(
                profiles.sparkSession, profiles.count(), STAYS_PER_TASK
            ),
            "stay",
        )
        .groupBy("stay", "patient", "size")
        .agg(ranked_codes.alias("ranked"), *map(F.expr, bitmap_exprs))
    )


def _explode_signatures(ranked_profiles: DataFrame) -> DataFrame:
    """Explode stays into one row per possible signature, as the ``larger`` or smaller of a pair.

    Neighbours share at least a third of their combined size, and the smaller is at least half the
    size of the larger. All other shared codes rank after the signature, so it can skip at most
    ``spare`` codes.
    """
    min_sizes = list(SIGNATURE_CODES)
    max_sizes = [*(size - 1 for size in min_sizes[1:]), "2 * size"]
    stack_args = ", ".join(
        f"{is_larger}, {min_size}, {max_size}, {SIGNATURE_CODES[min_size]}"
        for min_size, max_size in zip(min_sizes, max_sizes)
        for is_larger in (True, False)
    )
    min_overlap = (
        "if(larger, ceil(size / 2), ceil((size + greatest(size, fewest)) / 3))"
    )
    signatures = (
        ranked_profiles.selectExpr(
            "*",
            f"stack({2 * len(min_sizes)}, {stack_args}) AS (larger, fewest, most, n)",
        )
        .filter("size <= most AND if(larger, size, 2 * size) >= fewest")
        .selectExpr(
            "*", f"int(size - {min_overlap}) AS spare", "0 AS skipped", "0L AS bucket"
        )
    )
    for i in range(max(SIGNATURE_CODES.values())):
        skip_expr = f"explode(sequence(skipped, if({i} < n, spare, skipped)))"
        signatures = signatures.withColumn("skipped", F.expr(skip_expr)).withColumn(
            "bucket", F.expr(f"if({i} < n, bucket ^ ranked[{i} + skipped], bucket)")
        )
    return signatures.select(
        *ranked_profiles.drop("ranked").columns, "bucket", "larger"
    )


def _select_signature_representatives(signatures: DataFrame) -> DataFrame:
    """Select the stays with the fewest codes per signature, using a per-signature tie-breaker."""
    size_window = Window.partitionBy("bucket", "larger").orderBy(
        "size", F.xxhash64("bucket", "stay")
    )
    ranked_stays = signatures.withColumn("place", F.row_number().over(size_window))
    return ranked_stays.filter(F.col("place") <= SIGNATURE_REPRESENTATIVES).drop(
        "place"
    )


def _generate_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join larger and smaller stays on signature, pruning pairs by bitmap Hamming distance.

    Each differing bit implies at least one code that only one of the two stays has.
    """
    join_keys = ["bucket", "larger"]
    targets = targets.withColumn("larger", ~F.col("larger")).withColumnsRenamed(
        {name: f"other_{name}" for name in targets.columns if name not in join_keys}
    )
    hamming_distance = " + ".join(
        f"bit_count(bits{i} ^ other_bits{i})" for i in range(BITMAP_WORDS)
    )
    return (
        salted_join(probes, targets, join_keys, max_rows=PROBES_PER_TASK)
        .filter(
            f"other_patient <> patient AND 3 * ({hamming_distance}) <= size + other_size"
        )
        .select("stay", "other_stay")
    )


def _select_best_neighbours(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Verify candidates with exact Jaccard similarity and keep each stay's best match."""
    neighbour_profiles = profiles.selectExpr(
        "stay AS other_stay", "encounter_id AS neighbour", "codes AS other_codes"
    )
    return (
        salted_join(
            materialise(candidates.distinct()), neighbour_profiles, ["other_stay"]
        )
        .join(profiles, "stay")
        .withColumn("shared", F.size(F.array_intersect("codes", "other_codes")))
        .withColumn(
            "similarity", F.expr("shared / (size + size(other_codes) - shared)")
        )
        .filter("similarity >= 0.5")
        .groupBy("encounter_id")
        .agg(F.expr("max((similarity, neighbour)) AS best"))
        .selectExpr(
            "encounter_id",
            "best.neighbour AS neighbour_encounter_id",
            "best.similarity",
        )
    )


def find_neighbours(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return one neighbour per stay, with the exact Jaccard similarity.

    Stays with fewer than ``MIN_CODES`` codes or with no neighbour are omitted.
    """
    profiles = _build_stay_profiles(stays, diagnoses)
    ranked_profiles = materialise(_rank_codes_by_rarity(profiles))
    signatures = _explode_signatures(ranked_profiles)
    candidates = _match_by_subset(_build_subset_buckets(profiles)).unionByName(
        _generate_candidate_pairs(
            signatures, _select_signature_representatives(signatures)
        )
    )
    matched = materialise(_select_best_neighbours(candidates, profiles))
    unmatched = profiles.join(matched, "encounter_id", "left_anti")
    probes = _explode_signatures(
        materialise(ranked_profiles.join(unmatched, "stay", "left_semi"))
    )
    return matched.unionByName(
        _select_best_neighbours(_generate_candidate_pairs(probes, signatures), profiles)
    )
