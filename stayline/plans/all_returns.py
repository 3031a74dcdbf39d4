"""List and count all returns of a stay, whereas ``returns`` finds only the first.

Each patient's stays are indexed in admission order, so the admissions in a stay's follow-up window
form an index range. Sets of admissions are stored as bitmaps, one row per 64-bit ``word``. A stay
is never compared with an admission more than one word away from one of its returns.

Counting with bitmaps would still take quadratic time for a placeholder patient's undischarged
stays. Inclusion-exclusion avoids this: the number of admissions sharing *any* code is derived from
the number having *all* codes of each subset, and those are differences of running counts. This is
only practical when both sides have few codes, and therefore few subsets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import calendar_days_between
from stayline.operators.joins import ROWS_PER_PAIRING_TASK, salted_join
from stayline.operators.pruning import BloomFilter
from stayline.operators.scans import before, with_running_aggregates
from stayline.operators.unions import union_all
from stayline.plans.codes import with_code_set
from stayline.plans.cohort import anchor
from stayline.plans.returns import find_hot_patients
from stayline.rules import DEFAULT_RULES
from stayline.sources.scratch import materialise

# A stay with more codes than this is "wide": it has too many subsets to enumerate.
MAX_NARROW_CODES = 8
# Above this many admissions in a follow-up window, inclusion-exclusion is cheaper than bitmaps.
MAX_BITMAP_ADMISSIONS = 256
ADMISSIONS_PER_SLICE = 4096

INDEX_COLUMNS = ("own", "first", "beyond")


def _with_admission_indexes(
    stays: DataFrame, horizon: timedelta, counted: str = "true"
) -> DataFrame:
    """Add the stay's admission index ``own`` and its follow-up range [``first``, ``beyond``).

    Only admissions that satisfy the SQL predicate ``counted`` increment the index.
    """
    timeline = stays.withColumns(
        {"anchor": anchor(), "deadline": anchor() + horizon}
    ).selectExpr(
        "patient_key",
        "encounter_id",
        f"{counted} AS counted",
        "stack(3, admission_date, 0, anchor, 1, deadline, 2) AS (at, kind)",
    )
    running_counts = with_running_aggregates(
        timeline,
        ["patient_key"],
        ["at", "kind", "encounter_id"],
        hot=find_hot_patients(stays),
        admitted=before(F.sum, F.expr("int(kind = 0 AND counted)")),
    )
    indexes = running_counts.groupBy("encounter_id").agg(
        *(
            F.expr(f"coalesce(max(admitted) FILTER (WHERE kind = {kind}), 0) AS {name}")
            for kind, name in enumerate(INDEX_COLUMNS)
        )
    )
    return stays.join(indexes, "encounter_id")


def _explode_follow_up_masks(indexed_stays: DataFrame) -> DataFrame:
    """Explode each stay to one row per ``word`` of its follow-up range, with the mask ``bits``."""
    words = "explode(sequence(first div 64, (beyond - 1) div 64))"
    mask = """
        shiftleft(-1L, int(greatest(first - 64 * word, 0)))
        & shiftrightunsigned(-1L, int(greatest(64 * (word + 1) - beyond, 0)))"""
    exploded = indexed_stays.filter("first < beyond").withColumn("word", F.expr(words))
    return exploded.withColumn("bits", F.expr(mask))


def _open_stay_return_bitmaps(
    open_stays: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Build each open stay's return bitmap: the follow-up admissions that share one of its codes."""
    by_code = admissions.withColumn("code", F.explode("codes"))
    code_bitmaps = by_code.groupBy(
        "patient_key", "code", F.expr("own div 64 AS word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(own % 64))) AS with_code"))
    return (
        _explode_follow_up_masks(
            open_stays.withColumn("code", F.explode("codes")).drop("codes")
        )
        .join(code_bitmaps, ["patient_key", "code", "word"])
        .filter("bits & with_code <> 0")
        .groupBy("encounter_id", "word")
        .agg(F.expr("bit_or(bits & with_code) AS bits"))
    )


def _bitmap_count_terms(open_stays: DataFrame, admissions: DataFrame) -> DataFrame:
    bitmaps = _open_stay_return_bitmaps(open_stays, admissions)
    return bitmaps.selectExpr("encounter_id", "bigint(bit_count(bits)) AS term")


def _inclusion_exclusion_terms(
    open_stays: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Compute signed running counts that sum to each open stay's return count in ``admissions``."""

    def explode_code_subsets(stays: DataFrame, *columns: str) -> DataFrame:
        subset_masks = F.expr("explode(sequence(1, shiftleft(1, size(codes)) - 1))")
        subset = "filter(codes, (code, place) -> bit_get(choice, place) = 1) AS subset"
        exploded = stays.filter("size(codes) > 0").withColumn("choice", subset_masks)
        return exploded.selectExpr("patient_key", subset, *columns)

    probes = explode_code_subsets(
        open_stays, "encounter_id", "stack(2, first, -1, beyond, 1) AS (number, sign)"
    )
    events = explode_code_subsets(admissions, "own AS number", "1 AS admission")
    running_counts = with_running_aggregates(
        probes.unionByName(events, allowMissingColumns=True),
        ["patient_key", "subset"],
        ["number", "admission"],
        slice_by=F.expr(f"number div {ADMISSIONS_PER_SLICE}"),
        earlier=before(F.sum, F.col("admission")),
    )
    term = "sign * if(size(subset) % 2 = 1, earlier, -earlier) AS term"
    return running_counts.selectExpr("encounter_id", term).filter("term IS NOT NULL")


def count_returns(
    stays: DataFrame, diagnoses: DataFrame, horizon: timedelta = DEFAULT_RULES.horizon
) -> DataFrame:
    """Compute ``return_count`` for each stay that has a return, without enumerating the pairs."""
    indexed_stays = materialise(
        with_code_set(_with_admission_indexes(stays, horizon), diagnoses)
    )
    is_wide = f"size(codes) > {MAX_NARROW_CODES}"
    use_subsets = F.expr(f"beyond - first > {MAX_BITMAP_ADMISSIONS} AND NOT {is_wide}")
    open_stays = indexed_stays.filter("discharge_date IS NULL")
    terms = [
        indexed_stays.filter("discharge_date IS NOT NULL").selectExpr(
            "encounter_id",
            "beyond - first - int(first <= own AND own < beyond) AS term",
        ),
        _bitmap_count_terms(open_stays.filter(~use_subsets), indexed_stays),
    ]
    high_fanout_stays = open_stays.filter(use_subsets)
    if not high_fanout_stays.isEmpty():
        candidates = BloomFilter(high_fanout_stays, "patient_key")(indexed_stays)
        reindexed = materialise(
            _with_admission_indexes(
                candidates.drop(*INDEX_COLUMNS), horizon, counted=is_wide
            )
        )
        reindexed_high_fanout = reindexed.join(
            high_fanout_stays, "encounter_id", "left_semi"
        )
        terms.append(
            _inclusion_exclusion_terms(
                high_fanout_stays, candidates.filter(f"NOT {is_wide}")
            )
        )
        terms.append(
            _bitmap_count_terms(reindexed_high_fanout, reindexed.filter(is_wide))
        )
    counts = (
        union_all(terms)
        .groupBy("encounter_id")
        .agg(F.sum("term").alias("return_count"))
    )
    return counts.filter("return_count > 0")


def return_pairs(
    stays: DataFrame, diagnoses: DataFrame, horizon: timedelta = DEFAULT_RULES.horizon
) -> DataFrame:
    """List every (stay, return) pair with the days between them and their shared code count.

    The output is quadratic in the number of a patient's stays per horizon, so nothing else in
    this library is built on it.
    """
    indexed_stays = materialise(
        with_code_set(_with_admission_indexes(stays, horizon), diagnoses)
    )
    open_bitmaps = _open_stay_return_bitmaps(
        indexed_stays.filter("discharge_date IS NULL"), indexed_stays
    )
    bitmaps = _explode_follow_up_masks(
        indexed_stays.filter("discharge_date IS NOT NULL")
    ).unionByName(indexed_stays.join(open_bitmaps, "encounter_id"))
    admissions = indexed_stays.selectExpr(
        "patient_key",
        "own div 64 AS word",
        "struct(encounter_id, admission_date, codes, own) back",
    )
    return (
        salted_join(
            bitmaps, admissions, ["patient_key", "word"], max_rows=ROWS_PER_PAIRING_TASK
        )
        .filter("bit_get(bits, int(back.own % 64)) = 1 AND back.own <> own")
        .select(
            F.col("encounter_id").alias("index_encounter_id"),
            F.col("back.encounter_id").alias("return_encounter_id"),
            F.expr("if(discharge_date IS NULL, 'open', 'discharged') AS path"),
            calendar_days_between(anchor(), "back.admission_date").alias(
                "days_to_return"
            ),
            F.expr("bigint(size(array_intersect(codes, back.codes))) AS shared_codes"),
        )
    )
