"""Test mining queries that avoid pairwise comparison against brute-force SQL."""

from __future__ import annotations

import random

import pytest

from stayline import read_sources
from stayline.mining.identities import cluster_linked_patient_keys
from stayline.mining.queries import frequent_diagnosis_sets, similar_stays_by_codes
from stayline.plain_sql import plain_sql
from tests.awkward_data import write_tables
from tests.comparison import assert_query_matches_sql, run_sql
from tests.rows import NOON, diagnosis, encounter, sorted_tuples


@pytest.fixture
def wide_stays_dir(tmp_path):
    """Write groups of stays with 3 to 40 codes each and similarities around 0.5."""
    rng = random.Random(4)
    encounters, diagnoses = [], []
    for group in range(150):
        codes = rng.sample(range(400), rng.choice([4, 6, 9, 10, 12, 14, 16, 24, 40]))
        for member in range(rng.randrange(2, 7)):
            encounter_id = f"E{group}-{member}"
            encounters.append(
                encounter(encounter_id, f"P{group}-{rng.randrange(4)}", NOON)
            )
            sampled_codes = rng.sample(codes, rng.randint(len(codes) // 2, len(codes)))
            diagnoses += [
                diagnosis(encounter_id, f"C{c}")
                for c in sampled_codes + rng.sample(range(400), member)
            ]
    return write_tables(tmp_path, encounters=encounters, diagnoses=diagnoses)


@pytest.fixture
def hot_codes_dir(tmp_path):
    """Write stays with 12 codes each: seven shared by all, one shared by a pair, four unique."""
    encounters, diagnoses = [], []
    for n in range(2000):
        codes = [*"ABCDEFG", f"pair{n // 2}", *(f"own{n}-{i}" for i in range(4))]
        encounters.append(encounter(f"E{n}", f"P{n}", NOON))
        diagnoses += [diagnosis(f"E{n}", code) for code in codes]
    return write_tables(tmp_path, encounters=encounters, diagnoses=diagnoses)


@pytest.mark.parametrize(
    "data", ["awkward_dir", "sample_dir", "wide_stays_dir", "hot_codes_dir"]
)
def test_finds_valid_neighbour_for_every_stay_that_has_one(spark, request, data):
    data_dir = request.getfixturevalue(data)
    neighbours = run_sql(plain_sql("all_neighbours"), data_dir)
    valid_pairs = {tuple(row.values()) for row in neighbours.to_pylist()}
    actual = sorted_tuples(similar_stays_by_codes(spark, data_dir))
    assert valid_pairs and set(actual) <= valid_pairs
    assert sorted(stay for stay, _, _ in actual) == sorted(
        {stay for stay, _, _ in valid_pairs}
    )


@pytest.mark.parametrize("crowd_size", [1, 4])
def test_links_in_overlapping_patient_key_groups_are_counted_once(
    spark, tmp_path, crowd_size
):
    rng = random.Random(5)
    diagnoses = [
        diagnosis(f"E{n}", "X", patient=f"P{patient}")
        for n, size in enumerate([60, 60, 25, 9, 5, 5, *[4, 3, 2, 1] * 10])
        for patient in rng.sample(range(200), size)
    ]
    data_dir = write_tables(tmp_path, diagnoses=diagnoses)
    clusters = cluster_linked_patient_keys(read_sources(spark, data_dir), crowd_size)
    assert_query_matches_sql(clusters, "patient_key_clusters", data_dir)


def test_frequent_itemsets_have_no_size_limit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        encounters=[encounter(f"E{n}", f"P{n}", NOON) for n in range(5)],
        diagnoses=[
            diagnosis(f"E{n}", f"{letter}00.{n}")
            for n in range(5)
            for letter in "ABCDEFG"
        ],
    )
    assert (
        frequent_diagnosis_sets(spark, data_dir).filter("stays = 5").count() == 2**7 - 1
    )
