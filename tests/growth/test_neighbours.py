"""Tests that the neighbour search shuffles a bounded number of rows per stay with full recall."""

from __future__ import annotations

from stayline.mining.similarity import find_neighbours
from tests.growth.metrics import rows_shuffled
from tests.rows import NOON, diagnosis, encounter, make_sources, sorted_tuples


def test_finds_pairs_at_similarity_threshold_across_set_sizes_with_bounded_shuffle(
    spark,
):
    codes_by_stay, expected = {}, []
    for num_shared in (5, 6, 7, 8, 16, 17, 22, 64, 65, 86):
        for num_unique in (0, 1, num_shared // 2):
            pair = f"{num_shared}-{num_unique}"
            for side, num_extra in {
                "a": num_unique,
                "b": num_shared - num_unique,
            }.items():
                codes_by_stay[pair + side] = [f"{pair}/{n}" for n in range(num_shared)]
                codes_by_stay[pair + side] += [
                    f"{pair}{side}{n}" for n in range(num_extra)
                ]
            expected += [(f"{pair}a", f"{pair}b", 0.5), (f"{pair}b", f"{pair}a", 0.5)]
    num_dissimilar = 5000
    for i in range(num_dissimilar):
        codes_by_stay[f"S{i}"] = ["common", "usual", *(f"S{i}/{n}" for n in range(3))]
    sources = make_sources(
        spark,
        encounters=[encounter(stay_id, stay_id, NOON) for stay_id in codes_by_stay],
        diagnoses=[
            diagnosis(stay_id, code)
            for stay_id in codes_by_stay
            for code in codes_by_stay[stay_id]
        ],
    )
    actual = []

    def collect_neighbours():
        actual.extend(
            sorted_tuples(find_neighbours(sources.encounters, sources.diagnoses))
        )

    assert rows_shuffled(spark, collect_neighbours) < 150 * num_dissimilar
    assert sorted(actual) == sorted(expected)
