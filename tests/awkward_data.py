"""Generators for small input tables with a high density of edge cases.

All patients, codes and readings are synthetic, and the CSV text is deliberately corrupted.
Timestamps are coarse-grained, so ties and exact boundary values are common. The data is skewed:
one patient and one encounter account for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stayline.sources.schemas import FEED_NAMES, INPUTS, SOURCES

# The first period starts in New York's DST gap; the others span cutoff dates.
PEAK_PERIODS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 3, 2),
    datetime(2025, 9, 20),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quoted", text',
    "back\\slash",
    "NULL",
    "Ünï",
    "😀",
    "￮",
]
CODES = [
    "A10",
    "A10.1",
    "A10.2",
    "B20",
    "C30.5",
    "D40",
    "E50",
    "F60",
    "a10",
    "Z",
    *EDGE_CASE_STRINGS,
]
EDGE_CASE_TYPES = ["elective", *EDGE_CASE_STRINGS[:4]]
ADMISSION_TYPES = (
    ["Emergency"] * 8 + ["Urgent"] * 4 + ["Elective"] * 3 + EDGE_CASE_TYPES
)
ENCOUNTER_TYPES = ["Inpatient"] * 6 + ["Outpatient"] * 3 + ["inpatient", "Tagesklinik "]
HEART_RATES = [None, None, 0, 29, 30, 250, 251, 999, *range(60, 120, 2), *[80] * 10]
SATURATIONS = [None, None, 49, 50, 101, *range(84, 101), *range(88, 101)]
BAD_LINES = [
    "",
    "a,b",
    "a,b,c,d,e,f,g",
    'a,"b,c,d,e,f',
    'a,b"b,c,d,e,f',
    '"a"a,b,c,d,e,f',
    ",,,,,",
]
BAD_VALUES = [
    "NULL",
    "2024-02-30",
    "2024-1-5",
    "2024",
    "05/01/2024",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00",
    "2024-01-05 10:00:00.1234567",
    " 72",
    "1e3",
    "٣",
    "9223372036854775807.5",
]


class _Generator(random.Random):
    def time(self) -> datetime:
        jitter = self.choice([0] * 8 + [1, -1, 1_000_000])
        offset = timedelta(
            days=self.randrange(0, 45, 3), hours=self.choice([0, 0, 8, 24])
        )
        return self.choice(PEAK_PERIODS) + offset + timedelta(microseconds=jitter)

    def patient(self) -> str:
        return "P-hot" if self.random() < 1 / 3 else f"P{self.randrange(45)}"

    def encounter(self, encounter_id: str) -> tuple:
        admitted_at = self.time()
        length_of_stay = timedelta(
            hours=self.choice([-72, -8, 0, 8, 24, 72, 72, 144, 720])
        )
        discharged_at = None if self.random() < 0.3 else admitted_at + length_of_stay
        types = self.choice(ENCOUNTER_TYPES), self.choice(ADMISSION_TYPES)
        return encounter_id, self.patient(), *types, admitted_at, discharged_at

    def keys_under(self, encounter: tuple) -> tuple[str, str]:
        encounter_id = (
            encounter[0] if self.random() < 0.97 else encounter[0].lower() + " "
        )
        return encounter_id, (
            encounter[1] if self.random() < 0.97 else f"P{self.randrange(150)}"
        )

    def diagnosis(self, diagnosis_id: str, encounters: list[tuple]) -> tuple:
        encounter = self.choice(encounters)
        diagnosed_at = encounter[4] + timedelta(days=self.choice([0, 0, 40]))
        sequence = self.choice([0, 1, 1, 1, 2, 3])
        return (
            diagnosis_id,
            *self.keys_under(encounter),
            self.choice(CODES),
            sequence,
            diagnosed_at,
        )

    def reading(self, vital_id: str, encounters: list[tuple]) -> tuple:
        encounter = (
            encounters[0] if self.random() < 1 / 3 else self.choice(encounters[:-40])
        )
        base_time = (
            self.time() if encounter is encounters[0] else encounter[5] or encounter[4]
        )
        recorded_at = base_time + timedelta(
            hours=self.choice([-72, -48, -24, -24, -16, -8, -6, -1.5, -1, 0, 0, 8, 24]),
            microseconds=self.choice([0] * 6 + [1, -1]),
        )
        measurements = self.choice(HEART_RATES), self.choice(SATURATIONS)
        return vital_id, *self.keys_under(encounter), recorded_at, *measurements

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))

    def feed(self, records: list[tuple]) -> list[tuple]:
        messages = []
        for update_id, record in enumerate(self.sample(records, len(records))):
            delay = timedelta(
                days=self.randrange(-3, 36, 3), minutes=self.choice([0, 0, -30, 90])
            )
            messages.append(
                (update_id, datetime(2026, 1, 1) + delay, self.random() < 0.2, *record)
            )
        return self.with_repeats(messages)

    def csv_field(self, value: object) -> str:
        if value is None:
            return self.choice(["", "NULL", '""', '"NULL"'])
        if isinstance(value, datetime):
            text = value.isoformat(self.choice(" T")).removesuffix(" 00:00:00")
        elif isinstance(value, int):
            text = self.choice(
                [f"{value}", f"+{value}", f"0{value}.49", f"{max(value - 1, 0)}.5"]
            )
        else:
            text = "null" if value in ("", "NULL") else value
        must_quote = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.random() < 0.3
            else text
        )

    def csv_lines(
        self, table_name: str, rows: list[tuple], rejected_loads: set[int]
    ) -> list[tuple]:
        lines = []
        for load_no in (1, 2, 3, 4, None):
            encoded_rows = [
                list(map(self.csv_field, row)) for row in rows if self.random() < 0.9
            ]
            records = [",".join(fields) for fields in encoded_rows]
            if load_no in rejected_loads:
                for value in BAD_VALUES:
                    corrupt_row = list(self.choice(encoded_rows))
                    corrupt_row[self.randrange(3, 6)] = value
                    records.append(",".join(corrupt_row))
                records += [",".join(SOURCES[table_name].names), *BAD_LINES[::-1]]
            files = {
                "a.csv": records[:50],
                "b [*] ü.csv.gz": records[50:],
                "empty.bz2": [],
            }
            for file_name, body in files.items():
                header = self.choice(
                    [",".join(SOURCES[table_name].names), "", records[0]]
                )
                lines += [
                    (
                        f"{table_name}/{load_no}/{file_name}",
                        line_no,
                        table_name,
                        load_no,
                        text,
                    )
                    for line_no, text in enumerate([header, *body], start=1)
                ]
        return lines


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUTS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _Generator(seed)
    ids = [f"E{n}" for n in range(280)] + [f"E{text}" for text in EDGE_CASE_STRINGS]
    hot_encounter = ("E-hot", "P-hot", "Inpatient", "Emergency", PEAK_PERIODS[0], None)
    encounters = [hot_encounter, *map(gen.encounter, gen.sample(ids, len(ids)))]
    new_ids = [f"N{n}" for n in range(30)]
    changed = [
        gen.encounter(i) for i in gen.choices(ids[:40] + new_ids + ids[:1] * 30, k=150)
    ]

    snapshot = {
        "encounters": encounters,
        "diagnoses": [
            gen.diagnosis(f"D{n % 800}", encounters[:-20]) for n in range(850)
        ],
        "vitals": [gen.reading(f"V{n % 2400}", encounters) for n in range(2500)],
    }
    updates = {
        "encounters": changed + gen.sample(changed + encounters, 30),
        "diagnoses": [
            gen.diagnosis(f"D{gen.randrange(760, 860)}", changed) for _ in range(150)
        ],
        "vitals": [
            gen.reading(f"V{gen.randrange(2350, 2550)}", changed) for _ in range(300)
        ],
    }
    rejected_loads = {"encounters": {2}, "diagnoses": {1, 4}, "vitals": {1, 3, 4}}

    tables = {
        "csv_lines": [
            ("notes.csv", 1, "notes", 1, "x"),
            ("notes.csv", 2, "notes", 1, "y"),
        ]
    }
    for name in SOURCES:
        tables[name] = gen.with_repeats(snapshot[name])
        tables[FEED_NAMES[name]] = gen.feed(updates[name])
        csv_rows = tables[name][:200] + updates[name][:10]
        tables["csv_lines"] += gen.csv_lines(name, csv_rows, rejected_loads[name])
    return tables
