SELECT *, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS _loaded_at FROM ${updated_mart_rows}
