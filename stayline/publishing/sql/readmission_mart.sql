SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _loaded_at FROM ${mart_rows}
