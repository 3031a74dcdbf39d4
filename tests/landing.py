"""A test landing zone that simulates file deliveries from an upstream hospital."""

from __future__ import annotations

import gzip
import json
from pathlib import Path


class LandingZone:
    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.path = str(folder)

    def announce(
        self, name: str, table: str, load_no: int | None, **extra_fields: object
    ) -> None:
        entry = {
            "file_name": name,
            "source_table": table,
            "load_no": load_no,
            **extra_fields,
        }
        with open(Path(self.path, "manifest"), "a") as manifest:
            print(json.dumps(entry), file=manifest)

    def deliver(
        self,
        name: str,
        table: str,
        load_no: int | None,
        records: list[str],
        ending: str = "\n",
    ) -> None:
        self.announce(name, table, load_no)
        data = "".join(line + ending for line in ["any header", *records]).encode()
        Path(self.path, name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
