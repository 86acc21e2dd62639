"""Simulates a producer that writes tables to a folder incrementally."""

import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kinfold.plans.shop import ShopTables
from tests.odd_shop import SCHEMAS


class IncrementalShop(ShopTables):
    """Shop tables that are appended to one file at a time."""

    def __init__(self, spark, path: Path):
        super().__init__(spark, str(path))
        self._path = path
        self._numbers = itertools.count()

    def deliver(self, table_name: str, rows: list[dict]) -> None:
        table_dir = self._path / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_file = table_dir / "_arriving"
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), temp_file
        )
        temp_file.rename(table_dir / f"part-{next(self._numbers)}.parquet")

    def in_pieces(self, tables, *table_names: str):
        """Write one chunk of each table per step, in `seq` order, alternating which table is ahead.

        The last chunk overlaps the previous one to simulate duplicate delivery.
        """
        chunk_bounds = [(0, 0.1, 0.8, 1), (0, 0.4, 0.6, 1)][-len(table_names) :]
        for step in range(3):
            for name, fractions in zip(table_names, chunk_bounds):
                rows = sorted(tables.table(name), key=lambda row: row["seq"])
                start, end = (
                    round(len(rows) * fraction)
                    for fraction in fractions[step : step + 2]
                )
                self.deliver(name, rows[start - (15 if step == 2 else 0) : end][::-1])
            yield step
