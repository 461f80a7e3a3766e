"""CSV exports are bound by the header of each file."""

from __future__ import annotations

import datetime as dt
import os

from tidecast.sources.sales_csv import load_sales_csv, read_sales_csv
from tidecast.sources.tables import STORE_DAILY_COLUMNS, STORE_DAILY_SCHEMA


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def test_files_with_other_column_orders_load_alike(spark, scratch):
    _write(scratch, "a.csv", "Date,StoreID,StoreNetSales,StoreUnits,IsHoliday\n2023-01-05,1,10.25,3,0\n2023-01-05,1,10.25,3,0\n")
    _write(scratch, "b.csv", 'Note,"IsHoliday",StoreUnits,StoreNetSales, StoreID ,Date\n"a, b",1,4,1e3,2,2023-01-06\n')
    _write(scratch, "c.csv", "StoreID,Date,StoreNetSales,StoreUnits\nx,2023-02-30,NaN,4.5\n3,06/01/2023,,\n")
    _write(scratch, "d.csv", "Date,StoreID\n")
    _write(scratch, "e.csv", "")
    loaded = load_sales_csv(spark, scratch, f"{scratch}/out")
    assert loaded.schema == STORE_DAILY_SCHEMA and loaded.columns == list(STORE_DAILY_COLUMNS)
    got = sorted((tuple(r)[:4] + (r["IsHoliday"],) for r in loaded.collect()), key=str)
    assert got == sorted(
        [
            (dt.date(2023, 1, 5), 1, 10.25, 3, 0),
            (dt.date(2023, 1, 5), 1, 10.25, 3, 0),
            (dt.date(2023, 1, 6), 2, 1000.0, 4, 1),
            (None, None, None, None, None),
            (None, 3, None, None, None),
        ],
        key=str,
    )


def test_splitting_lines_over_files_changes_nothing(spark, scratch):
    lines = [f"2023-01-{d:02d},{d},{d / 3!r}" for d in range(1, 29)]
    for files in (1, 4):
        os.makedirs(f"{scratch}/{files}")
        for i in range(files):
            _write(f"{scratch}/{files}", f"{i}.csv", "\n".join(["Date,StoreID,StoreNetSales", *lines[i::files]]))
    one, many = (sorted(map(str, read_sales_csv(spark, f"{scratch}/{n}").collect())) for n in (1, 4))
    assert one == many and len(one) == 28
