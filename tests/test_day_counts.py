"""Survey days are closed once, while footprints stream in. All loads are made up for the test."""
import datetime as dt
import random

from groundwork.sources.layers import SCHEMAS
from groundwork.sources.warehouse import Warehouse
from groundwork.streaming import loads as L


def test_every_day_is_closed_once_also_after_a_stop(spark, tmp_path):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1)
    rows = []
    for k in range(400):
        loaded = start + dt.timedelta(days=k // 2, hours=rng.choice([3, 3, 9]))
        measured = loaded.date() - dt.timedelta(days=rng.choice([0, 1, 5, 28, 33, 90]))
        rows.append((k, None, "main", measured, loaded))
    rows += rows[30:60]  # repeated deliveries
    rows.sort(key=lambda r: r[4])
    want, top = {None: 0}, {}
    for time in sorted({r[4] for r in rows}):
        top[time] = max((r[3] for r in rows if r[4] < time), default=dt.date.min + dt.timedelta(99))
    for r in rows:
        day = None if r[3] < top[r[4]] - dt.timedelta(days=30) else r[3]
        want[day] = want.get(day, 0) + 1

    wh, seen = Warehouse(spark, str(tmp_path / "tables")), {}
    bounds = [0, 90, 91, 250, 430]
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        while 0 < a < len(rows) and rows[a][4] == rows[a - 1][4]:
            a += 1
        while b < len(rows) and rows[b][4] == rows[b - 1][4]:
            b += 1
        load = spark.createDataFrame(rows[a:b], SCHEMAS["buildings"])
        load.coalesce(1).write.mode("append").parquet(str(tmp_path / "loads"))
        # Each call starts the stream anew from where the last one stopped.
        counts = L.late_footprint_counts(spark, str(tmp_path / "loads"), wh, str(tmp_path / "progress"))
        closed = [tuple(r) for r in L.closed_day_counts(wh).collect()]
        assert len({d for d, _ in closed}) == len(closed)
        assert seen.items() <= dict(closed).items()
        assert all(want[d] == rows_of_day for d, rows_of_day in closed)
        seen = dict(closed)
    assert len(seen) > 50
    assert {tuple(r) for r in counts.collect()} == set(want.items())
