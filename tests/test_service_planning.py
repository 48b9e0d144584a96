"""Service days against booking one fault after the other; demand forecasts against plain SQL and their own purpose."""

from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import pytest

from tabfit.plans import service_planning
from tests.helpers import sql


def _booked(faults: dict, per_day: int) -> dict:
    taken, want = defaultdict(int), {}
    for (event, garage), ts in sorted(faults.items(), key=lambda f: (f[1], f[0])):
        day = ts.date() + timedelta(days=1)
        while taken[garage, day] == per_day:
            day += timedelta(days=1)
        taken[garage, day] += 1
        want[event, garage] = day
    return want


def test_schedule_of_the_odd_events(spark, odd):
    rows = duckdb.sql(f"SELECT event_id, user_id, min(ts) FROM '{odd}/events.parquet' WHERE event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL").fetchall()
    want = _booked({(event, garage): ts for event, garage, ts in rows}, 1)
    got = service_planning.maintenance_schedule(spark, odd).collect()
    assert {(r.event_id, r.garage_id): r.service_date for r in got} == want
    assert len(got) == len(want) and all(r.wait_days == (r.service_date - r.request_date).days >= 1 for r in got)


@pytest.mark.parametrize("per_day", [1, 3])
def test_busy_garage_with_quiet_weeks(spark, per_day):
    start = datetime(2023, 12, 30, 8)
    rows = [(i, 1 + (i % 7 == 0), start + timedelta(days=(i * i) % 11 + 40 * (i > 60), minutes=i % 5)) for i in range(120)]
    want = _booked({(event, garage): ts for event, garage, ts in rows}, per_day)
    late = [(event, garage, ts + timedelta(days=3)) for event, garage, ts in rows[:20]]
    frame = spark.createDataFrame(rows + late, "event_id long, garage_id long, ts timestamp_ntz")
    assert {(r.event_id, r.garage_id): r.service_date for r in service_planning.booked_services(frame, per_day).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_forecasts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for table in ("lineitem", "orders", "customer", "nation", "part"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    want = {row[:3]: row[3:] for row in con.execute(sql("part_demand_forecasts")).fetchall()}
    rows = service_planning.part_demand_forecast(spark, data_dir).collect()
    got = {(r.nation, r.part_type, r.month_start): (r.demand, r.forecast) for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    ours = repeated = 0.0
    for (nation, part_type, month), (demand, forecast) in want.items():
        assert got[nation, part_type, month] == (demand if demand is None else pytest.approx(demand), pytest.approx(forecast))
        previous = want.get((nation, part_type, (month - timedelta(days=1)).replace(day=1)))
        if demand is not None and previous:
            ours, repeated = ours + (forecast - demand) ** 2, repeated + (previous[0] - demand) ** 2
    assert (ours / repeated) ** 0.5 < 0.85
