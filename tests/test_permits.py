"""Quotas, limits and doubtful emissions on small made-up readings with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.plans import operations_jobs as oj
from stackwatch.plans import permit_jobs as pj

from tests import golden as g

HOUR = 3600


@pytest.fixture()
def tables(spark, scratch):
    """One device with so2 means of 10, 20, 40, 50 and 10 in hours 0, 1, 2, 3 and 5; flow of 1000 except in hour 3, which has none."""
    path = f"{scratch}/tables"
    save = lambda rows, name, schema: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    save([("1", "SO2", 1, 1, 17), ("2", "flow", 1, 1, 113)], "sensor_signals", schemas.SENSOR_SIGNALS)
    save([("1", "D"), ("2", "D")], "device_signal_links", schemas.DEVICE_SIGNAL_LINKS)
    save([("D", "Stack", "B", 1, g.FLOW_TYPE)], "monitor_devices", schemas.MONITOR_DEVICES)
    rows = [g.raw_row("1", h * HOUR, v, stored_after=1) for h, v in ((0, "10"), (1, "20"), (2, "40"), (3, "50"), (5, "10"))]
    rows += [g.raw_row("1", 2 * HOUR + 60, "40", stored_after=1), g.raw_row("2", 5 * HOUR + 60, "1000000", stored_after=1)]
    rows += [g.raw_row("2", h * HOUR, "1000", stored_after=1) for h in (0, 1, 2, 5)]
    # A correction of hour 0, stored after that hour's run.
    rows += [g.raw_row("1", 0, "11", stored_after=2 * HOUR)]
    save(rows, "exceed_cells", schemas.EXCEED_CELLS)
    return path, save


def hours(rows, column="hour_start"):
    return [None if r[column] is None else (r[column].timestamp() - g.T0) / HOUR for r in rows]


def test_quota_is_crossed_only_above_it(spark, tables):
    path, save = tables
    quotas = [(1, "so2", 2024, 31.0), (1, "so2", 2024, 99.0), (1, "so2", 2023, 5.0), (1, "nox", 2024, 0.0), (2, "so2", 2024, None), (1, "SO2", 2024, 1.0)]
    save(quotas, "emission_quotas", schemas.EMISSION_QUOTAS)
    rows = pj.customer_emission_quota(spark, path).orderBy("pollutant", "year").collect()
    # 11 + 20 reaches 31 in hour 1; hour 2 crosses it. Hour 5 has a mean flow of 500500.
    assert [(r.pollutant, r.year, r.quota, r.emission, r.used_share) for r in rows] == [
        ("nox", 2024, 0.0, 0.0, None), ("so2", 2023, 5.0, 0.0, 0.0), ("so2", 2024, 31.0, 5076.0, 5076.0 / 31.0)
    ]
    assert hours(rows, "crossed_at") == [None, None, 2]


def test_limit_of_the_customer_comes_first(spark, tables):
    path, save = tables
    limits = [("so2", None, None, 1.0), ("so2", None, g.FLOW_TYPE, 2.0), ("so2", 1, None, 15.0), ("so2", 1, None, 18.0), ("so2", 1, 7, 3.0), ("so2", 1, g.FLOW_TYPE, None)]
    save(limits, "emission_limits", schemas.EMISSION_LIMITS)
    (row,) = pj.limit_compliance_report(spark, path).collect()
    assert (row.device_no, row.limit_value, row.n_hours, row.n_over, row.longest_over, row.max_mean) == ("D", 15.0, 5, 3, 3, 50.0)


def test_last_known_flow_stands_in(spark, tables):
    (row,) = pj.missing_flow_estimate(spark, tables[0]).collect()
    assert hours([row]) == [3] and hours([row], "flow_hour") == [2]
    assert (row.mean_value, row.flow_used, row.emission_estimate) == (50.0, 1000.0, 50.0)


def test_absurd_flow_reading_is_taken_out(spark, tables):
    (row,) = pj.spike_free_emissions(spark, tables[0]).collect()
    assert hours([row]) == [5] and (row.n_spikes, row.emission_reported, row.emission_cleaned) == (1, 5005.0, 10.0)


def test_lookups_see_what_was_stored_by_then(spark, tables):
    path, save = tables
    # Hour 0 runs 5 seconds after its end, hour 1 never, hour 2 ten minutes late.
    save([(1, "a", g.utc(g.T0 + HOUR + 5)), (2, "b", g.utc(g.T0 + HOUR + 9)), (3, "a", g.utc(g.T0 + 3 * HOUR + 600))], "scheduler_ticks", schemas.SCHEDULER_TICKS)
    asked = [HOUR + 4, HOUR + 5, 3 * HOUR + 599, 3 * HOUR + 600, 90 * HOUR]
    requests = [(i, g.utc(g.T0 + t), "byfactory", "1") for i, t in enumerate(asked)] + [(8, g.utc(g.T0 + 9 * HOUR), "byfactory", "2"), (9, g.utc(g.T0), "other", "1")]
    save(requests, "api_requests", schemas.API_REQUESTS)
    rows = oj.stored_report_service(spark, path).orderBy("request_id").collect()
    assert hours(rows, "served_hour") == [None, 0, 0, 2, 2, 2, None]
    assert [r.status for r in rows] == ["ok"] * 6 + ["invalid"] and rows[-1].body is None
    # The correction of hour 0 came after its run.
    assert '"so2_emission":10.0,' in rows[1].body and '"so2_emission":40.0,' in rows[4].body
    assert rows[0].body.endswith('"data":[]}') and rows[5].body.endswith('"data":[]}')
