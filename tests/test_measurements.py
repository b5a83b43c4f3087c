"""Corrected means, simultaneous readings, stored percentiles, level shifts and similar names, on small made-up readings and the dirty tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.operators import emissions as em
from stackwatch.operators import pairing, similarity
from stackwatch.operators import readings as rd
from stackwatch.plans.pipeline import  EmissionPipeline
from stackwatch.sources.mean_store import HourMeanStore

from tests import golden as g

TAGGED = "signal_no string, ts timestamp, hour_start timestamp, in_window boolean, device_no string, customer_id long, metric string, value double"


def as_set(df):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_stored_means_equal_those_of_all_readings_after_every_slice(spark, scratch):
    """Late rows, corrections there and back, an absurd value that is taken back, and a slice that is brought in twice."""
    p = EmissionPipeline(spark, g.write_tables(spark, f"{scratch}/tables"))
    slices = {
        "2024-01-01": [("101", 0, "10", 1), ("101", 60, "20", 1), ("101", 7200, "5", 1), ("106", 0, "1000", 1)],
        "2024-02-01": [("101", 60, "1e300", 2), ("101", 7200, "5", 2), ("102", 60, "bad", 2)],
        "2024-03-01": [("101", 60, "20", 3), ("101", 30, "60", 3), ("102", 60, "40", 3)],
    }
    store, so_far, touched = HourMeanStore(p, f"{scratch}/store"), [], []
    for label, rows in slices.items():
        so_far += [g.raw_row(signal, offset, text, stored_after=after) for signal, offset, text, after in rows]
        raw = spark.createDataFrame(so_far[-len(rows) :], schemas.EXCEED_CELLS)
        for _ in range(2):
            store.add_readings(rd.decode_cells(raw).withColumn("slice", F.lit(label).cast("date")))
            store.bring_up_to_date(label)
        everything = EmissionPipeline(spark, p.base_dir, decoded=rd.decode_cells(spark.createDataFrame(so_far, schemas.EXCEED_CELLS)))
        assert as_set(store.means()) == as_set(em.hourly_mean(everything.tagged))
        touched.append({(r.hour_start.timestamp() - g.T0, r.metric) for r in store.changes().where(F.col("slice") == label).collect()})
    # The second slice repeats the reading of the third hour with the same value.
    assert [sorted({h for h, _ in t}) for t in touched] == [[0, 7200], [0], [0]]
    last = store.changes().where(F.col("slice") == date(2024, 3, 1)).collect()
    assert all(r.prev_mean is None or r.prev_mean > 1e200 for r in last if r.metric == "so2")


def test_a_slice_reads_only_the_days_that_it_touches(spark, scratch):
    p = EmissionPipeline(spark, g.write_tables(spark, f"{scratch}/tables"))
    day, store = 86400, HourMeanStore(p, f"{scratch}/store")
    for label, rows in {"2024-01-01": [("101", k * day, "1", 1) for k in range(5)], "2024-02-01": [("101", 3 * day, "2", 2)]}.items():
        raw = spark.createDataFrame([g.raw_row(s, o, t, stored_after=a) for s, o, t, a in rows], schemas.EXCEED_CELLS)
        store.add_readings(rd.decode_cells(raw).withColumn("slice", F.lit(label).cast("date")))
        store.bring_up_to_date(label)
    assert len(store._readings_of("2024-01-01").inputFiles()) == 5
    assert len(store._readings_of("2024-02-01").inputFiles()) == 2


@pytest.mark.parametrize("max_age", [0, 60, 5000])
def test_latest_flow_matches_a_search_in_all_flows(spark, max_age):
    """Across hours and midnight, with several flows in a second and with ties."""
    rng, start = random.Random(max_age), g.T0 - g.T0 % 86400 + 86400 - 5000
    rows = []
    for i in range(900):
        second = start + rng.randrange(10_000)
        metric = rng.choice(["so2", "gasflow", "gasflow"] if i % 3 else ["so2", "nox"])
        hour = second - second % 3600
        rows.append((str(i), g.utc(second), g.utc(hour), second < hour + 3599, rng.choice(["D", "E", None]), 1, metric, rng.choice([None, 1.0, 2.0, 5.0])))
    flows = defaultdict(list)
    for r in rows:
        if r[6] == "gasflow" and r[4] and r[7] is not None:
            flows[r[4], r[1].timestamp()].append(r[7])
    want = set()
    for r in rows:
        if r[6] != "gasflow" and r[3] and r[4] and r[7] is not None:
            seen = [t for d, t in flows if d == r[4] and 0 <= r[1].timestamp() - t <= max_age]
            want.add((r[0], round(np.mean(flows[r[4], max(seen)]), 9) if seen else None))
    got = pairing.with_latest_flow(spark.createDataFrame(rows, TAGGED), max_age).collect()
    assert {(r.signal_no, None if r.flow is None else round(r.flow, 9)) for r in got} == want and len(got) == len(want)


def test_similar_names_and_mirrored_signals(spark):
    names = ["Kiln", " kiln ", "Kilns", "Klin", "Kiln No.1", "Kiln No.2", "Kiln No.", "K", "", "烧结厂", "烧结", "Boiler", None]
    devices = spark.createDataFrame([(1, n) for n in names] + [(2, "Kiln"), (None, "Kiln"), (1, "Kiln")], "customer_id long, branch_factory string")
    got = {(r.name_a, r.name_b, r.edits, r.devices_a, r.devices_b) for r in similarity.similar_branch_names(devices).collect()}
    assert got == {(" kiln ", "Kiln", 0, 1, 2), ("Kiln", "Kilns", 1, 2, 1), (" kiln ", "Kilns", 1, 1, 1), ("", "K", 1, 1, 1), ("烧结", "烧结厂", 1, 1, 1)}
    readings = [(s, g.utc(k), float(k % 7) if s != "c" or k < 80 else -1.0) for s in "abc" for k in range(100)] + [("d", g.utc(k), float(k % 7)) for k in range(19)]
    readings += [("a", g.utc(500), None), ("e", g.utc(0), 0.0)]
    found = similarity.mirrored_signals(spark.createDataFrame(readings, "signal_no string, ts timestamp, value double")).collect()
    assert [(r.signal_a, r.signal_b, r.n_a, r.n_b, r.n_common, r.share) for r in found] == [("a", "b", 100, 100, 100, 1.0)]
