"""Export by customer, categories guessed from readings, and lookups from bucketed responses, on small made-up tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from stackwatch import schemas
from stackwatch.functions import add_seconds
from stackwatch.operators import identification
from stackwatch.plans import export_jobs as xj
from stackwatch.plans import report_jobs as pj
from stackwatch.plans.pipeline import EmissionPipeline

from tests import golden as g


def write_all_tables(spark, folder):
    g.write_tables(spark, folder, extra_links=[("101", "D1"), ("unknown", "D1")], extra_raw=[("short", {}, g.utc(0)), g.raw_row("999", 0, "1"), g.raw_row("101", 0, "10")])
    requests = [(1, "byfactory", "1"), (2, "byfactory", "01"), (3, "bydevice", "77"), (4, "bydevice", " 2"), (5, "nowhere", "9"), (6, "byfactory", "2")]
    spark.createDataFrame([(i, g.utc(g.T0 + 7200), route, ref) for i, route, ref in requests], schemas.API_REQUESTS).write.parquet(f"{folder}/api_requests.parquet")
    spark.createDataFrame([(9, "so2", 2024, 1.0), (9, "so2", 2024, 1.0)], schemas.EMISSION_QUOTAS).write.parquet(f"{folder}/emission_quotas.parquet")
    spark.createDataFrame([("so2", None, None, 35.0)], schemas.EMISSION_LIMITS).write.parquet(f"{folder}/emission_limits.parquet")
    return folder


def test_export_keeps_every_row_and_parts_customers(spark, scratch):
    tables, out = write_all_tables(spark, f"{scratch}/tables"), f"{scratch}/export"
    counts = {(r.table_name, r.customer_id): r.n_rows for r in xj.customer_data_export(spark, tables, out).collect()}
    assert {c: n for (t, c), n in counts.items() if t == "api_requests"} == {1: 2, 2: 1, 9: 1, None: 2}
    assert {c: n for (t, c), n in counts.items() if t == "emission_quotas"} == {9: 2}
    as_text = lambda df: Counter(repr(r) for r in df.collect())
    for name in xj.EXPORTED:
        source = spark.read.schema(schemas.TABLES[name]).parquet(f"{tables}/{name}.parquet")
        parts = [as_text(xj.read_exported(spark, out, name, c)) for t, c in counts if t == name]
        assert sum(parts, Counter()) == as_text(source)
    readings = xj.read_exported(spark, out, "exceed_cells", 2)
    assert {r.row_key[:3] for r in readings.collect()} == {"501", "506", "606", "901"}
    pruning = readings._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "= 2)" in pruning  # the other customers' folders aren't read
    with pytest.raises(AnalysisException):  # an export is never written over another
        xj.customer_data_export(spark, tables, out)


SIGNALS = "signal_no string, category_id int"
READINGS = "signal_no string, value double"


def guesses(spark, readings, signals, min_values=3):
    found = identification.guess_categories(spark.createDataFrame(readings, READINGS), spark.createDataFrame(signals, SIGNALS), min_values)
    return {r.signal_no: (r.n_values, r.category_id, r.guessed_category) for r in found.collect()}


def plain_guess(readings, signals, signal):
    """The same rule in plain Python, with the signal itself left out from the start."""
    size = lambda v: (v > 0, min(max(math.floor(math.log10(abs(v)) * identification.STEPS), -100), 1000), v != round(v, 2))
    sizes = defaultdict(Counter)
    for s, v in readings:
        if v:
            sizes[s][size(v)] += 1
    fits = {}
    for category in {c for s, c in signals if s != signal and c is not None}:
        others = [sizes[s] for s, c in signals if c == category and s != signal and sizes[s]]
        if others:
            share = lambda b: sum(o[b] / sum(o.values()) for o in others)
            fits[category] = round(sum(n * math.log((share(b) + identification.PRIOR) / (len(others) + 1)) for b, n in sizes[signal].items()), 6)
    return max(fits, key=lambda c: (fits[c], -c))


def test_categories_follow_the_readings_of_other_signals(spark):
    # Made-up signals of two kinds; "a1" has the category of the other kind, and "new" is in no catalog.
    low = {s: [(s, 5.0 + i + k) for i in range(6)] for k, s in enumerate(("a1", "a2", "a3", "new"))}
    high = {s: [(s, 5e5 + 1e5 * i * k) for i in range(6)] for k, s in enumerate(("b1", "b2", "b3"))}
    readings = [r for rows in (low | high).values() for r in rows] + [("a2", None), ("few", 1.0), ("zero", 0.0), ("zero", 0.0), ("zero", 0.0)]
    signals = [("a1", 113), ("a2", 17), ("a3", 17), ("b1", 113), ("b2", 113), ("b3", None), ("unread", 17), ("unread2", 17)]
    found = guesses(spark, readings, signals)
    assert {s: v[2] for s, v in found.items()} == {"a1": 17, "a2": 17, "a3": 17, "new": 17, "b1": 113, "b2": 113, "b3": 113, "zero": 17}
    assert found["a2"][:2] == (6, 17) and found["new"][:2] == (6, None)
    assert all(v[2] == plain_guess(readings, signals, s) for s, v in found.items() if s != "zero")
    for own in (17, 5, None):  # whatever the catalog says of a signal, its own guess stays
        assert guesses(spark, readings, [(s, own if s == "b1" else c) for s, c in signals])["b1"][2] == 113


def test_guesses_without_anything_to_learn_from(spark):
    rows = [("a", 1.0)] * 3
    assert guesses(spark, rows, [("a", None)]) == {"a": (3, None, None)}
    assert guesses(spark, rows, [("b", 20)]) == {"a": (3, None, 20)}
    assert guesses(spark, [], [("b", 20)]) == {}


def test_lookups_do_not_move_the_bucketed_responses(spark, scratch):
    tables = write_all_tables(spark, f"{scratch}/tables")
    p, before = EmissionPipeline(spark, tables), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    published = p.reports.select("hour_start").distinct().withColumn("published_at", add_seconds("hour_start", 3600))
    name = "responses_" + scratch[-8:].lower()
    pj.save_responses(p.reports, published, name, f"{scratch}/responses")
    requests = pj.checked_requests(p.table("api_requests"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
    try:
        answers = pj.answer_from_table(requests, name)
        plan = answers._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(repr, answers.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == sorted(map(repr, pj.report_lookup_service(spark, tables).collect()))
    lines = plan.split("== Initial Plan ==")[-1].splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "json" in line)
    assert "Bucketed: true" in lines[scan]
    # Each step above the scan is indented less, up to the join's other side.
    indent = lambda line: re.search("[A-Z]", line).start()
    steps = [lines[scan]]
    while indent(lines[scan - len(steps)]) < indent(steps[-1]):
        steps.append(lines[scan - len(steps)])
    assert "Sort " in steps[-1] and not any("Exchange" in step for step in steps), plan
