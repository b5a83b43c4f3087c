"""Hours kept as keyed state: the same means as the batch plan, after a restart and with late, repeated and malformed rows."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.operators import readings as rd
from stackwatch.plans.pipeline import EmissionPipeline
from stackwatch.streaming import hourly, keyed_hours

from tests import golden as g


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restarted_stream_equals_batch(spark, scratch):
    # Made-up rows: a correction, an exact repeat, a correction without a value, and a reading stored too late.
    tables = g.write_tables(spark, f"{scratch}/tables")
    raw = spark.read.schema(schemas.EXCEED_CELLS).parquet(f"{tables}/exceed_cells.parquet")
    more = [g.raw_row("102", 0, "30", stored_after=120), g.raw_row("102", 0, "30", stored_after=120), g.raw_row("105", 3598, None, stored_after=60)]
    late = g.raw_row("201", 5, "99", stored_after=3600 + 400)
    # Only a malformed row is stored late enough to close the hour.
    closer = ("no time here", {"f1:val": "1"}, g.utc(g.T0 + 3900))
    source, root = f"{scratch}/source", f"{scratch}/job"

    def run():
        keyed_hours.start(spark, tables, hourly.raw_file_stream(spark, source), root).awaitTermination()
        return keyed_hours.stored_means(spark, tables, root).where(F.unix_seconds("hour_start") == g.T0)

    raw.where(F.unix_seconds("write_ts") < g.T0 + 600).coalesce(1).write.parquet(f"{source}/1")
    assert run().count() == 0  # the hour is still open
    rest = raw.where(F.unix_seconds("write_ts") >= g.T0 + 600).unionByName(spark.createDataFrame([more[2]], schemas.EXCEED_CELLS))
    spark.createDataFrame(more[:2], schemas.EXCEED_CELLS).coalesce(1).write.parquet(f"{source}/2")
    run()
    rest.coalesce(1).write.parquet(f"{source}/3")
    spark.createDataFrame([closer], schemas.EXCEED_CELLS).write.parquet(f"{source}/4")
    spark.createDataFrame([late], schemas.EXCEED_CELLS).write.parquet(f"{source}/5")
    found = run()
    counted = raw.unionByName(spark.createDataFrame(more, schemas.EXCEED_CELLS))
    expected = EmissionPipeline(spark, tables, decoded=rd.decode_cells(counted)).means.where(F.unix_seconds("hour_start") == g.T0)
    assert _rows(found.select(*expected.columns)) == _rows(expected) != []

    keyed_hours.write_end_marker(spark, f"{source}/6")
    run()
    all_hours = EmissionPipeline(spark, tables, decoded=rd.decode_cells(counted)).means
    assert _rows(keyed_hours.stored_means(spark, tables, root).select(*all_hours.columns)) == _rows(all_hours)


def test_newest_version_of_a_second():
    v = Row("second", "stored", "val_text", "value")
    rows = [v(1, 5, "a", None), v(1, 5, "b", None), v(1, 5, None, None), v(2, 9, None, None), v(2, 8, "7", 7.0)]
    assert keyed_hours.newest_by_second(rows) == {1: (5, "b", None), 2: (9, None, None)}


def test_many_source_files_lose_no_reading(spark, scratch):
    """Files of a half are in no order, so a second batch from them would come too late for the watermark of the first."""
    tables = g.write_tables(spark, f"{scratch}/tables")
    rows = [g.raw_row("101", k * 60, str(k % 50)) for k in range(2000)]  # made-up readings
    spark.createDataFrame(rows, schemas.EXCEED_CELLS).repartition(80).write.mode("overwrite").parquet(f"{tables}/exceed_cells.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        found = keyed_hours.stateful_hour_close(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(r.n_readings for r in found) == EmissionPipeline(spark, tables).means.agg(F.sum("n_readings")).first()[0] > 0
