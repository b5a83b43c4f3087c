"""Labelled samples and one-task training for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int = 11) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are chosen by a hash of their content, so reruns agree. The number of
    labels is the number of classes to learn and is collected.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    drawn = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(F.col(label).isNotNull() & (drawn < F.element_at(share, F.col(label))))


def train(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Run ``fit`` on all rows of a bounded ``sample`` in one task and return the model it makes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            order = table.column_names
            yield pa.RecordBatch.from_arrays([pa.array([fit(table.sort_by([(c, "ascending") for c in order]))], pa.binary())], names=["model"])

    models = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(models[0].model) if models else b""
