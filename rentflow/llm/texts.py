"""Running text work batch by batch, and drawing bounded training samples.

Operators hand whole texts to Python in Arrow batches.  Work state, such as a
cache of scored words, lives as long as one partition; a lost executor simply
starts the partition again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rentflow.llm

# The functions travel to the executors with the job, so that the package need not be installed there.
cloudpickle.register_pickle_by_value(rentflow.llm)


def map_batches(df: DataFrame, start: Callable[[], Callable[..., Iterator[list] | list]], schema: str) -> DataFrame:
    """Applies Python work to the columns of ``df``.

    ``start`` is called once per partition and returns a function that takes
    one list per column of ``df`` and returns one list or array per column of
    ``schema``; their length may differ from the input's.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            columns = work(*[c.to_pylist() for c in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, schema)


def draw(key: Column, seed: int = 7) -> Column:
    """A fixed pseudo-random number in [0, 1) for each key."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1_000_003)) / 1_000_003


def class_shares(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """For each label value, the share of its rows that gives about ``per_class`` rows."""
    counts = labelled.where(F.col(label).isNotNull()).groupBy(label).count()
    return counts.select(label, F.least(F.lit(1.0), per_class / F.col("count")).alias("_share"))


def balanced_sample(labelled: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label value, the same ones on every run.

    The sample's size depends on ``per_class`` and the number of labels alone,
    so a model can be fitted on it in one place however large the table is.
    """
    shares = class_shares(labelled, label, per_class)
    return labelled.join(F.broadcast(shares), label).where(draw(F.col(key)) < F.col("_share")).drop("_share")
