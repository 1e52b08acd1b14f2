"""Pairing two tables block by block, for searches that must compare every pair.

Exact nearest-neighbour search compares each probe with each entry.
Rather than emitting those pairs as rows, both sides are cut into blocks of bounded
size; block (i, j) meets probes of block i and entries of block j in one
``cogroup(...).applyInPandas`` call, which scores the pairs with vectorized NumPy code
and emits only each probe's top candidates.  Probes are copied once per
entry block and entries once per probe block, so every group stays bounded however
large the tables or their partitions (clusters, keys) become.

Where all blocks meet, copying rows would make a shuffle that grows with the product of both
tables.  :func:`cross_blocks` therefore packs every block into one stored row, and each task
reads the rows it pairs, one pair after the other, and may keep only the best results of them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.session import shared_dir

# Default block sizes: probes per block and entries per block.
PROBE_BLOCK_ROWS = 2_000
ENTRY_BLOCK_ROWS = 20_000
# Rows that a block should have before a small table is cut into more of them.
LEAST_BLOCK_ROWS = 500
# Tasks per block of probes, or per core if these are more, that share out all entries.
TASKS_PER_BLOCK = 4


def cogroup_blocks(probes: DataFrame, entries: DataFrame, probe_key: str, entry_key: str,
                   fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                   partition: str, probe_block_rows: int = PROBE_BLOCK_ROWS,
                   entry_block_rows: int = ENTRY_BLOCK_ROWS) -> DataFrame:
    """Apply ``fn(probe_block, entry_block)`` to every pair of blocks of the same ``partition``
    (a column on both sides, such as a cluster id).

    Each partition is blocked by its own row counts.  The block counts form one small row per
    partition, which is broadcast.
    """
    def blocks(count: Column, rows: int) -> Column:
        return F.greatest(F.lit(1), F.ceil(count / rows)).cast("int")

    left = probes.withColumn("_part", F.col(partition))
    right = entries.withColumn("_part", F.col(partition))
    sizes = (left.groupBy("_part").agg(F.count(F.lit(1)).alias("_np"))
             .join(right.groupBy("_part").agg(F.count(F.lit(1)).alias("_ne")), "_part")
             .select("_part", blocks(F.col("_np"), probe_block_rows).alias("_pb"),
                     blocks(F.col("_ne"), entry_block_rows).alias("_eb")))
    left = left.join(F.broadcast(sizes), "_part")
    right = right.join(F.broadcast(sizes), "_part")
    left = (left.withColumn("_lb", F.pmod(F.xxhash64(F.col(probe_key)), F.col("_pb")).cast("int"))
            .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_eb") - 1)))
            .drop("_pb", "_eb"))
    right = (right.withColumn("_rb", F.pmod(F.xxhash64(F.col(entry_key)), F.col("_eb")).cast("int"))
             .withColumn("_lb", F.explode(F.sequence(F.lit(0), F.col("_pb") - 1)))
             .drop("_pb", "_eb"))
    keys = ["_part", "_lb", "_rb"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)


Arrays = tuple[np.ndarray, ...]


def packed_blocks(rows: DataFrame, key: str, pack: Callable[[pd.DataFrame], Arrays], block_rows: int, name: str,
                  least_blocks: int = 1) -> DataFrame:
    """One stored row per block of at most ``block_rows`` rows, with the arrays that ``pack`` makes
    of them in the binary column ``name``.  Arrays of parts of a block are joined end to end.
    A small table is cut into about ``least_blocks`` blocks, so that all cores get some."""
    def blocks(batches):
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                part = batch.iloc[start:start + block_rows]
                if size + len(part) > block_rows:
                    yield whole(held)
                    held, size = [], 0
                held.append(pack(part))
                size += len(part)
        if held:
            yield whole(held)

    def whole(held: list[Arrays]) -> pd.DataFrame:
        return pd.DataFrame({name: [pickle.dumps(tuple(map(np.concatenate, zip(*held))), protocol=5)]})

    shared_dir(rows.sparkSession)
    # A tenth more partitions than full blocks, so that nearly every partition makes one block.
    count = rows.count()
    parts = max(1, math.ceil(1.1 * count / block_rows), min(least_blocks, count // LEAST_BLOCK_ROWS))
    return rows.repartition(parts, key).mapInPandas(blocks, f"{name} binary").checkpoint(eager=True)


def cross_blocks(probes: DataFrame, entries: DataFrame, fn: Callable[[Arrays, Arrays], pd.DataFrame], schema: str,
                 best: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """``fn(probe_block, entry_block)`` for every pair of :func:`packed_blocks` (columns ``probes``
    and ``entries``), stored.

    Tasks read the stored blocks, so no row is shuffled, however many blocks it meets.  With
    ``best``, which picks the rows worth keeping from those of several pairs, a task pairs a block
    of probes with many blocks of entries and stores only the best rows of all.  What is stored
    then grows with the probes, not with the pairs of blocks."""
    def pairs(batches):
        kept = None
        for batch in batches:
            for left, right in zip(batch["probes"], batch["entries"]):
                found = fn(pickle.loads(left.as_buffer()), pickle.loads(right.as_buffer()))
                if best:
                    kept = best(found if kept is None else pd.concat([kept, found]))
                else:
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)
        if kept is not None:
            yield pa.RecordBatch.from_pandas(kept, preserve_index=False)

    crossed = probes.hint("shuffle_replicate_nl").crossJoin(entries)
    if best:
        cores = probes.sparkSession.sparkContext.defaultParallelism
        crossed = crossed.coalesce(TASKS_PER_BLOCK * max(probes.rdd.getNumPartitions(), cores))
    return crossed.mapInArrow(pairs, schema).checkpoint(eager=True)


def top_k_per(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.  Spark applies
    the limit partially before the shuffle (window group limit)."""
    from pyspark.sql import Window
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)
