"""Comparing the members of groups inside tasks, without a row per pair.

Groups above a size limit are cut into blocks and every two blocks meet once, so no task
holds more than two blocks however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meet_in_blocks(rows: DataFrame, keys: list[str], member: str, weight: Column, limit: int) -> DataFrame:
    """Rows of groups with at least two rows, each with ``run`` (the meeting it takes part
    in), ``block`` (its own block) and ``crossing`` (whether two different blocks meet).

    A group whose ``weight`` sums to more than ``limit`` has several blocks; its rows are
    repeated once per block they meet.
    """
    sizes = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"))
             .filter("_n > 1").select(*keys, F.ceil(F.greatest(F.lit(1), F.col("_w")) / limit).cast("int").alias("_blocks")))
    low, high = F.least("block", "_other"), F.greatest("block", "_other")
    return (rows.join(sizes, keys)
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("run", F.xxhash64(*keys, low, high))
            .withColumn("crossing", F.col("block") != F.col("_other"))
            .drop("_blocks", "_other"))


def map_runs(rows: DataFrame, fn: Callable[[dict[str, np.ndarray]], tuple | None], schema: str,
             order: str) -> DataFrame:
    """Applies ``fn`` to the columns of each group of rows with equal ``run``, sorted by
    ``order``.  ``fn`` returns one array per output column, or None for no rows.

    Groups stream through each task one after another, which costs far less per group than
    one Arrow exchange for each; most groups here have two or three rows.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []

        def closed() -> tuple | None:
            columns = held[0] if len(held) == 1 else {n: np.concatenate([h[n] for h in held]) for n in held[0]}
            held.clear()
            return fn(columns) if len(columns["run"]) > 1 else None

        def packed(found: list[tuple | None]) -> Iterator[pa.RecordBatch]:
            if found := [x for x in found if x is not None and len(x[0])]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}
            run, found = columns["run"], []
            edges = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1), len(run)]
            for start, end in zip(edges, edges[1:]):
                if held and held[-1]["run"][-1] != run[start]:
                    found.append(closed())
                held.append({n: c[start:end] for n, c in columns.items()})
            yield from packed(found)
        if held:
            yield from packed([closed()])

    return rows.repartition("run").sortWithinPartitions("run", order).mapInArrow(over, schema)


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(member, root) positions that connect what the symmetric relation ``near`` connects.

    ``near(i, others)`` tells which of ``others`` are linked to ``i``.  Members already
    reached are never compared again, so tight groups take few comparisons.
    """
    left, members, roots = np.arange(count), [], []
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            hit = near(queue.pop(), left)
            if hit.any():
                reached, left = left[hit], left[~hit]
                queue.extend(reached)
                members.append(reached)
                roots.append(np.full(len(reached), root))
    empty = np.empty(0, dtype=np.int64)
    return (np.concatenate(members), np.concatenate(roots)) if members else (empty, empty)
