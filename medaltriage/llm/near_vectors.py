"""Near-duplicate vectors by Euclidean p-stable hashing, confirmed by exact cosine.

Unit vectors are projected on Gaussian directions and cut into cells of fixed width; vectors
sharing all cells of one table meet.  At cosine 0.98 a pair misses every table with a
probability of 3e-5, while unrelated vectors share a table once in 40,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medaltriage.llm.components import connected_components
from medaltriage.llm.groups import map_runs, meet_in_blocks, spanning_links
from medaltriage.llm.staging import stage
from medaltriage.llm.vectors import usable, with_vector_identity

TABLES = 50
PROJECTIONS = 20
CELL_WIDTH = 2.0
BUCKET_ROWS = 1_500


def cell_keys(units: np.ndarray) -> np.ndarray:
    """One 64-bit cell key per unit vector and table."""
    random = np.random.default_rng([11, units.shape[1]])
    directions = random.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, CELL_WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((units @ directions + shifts) / CELL_WIDTH).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    factors = random.integers(-(1 << 62), 1 << 62, PROJECTIONS) * 2 + 1
    return (cells * factors).sum(axis=2) + units.shape[1]


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    Reads vec_id, embedding and label.  Returns per row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable by links) and kept (whether that is
    the vector itself).  Rows without a label, and vectors that are null, zero, or hold null
    or non-finite components, link with nothing; neither do vectors of different lengths.
    Exact copies are compared once and counted as often as they occur.
    """
    rows = with_vector_identity(vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>")),
                                "embedding").withColumn("linked", usable("embedding") & F.col("label").isNotNull()
                                                        & F.col("vec_id").isNotNull())
    same = ["label", "same_a", "same_b"]
    classes = rows.filter("linked").groupBy(*same).agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    firsts = (rows.filter("linked").join(classes, same).filter("vec_id = class_id")
              .groupBy("label", "same_a", "same_b", "vec_id", "copies").agg(F.first("embedding").alias("embedding")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [v / np.linalg.norm(v) for v in (v / np.abs(v).max() for v in batch.column("embedding").to_numpy(zero_copy_only=False))]
            keys: list = [None] * len(units)
            for size in {len(u) for u in units}:
                at = [i for i, u in enumerate(units) if len(u) == size]
                for i, key in zip(at, cell_keys(np.stack([units[i] for i in at]))):
                    keys[i] = key
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "copies")), pa.array([u.tobytes() for u in units], pa.binary()),
                 pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["vec_id", "label", "copies", "unit", "cells", "keys"])

    label = dict(vectors.dtypes)["label"]
    stored = stage(firsts.select("vec_id", "label", "copies", "embedding").mapInArrow(
        hashed, f"vec_id long, label {label}, copies long, unit binary, cells binary, keys array<long>"), "cells")

    def link(run: dict[str, np.ndarray]) -> tuple | None:
        ids, table = run["vec_id"], int(run["table"][0])
        units = np.frombuffer(b"".join(run["unit"])).reshape(len(ids), -1)
        cells = np.frombuffer(b"".join(run["cells"]), dtype=np.int64).reshape(len(ids), -1)[:, :table]
        close = units @ units.T >= cosine
        np.fill_diagonal(close, False)
        if run["crossing"][0]:
            close &= run["block"][:, None] != run["block"]
        for one in np.flatnonzero(close.any(axis=1)):
            # A pair counts in the first table that it shares.
            others = np.flatnonzero(close[one])
            close[one, others[(cells[others] == cells[one]).any(axis=1)]] = False
        members, roots = spanning_links(len(ids), lambda one, others: close[one, others])
        root = ids.copy()
        root[members] = ids[roots]
        links = close @ run["copies"]
        some = links > 0
        return ids[some], links[some], root[some]

    tables = stored.select("vec_id", "label", F.posexplode("keys").alias("table", "key"))
    met = meet_in_blocks(tables, ["label", "table", "key"], "vec_id", F.lit(1), BUCKET_ROWS).drop("label", "key")
    found = stage(map_runs(met.join(stored.select("vec_id", "copies", "unit", "cells"), "vec_id"), link,
                           "class_id long, links long, root long", "vec_id"), "vector-links")
    groups = connected_components(found.filter("class_id != root").select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    return (rows.select("vec_id", "linked", *same)
            .join(classes, [F.col("linked"), *(rows[c] == classes[c] for c in same)], "left").drop(*same)
            .join(counts, "class_id", "left").join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "class_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
