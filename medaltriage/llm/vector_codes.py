"""Vectors compressed to short codes, learned and computed in whole numbers.

A vector is scaled, floored and cut into parts; each part is replaced by the number of the
nearest entry of that part's codebook.  Distances come from dictionaries: per dimension, the
squared difference of every distinct integer to all entries is tabulated once, so a part's
distances are rows gathered from these tables and added up.  Whole numbers make the result the
same however the rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medaltriage.llm.staging import stage

SCALE = 1024
#: Scaled components from here on would overflow sums of squares.
COMPONENT_LIMIT = 1 << 26
#: Rows whose distances are added up at a time, so that they stay in the processor's cache.
CHUNK_ROWS = 1024


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry, both whole-numbered."""
    reach = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.int32 if 4 * reach * reach * max(points.shape[1], 1) < 1 << 31 else np.int64
    total = np.zeros((len(points), len(entries)), dtype=kind)
    for values, own in zip(points.T, entries.T):
        distinct, codes = np.unique(values, return_inverse=True)
        table = ((distinct[:, None] - own) ** 2).astype(kind)
        for at in range(0, len(codes), CHUNK_ROWS):
            total[at: at + CHUNK_ROWS] += table[codes[at: at + CHUNK_ROWS]]
    return total


def cut(width: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal where the width allows it."""
    return [slice(width * i // parts, width * (i + 1) // parts) for i in range(parts)]


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("whole").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Stored rows with the scaled, floored vector as ``whole``; null where it can't be coded.

    Vectors that are null or hold null or non-finite components are left out.  A vector can't be
    coded if its length isn't the most frequent one or a component is ``COMPONENT_LIMIT`` or more."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", value.alias("embedding")).filter(F.coalesce(finite, F.lit(False)))
    length = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    small = F.forall("embedding", lambda x: F.abs(x * SCALE) < COMPONENT_LIMIT)
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long"))
    fits = small & (F.size("embedding") == (length.n if length else 0)) & (F.size("embedding") > 0)
    return stage(kept.select("vec_id", "label", F.when(fits, whole).alias("whole")), "whole-vectors")


def learn_codebooks(whole: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One array of entries per part, from the result of :func:`whole_vectors`.

    The entries start as the parts of the vectors with the smallest ids.  In each round every
    vector is assigned to its nearest entries, and these move to the floored mean of what they
    got; entries that got nothing stay.  Only sums per entry leave the tasks."""
    usable = whole.filter("whole IS NOT NULL")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()
    if not first:
        return []
    start = np.array([r.whole for r in first], dtype=np.int64)
    places = cut(start.shape[1], parts)
    books = [start[:, place] for place in places]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = [np.zeros_like(b) for b in books], np.zeros((parts, len(start)), dtype=np.int64)
        for batch in batches:
            points = _points(batch) if batch.num_rows else start[:0]
            for part, place in enumerate(places):
                nearest = squared_distances(points[:, place], books[part]).argmin(axis=1)
                np.add.at(totals[part], nearest, points[:, place])
                counts[part] += np.bincount(nearest, minlength=len(start))
        part, entry = counts.nonzero()
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array([totals[p][e].tolist() for p, e in zip(part, entry)], pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    for _ in range(rounds):
        width = max(b.shape[1] for b in books)
        moved = (usable.select("whole").mapInArrow(sums, "part int, entry int, n long, total array<long>").groupBy("part", "entry")
                 .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(width))).alias("total")).collect())
        books = [b.copy() for b in books]
        for row in moved:
            own = books[row.part]
            own[row.entry] = [total // row.n for total in row.total[:own.shape[1]]]
    return books


def encode(whole: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """The rows with ``code`` (one byte per part) and ``error``, the squared distance between the
    scaled vector and what its code stands for.  Ties go to the lower entry."""
    places = cut(sum(b.shape[1] for b in books), len(books)) if books else []

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("whole").is_valid()
            points, codes, error = batch.filter(given), [], 0
            if points.num_rows:
                values = _points(points)
                for place, book in zip(places, books):
                    distances = squared_distances(values[:, place], book)
                    codes.append(distances.argmin(axis=1).astype(np.uint8))
                    error = error + distances.min(axis=1).astype(np.int64)
                codes, error = iter(map(bytes, np.stack(codes, axis=1))), iter(error.tolist())
            coded = [(next(codes), next(error)) if g else (None, None) for g in given.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c for c, _ in coded], pa.binary()),
                 pa.array([e for _, e in coded], pa.int64())], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode(code: bytes, books: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for, in the middle of its integer cells."""
    return (np.concatenate([book[entry] for entry, book in zip(code, books)]) + 0.5) / SCALE


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all vectors of a table (vec_id, embedding, label), learned from all of them.

    Returns per vector: vec_id, code (two hex digits per part), error, label_error (the errors
    of all vectors of its label added up; no label is a label of its own) and a digest of the
    codebooks.  Left out are vectors that are null or hold null or non-finite components.  Those
    of another length than most, or with components of 65,536 or more, have no code and no error.
    Repeated rows and ids are coded each; with fewer vectors than entries, all are entries."""
    whole = whole_vectors(vectors)
    books = learn_codebooks(whole, parts, entries, rounds)
    coded = stage(encode(whole, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
