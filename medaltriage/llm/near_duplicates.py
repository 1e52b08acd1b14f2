"""Near-duplicate documents by HyperMinHash: compressed MinHash registers, banding,
collision-corrected similarity estimates, and confirmation on full shingle sets.

Each register keeps, of the smallest hash under its own permutation, the number of leading
zeros and ten mantissa bits: 16 bits instead of 64.  One permutation for each register,
rather than one hash split over all, lets short texts fill every register.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medaltriage.llm.components import connected_components
from medaltriage.llm.groups import map_runs, meet_in_blocks, spanning_links
from medaltriage.llm.shingles import shingle_set
from medaltriage.llm.staging import stage

REGISTERS = 128
ROWS_PER_BAND = 4
MANTISSA_BITS = 10
#: Members of one band bucket that meet in one task; bytes of shingle sets that do.
BUCKET_ROWS = 20_000
SET_BYTES = 32 << 20


@cache
def _permutations() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of one non-empty shingle set (16 bits each)."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 256):
        np.minimum(lowest, (shingles[at: at + 256, None] * _permutations()).min(axis=0), out=lowest)
    # A double's exponent counts leading zeros; its top mantissa bits are those after them.
    bits = np.maximum(lowest, np.uint64(1)).astype(np.float64).view(np.uint64)
    return ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def estimated_jaccard(equal_share: np.ndarray, size: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less the share expected to be equal by
    chance: minima of disjoint sets of n and m hashes fall into one cell of relative width
    2^-MANTISSA_BITS with probability of about 0.72 nm / (n + m)^2 cells."""
    chance = 0.72 * 2.0 ** -MANTISSA_BITS * size * sizes / (size + sizes) ** 2.0
    return (equal_share - chance) / (1 - chance)


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text_id (a hash of the text) and text: ids may repeat with other texts."""
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """Per document: a hash of its text, set size, a 128-bit identity of the shingle set, and the registers."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, packed = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                one.append(int(np.bitwise_xor.reduce(found * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(1))) if len(found) else 0)
                two.append(int(found.sum(dtype=np.uint64) >> np.uint64(1)))
                packed.append(registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "text_id", "n_shingles", "set_a", "set_b", "registers"])

    return keyed(documents).mapInArrow(sign, "doc_id long, text_id long, n_shingles long, set_a long, set_b long, registers binary")


def band_keys(signed: DataFrame) -> DataFrame:
    """(band, band_key, doc_id): each band's key is its registers, unhashed."""
    size = 2 * ROWS_PER_BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // ROWS_PER_BAND - 1)), lambda i: F.conv(
        F.hex(F.substring(F.col("registers"), i * size + 1, F.lit(size))), 16, -10).cast("long"))
    return signed.select("doc_id", F.posexplode(bands).alias("band", "band_key"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Reads ``doc_id`` and ``text``.  Documents are linked where 100 * |intersection| >=
    percent * |union| of their sets of ``width``-word shingles.  Returns per row: doc_id,
    n_shingles, component_id (smallest doc_id reachable by links), kept (whether that is
    the document itself), text_id (a hash of the text) and first (whether this id and text
    stand for the whole group).  Texts that are null, empty or blank have no shingles and link
    with nothing.  Rows without an id stay alone and are kept; rows repeating an id are each
    judged by their own text.

    Equal sets are one class from the start, so copies cost one comparison.  A pair at the
    threshold misses every band with a probability of 5e-8.
    """
    signed = stage(signatures(documents, width), "signatures")
    usable = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Of equal sets the row with the smallest id stands for all; the class gets a number of its own.
    classes = stage(usable.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_id")).alias("head"), F.min_by(
        F.struct("n_shingles", "registers"), F.struct("doc_id", "text_id")).alias("row")).withColumn("class", F.monotonically_increasing_id()), "classes")
    firsts = classes.select(F.col("class").alias("doc_id"), "row.n_shingles", "row.registers")
    likely = connected_components(likely_links(firsts, percent)).withColumnRenamed("id", "class")
    members = likely.join(classes.select("class", "head.doc_id", "head.text_id"), "class")
    groups = connected_components(confirmed_links(documents, members, width, percent)).withColumnRenamed("id", "class")
    heads = groups.join(classes.select("class", "head"), "class").groupBy("component").agg(F.min("head").alias("lowest"))
    named = (classes.join(groups, "class", "left").join(heads, "component", "left")
             .select("set_a", "set_b", F.coalesce("lowest", "head").alias("head")))
    joined = signed.join(named, ["set_a", "set_b"], "left").withColumn(
        "head", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("head")).otherwise(F.struct("doc_id", "text_id")))
    return joined.select("doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("head.doc_id")).alias("kept"),
                         "text_id", F.struct("doc_id", "text_id").eqNullSafe(F.col("head")).alias("first"))


def likely_links(signed: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all documents whose estimated similarity, less four
    standard errors, allows a link; only documents sharing a band are compared."""
    share = percent / 100
    least = share - 4 * (share * (1 - share) / REGISTERS) ** 0.5

    def link(rows: dict[str, np.ndarray]) -> tuple | None:
        found = np.frombuffer(b"".join(rows["registers"]), dtype=np.uint16).reshape(-1, REGISTERS)
        sizes, ids = rows["n_shingles"].astype(np.float64), rows["doc_id"]

        def near(one: int, others: np.ndarray) -> np.ndarray:
            return estimated_jaccard((found[others] == found[one]).mean(axis=1), sizes[one], sizes[others]) >= least

        members, roots = spanning_links(len(ids), near)
        return ids[members], ids[roots]

    met = meet_in_blocks(band_keys(signed), ["band", "band_key"], "doc_id", F.lit(1), BUCKET_ROWS)
    return map_runs(met.select("run", "doc_id").join(signed, "doc_id"), link, "a long, b long", "doc_id").distinct()


def confirmed_links(documents: DataFrame, likely: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) between classes that connect exactly what links on full shingle sets connect,
    within each group of likely links (class, component, and the doc_id and text_id that have it)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_set(text.as_py(), width).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"),
                                              pa.array(packed, pa.large_binary()).cast(pa.binary())],
                                             ["doc_id", "component", "shingles"])

    def link(rows: dict[str, np.ndarray]) -> tuple | None:
        ids = rows["doc_id"]
        sizes = np.array([len(x) // 8 for x in rows["shingles"]])
        codes = np.unique(np.frombuffer(b"".join(rows["shingles"]), dtype=np.uint64), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        own = [codes[end - size: end] for size, end in zip(sizes, ends)]
        flagged = np.zeros(codes.max() + 1, dtype=bool)
        joined: dict = {"of": None}

        def near(one: int, others: np.ndarray) -> np.ndarray:
            # The members still open are kept end to end, and packed anew once half are gone.
            if joined["of"] is None or len(others) * 2 <= len(joined["of"]):
                joined.update(of=others, codes=np.concatenate([own[i] for i in others]),
                              starts=np.concatenate(([0], np.cumsum(sizes[others])[:-1])))
            flagged[own[one]] = True
            common = np.add.reduceat(flagged[joined["codes"]], joined["starts"], dtype=np.int64)
            flagged[own[one]] = False
            common = common[np.searchsorted(joined["of"], others)]
            return 100 * common >= percent * (sizes[one] + sizes[others] - common)

        members, roots = spanning_links(len(ids), near)
        return ids[members], ids[roots]

    # Hashing the ids spares a sort of the texts, and keeps one plan at every size.
    texts = (keyed(documents).join(likely.hint("shuffle_hash"), ["doc_id", "text_id"]).select(F.col("class").alias("doc_id"), "text", "component"))
    held = stage(texts.mapInArrow(sets, "doc_id long, component long, shingles binary"), "shingles")
    met = meet_in_blocks(held, ["component"], "doc_id", F.octet_length("shingles"), SET_BYTES)
    return map_runs(met.select("run", "doc_id", "shingles"), link, "a long, b long", "doc_id").distinct()
