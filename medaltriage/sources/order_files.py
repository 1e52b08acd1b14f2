"""Order files as their senders deliver them: CSV with the columns in any order.

Spark's CSV reader takes one column order for a whole folder and gives no text of records that
don't fit.  So each file is cut into records here, next to the data, and Spark does the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.schemas import BRONZE_COLUMNS, BRONZE_ORDERS

FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^,]*))(,|\Z)')
#: What a typed column accepts; order dates and states are text.
PATTERNS = {"order_id": r"^[0-9]+\z", "customer_id": r"^[0-9]+\z", "amount": r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"}


def records(text: str) -> Iterator[str]:
    """The records of a CSV text without their line ends; a quoted field may hold line ends."""
    held: list[str] = []
    quoted = False
    for line in text.split("\n"):
        held.append(line)
        quoted ^= line.count('"') % 2 == 1
        if not quoted:
            record = "\n".join(held).removesuffix("\r")
            held = []
            if record:
                yield record
    if held:  # the file ends within a quoted field
        yield "\n".join(held).removesuffix("\n").removesuffix("\r")


def fields(record: str) -> list[str]:
    found, at = [], 0
    while True:
        match = FIELD.match(record, at)
        found.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if not match[3]:
            return found
        at = match.end()


def parse_order_files(files: DataFrame) -> DataFrame:
    """Records of files (path, content): path, record_no from 1, the five bronze columns as text,
    ``fits`` (as many fields as the header has) and ``record``, its text.  Files that are empty or
    not UTF-8 give one row without record_no, with ``problem`` set."""
    names = ["path", "record_no", *BRONZE_COLUMNS, "fits", "record", "problem"]
    kinds = pa.schema([(n, {"record_no": pa.int64(), "fits": pa.bool_()}.get(n, pa.string())) for n in names])

    def rows(path: str, content: bytes | None) -> Iterator[list]:
        problem = [path, None, *[None] * len(BRONZE_COLUMNS), None, None]
        try:
            found = records((content or b"").decode("utf-8-sig"))
        except UnicodeDecodeError:
            yield [*problem, "not UTF-8"]
            return
        header = [name.strip().lower() for name in fields(next(found, ""))]
        if header == [""]:
            yield [*problem, "empty"]
            return
        places = [header.index(c) if c in header else None for c in BRONZE_COLUMNS]
        for number, record in enumerate(found, start=1):
            values = fields(record)
            fits = len(values) == len(header)
            yield [path, number, *(values[p] or None if fits and p is not None else None for p in places), fits, record, None]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                if found := list(rows(path.as_py(), content.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds.types)], schema=kinds)

    kind = {"record_no": "long", "fits": "boolean"}
    return files.select("path", "content").mapInArrow(parse, ", ".join(f"{n} {kind.get(n, 'string')}" for n in names))


def order_records(parsed: DataFrame) -> DataFrame:
    """path, record_no, the typed bronze columns and ``bad_record``, the text of a record with too
    many or too few fields or a value that is no number where one is needed; such values are NULL."""
    def typed(name: str) -> Column:
        value = F.col(name)
        return (F.when(value.rlike(PATTERNS[name]), value) if name in PATTERNS else value).try_cast(BRONZE_ORDERS[name].dataType)

    lost = [F.col(name).isNotNull() & typed(name).isNull() for name in PATTERNS]
    bad = F.when(~F.col("fits") | lost[0] | lost[1] | lost[2], F.col("record"))
    return parsed.filter("problem IS NULL").select("path", "record_no", *(typed(c).alias(c) for c in BRONZE_COLUMNS), bad.alias("bad_record"))


def unreadable_order_files(parsed: DataFrame) -> DataFrame:
    """(path, problem) of the files without records for a reason."""
    return parsed.filter("problem IS NOT NULL").select("path", "problem")
