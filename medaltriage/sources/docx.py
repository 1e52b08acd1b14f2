"""Body paragraphs of uploaded DOCX files, read in parallel across files.

Files arrive as rows ``(path, content)`` — from ``spark.read.format("binaryFile")`` or
a table of uploads — and each task opens its files' packages with ``zipfile`` and
walks ``word/document.xml``.  A file that is not a readable package yields one row
with an ``error`` instead of paragraphs, so bad uploads are reported, not fatal.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"

PARSED_SCHEMA = "path string, para_no int, text string, error string"


def paragraph_text(paragraph: ElementTree.Element) -> str:
    """Concatenated text of a paragraph's runs; tabs and breaks as characters."""
    parts = []
    for run in paragraph.iter(f"{W}r"):
        for node in run:
            if node.tag == f"{W}t":
                parts.append(node.text or "")
            elif node.tag == f"{W}tab":
                parts.append("\t")
            elif node.tag in (f"{W}br", f"{W}cr"):
                parts.append("\n")
    return "".join(parts)


def body_paragraphs(content: bytes) -> list[str]:
    """Texts of the paragraphs directly in the document body, in order."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        root = ElementTree.fromstring(package.read("word/document.xml"))
    body = root.find(f"{W}body")
    if body is None:
        return []
    return [paragraph_text(p) for p in body.findall(f"{W}p")]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out_path, out_no, out_text, out_error = [], [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                if content is None or len(content) == 0:
                    raise ValueError("empty file")
                texts = body_paragraphs(bytes(content))
            except Exception as exc:  # whatever is wrong with one file, the others are read
                out_path.append(path)
                out_no.append(None)
                out_text.append(None)
                out_error.append(f"{type(exc).__name__}: {exc}")
                continue
            for number, text in enumerate(texts, start=1):
                out_path.append(path)
                out_no.append(number)
                out_text.append(text)
                out_error.append(None)
        if not out_path:
            continue
        yield pd.DataFrame({"path": out_path, "para_no": pd.array(out_no, dtype="Int32"),
                            "text": out_text, "error": out_error})


def parse_docx(files: DataFrame) -> DataFrame:
    """(path, para_no, text, error) for every body paragraph of every file, blank
    paragraphs included; unreadable files give one row with ``error`` set."""
    return files.select("path", "content").mapInPandas(_parse_batches, PARSED_SCHEMA)


def docx_paragraphs(parsed: DataFrame) -> DataFrame:
    """Paragraph rows (path, para_no, text) of the readable files."""
    return parsed.filter(F.col("error").isNull()).select("path", "para_no", "text")


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """(path, error) of the files that are not readable DOCX packages."""
    return parsed.filter(F.col("error").isNotNull()).select("path", "error")


def read_docx_folder(spark: SparkSession, folder: str) -> DataFrame:
    """DOCX uploads in ``folder`` as rows (path, modification_time, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.docx")
            .option("recursiveFileLookup", "true").load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))
