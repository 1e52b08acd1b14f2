"""Paragraphs, chunks, categories and DOCX reading."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from medaltriage.operators import documents as D
from medaltriage.sources import docx
from medaltriage.schemas import DOC_TEXTS

W_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def docs_frame(spark, bodies):
    import datetime as dt
    rows = [(i, 1, f"/docs/{i}.txt", None, body, dt.datetime(2026, 1, 1)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, DOC_TEXTS)


def test_chunk_counts_follow_groups_of_five(spark):
    bodies = ["\n".join(f"p{j}" for j in range(n)) for n in (0, 1, 5, 6, 12)]
    counts = {r.doc_id: r.n for r in D.chunk_paragraphs(docs_frame(spark, bodies))
              .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert [counts.get(i, 0) for i in range(5)] == [0, 1, 1, 2, 3]


def test_stripping_follows_unicode_white_space(spark):
    body = "\t first 　\n​\n   \n second\x0c\nthird "
    paras = [r.text for r in D.clean_paragraphs(docs_frame(spark, [body])).orderBy("para_no").collect()]
    assert paras == ["first", "​", "second", "third"]


def test_latest_version_wins_and_chunks_join_with_blank_lines(spark):
    import datetime as dt
    rows = [(7, 1, "/d", None, "old", dt.datetime(2026, 1, 1)),
            (7, 2, "/d", None, "a\nb\nc\nd\ne\nf", dt.datetime(2026, 2, 1)),
            (7, 2, "/d", None, "a\nb\nc\nd\ne\nf", dt.datetime(2026, 2, 1))]
    chunks = D.chunk_paragraphs(spark.createDataFrame(rows, DOC_TEXTS)).orderBy("id").collect()
    assert [(c.id, c.text) for c in chunks] == [(1, "a\n\nb\n\nc\n\nd\n\ne"), (2, "f")]


def test_categories_are_ordered_substring_rules(spark):
    texts = [("table error",), ("stable gold",), ("GOLD",), ("hello",), ("debug tablespace",)]
    got = [r.category for r in D.categorize_chunks(spark.createDataFrame(texts, "text string")).collect()]
    assert got == ["Troubleshooting", "Tables", "Pipeline", "General", "Tables"]


def test_chunks_do_not_depend_on_partitioning(spark):
    bodies = ["\n".join(f"d{i} p{j}" for j in range(i % 13)) for i in range(60)]
    docs = docs_frame(spark, bodies)
    one = sorted(D.chunk_paragraphs(docs.coalesce(1)).collect())
    many = sorted(D.chunk_paragraphs(docs.repartition(7)).collect())
    assert one == many


def make_docx(paragraphs: list[list[str]]) -> bytes:
    """A minimal DOCX package; each paragraph is a list of run texts (made up for the test)."""
    body = "".join("<w:p>" + "".join(f'<w:r><w:t xml:space="preserve">{t}</w:t></w:r>' for t in runs) + "</w:p>"
                   for runs in paragraphs)
    xml = f'<?xml version="1.0"?><w:document xmlns:w="{W_NS}"><w:body>{body}</w:body></w:document>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("[Content_Types].xml", "<Types/>")
        package.writestr("word/document.xml", xml)
    return buffer.getvalue()


def test_docx_round_trip_and_unreadable_files(spark):
    good = make_docx([["Sil", "ver table"], [" "], ["second paragraph"]])
    files = spark.createDataFrame([("/u/good.docx", good), ("/u/cut.docx", good[:40]), ("/u/empty.docx", b""),
                                   ("/u/none.docx", make_docx([]))], "path string, content binary")
    parsed = docx.parse_docx(files).cache()
    paragraphs = [(r.path, r.para_no, r.text) for r in docx.docx_paragraphs(parsed).orderBy("para_no").collect()]
    assert paragraphs == [("/u/good.docx", 1, "Silver table"), ("/u/good.docx", 2, " "),
                          ("/u/good.docx", 3, "second paragraph")]
    assert sorted(r.path for r in docx.unreadable_files(parsed).collect()) == ["/u/cut.docx", "/u/empty.docx"]
    chunks = D.categorize_chunks(D.chunk_paragraph_rows(docx.docx_paragraphs(parsed))).collect()
    assert [(c.path, c.id, c.text, c.category) for c in chunks] == [
        ("/u/good.docx", 1, "Silver table\n\nsecond paragraph", "Tables")]


def test_reading_uploads_from_a_folder(spark, tmp_path):
    (tmp_path / "team").mkdir()
    (tmp_path / "team" / "notes.docx").write_bytes(make_docx([["gold layer"]]))
    (tmp_path / "readme.txt").write_text("not a document")
    files = docx.read_docx_folder(spark, str(tmp_path))
    rows = docx.docx_paragraphs(docx.parse_docx(files)).collect()
    assert [(r.path.endswith("team/notes.docx"), r.text) for r in rows] == [(True, "gold layer")]
