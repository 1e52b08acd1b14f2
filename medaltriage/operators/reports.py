"""Markdown reports and language-model prompts assembled with Spark expressions.

Reports have one row per entry, so a section may hold any number of errors; only short top
lists are joined into one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.ranking import numbered_in_groups
from medaltriage.operators.errors import newest_first

MISSING = "not recorded"


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(MISSING))


def _state(col: str = "status") -> Column:
    return F.when(F.col(col) == "resolved", F.lit("resolved")).otherwise(F.lit("open"))


def error_report(errors: DataFrame, by: str = "layer") -> DataFrame:
    """One row per logged error: its section (a value of ``by``; NULL is one as well), the
    section's number of errors, the position in it from 1, newest first, and the entry as
    Markdown.  Messages and solutions appear in full."""
    placed = numbered_in_groups(errors, by, newest_first(errors.columns), "position", "errors")
    entry = F.format_string("%d. `%s` is %s since %s (%s, %s)\n\n%s\n\nRemedy: %s\n", F.col("position"), _text("error_id"), _state(),
                            _text("timestamp"), _text("error_type"), _text("layer"), _text("error_message"), _text("solution"))
    return placed.select(by, "errors", "position", "error_id", "timestamp", entry.alias("entry"))


def common_errors_report(common: DataFrame) -> DataFrame:
    """One row: the most common kinds of errors as a numbered list.  The input is already a
    short top list."""
    item = F.struct((-F.col("occurrence_count")).alias("order"), F.col("error_type").alias("kind"), F.col("layer"),
                    F.format_string("`%s` in %s came up %d times, last on %s.\n   Such as: %s\n   Remedy: %s\n", _text("error_type"),
                                    _text("layer"), F.col("occurrence_count"), _text("last_occurred"), _text("example_message"),
                                    _text("solution")).alias("line"))
    lines = F.transform("items", lambda e, i: F.concat((i + 1).cast("string"), F.lit(". "), e["line"]))
    return common.agg(F.sort_array(F.collect_list(item)).alias("items")).select(
        F.size("items").cast("long").alias("groups"),
        F.when(F.size("items") > 0, F.array_join(lines, "")).otherwise(F.lit("The log holds no errors.\n")).alias("report"))


# --- prompts ---------------------------------------------------------------------------

# Instructions by response type; our own wording.
INSTRUCTIONS = {
    "pipeline_overview": "Explain the pipeline's bronze, silver and gold layers and how data moves "
                         "between them, using only the documentation below.",
    "data_lineage": "Describe which tables feed which, upstream and downstream, using only the "
                    "documentation below; say so when a dependency is not documented.",
    "dlt_expectations": "Explain the data-quality rules (expectations), what each action does with "
                        "violating rows, and how to use them, citing the documentation below.",
    "quality_analysis": "Assess the data quality from the metrics below: name datasets that filter "
                        "many rows, compare scores, and suggest what to check first.",
    "error_analysis": "Diagnose the errors below: group related ones, explain likely causes from "
                      "the documentation, and give concrete steps to resolve them.",
    "general": "Answer the question from the documentation and errors below; say when they do "
               "not contain the answer.",
}


def instruction(response_type: Column) -> Column:
    pairs = []
    for key, text in INSTRUCTIONS.items():
        pairs += [F.lit(key), F.lit(text)]
    return F.coalesce(F.create_map(*pairs)[response_type], F.lit(INSTRUCTIONS["general"]))


def chunk_section(doc_hits: DataFrame, group: str = "question_id") -> DataFrame:
    """(group, docs, doc_ids): each group's ranked chunks as prompt text."""
    entry = F.format_string("%d) %s\n(filed under %s)\n", F.col("rank"), _text("text"), _text("category"))
    chunks = F.array_sort(F.collect_list(F.struct("rank", "id", entry.alias("entry"))))
    return doc_hits.groupBy(group).agg(chunks.alias("_c")).select(
        group, F.array_join(F.col("_c.entry"), "").alias("docs"), F.col("_c.id").alias("doc_ids"))


def error_section(error_hits: DataFrame, limit: int = 5) -> DataFrame:
    """(question_id, errors, error_ids): at most ``limit`` errors per question."""
    entry = F.format_string("%d) %s, %s in %s, %s: %s (remedy: %s)\n", F.col("rank"), _text("error_id"), _text("error_type"), _text("layer"),
                            _state(), _text("error_message"), _text("solution"))
    errors = F.array_sort(F.collect_list(F.struct("rank", "error_id", entry.alias("entry"))))
    return error_hits.filter(F.col("rank") <= limit).groupBy("question_id").agg(errors.alias("_e")).select(
        "question_id", F.array_join(F.col("_e.entry"), "").alias("errors"), F.col("_e.error_id").alias("error_ids"))


def quality_evidence(latest_snapshots: DataFrame, worst: int = 20) -> DataFrame:
    """One row (kind 'quality_metrics', text) with the latest snapshots of the ``worst`` datasets
    by score, so that the text stays short enough for a prompt, and the mean score of the rest."""
    line = F.format_string("- %s: score %s (%s), %s of %s rows kept, at %s\n", _text("layer"),
                           _text("data_quality_score"), _text("band"), _text("silver_count"),
                           _text("bronze_count"), _text("metric_timestamp"))
    order = F.struct(F.col("data_quality_score"), F.col("layer"), line.alias("line"))
    shown = (latest_snapshots.orderBy(F.col("data_quality_score").asc_nulls_first(), "layer").limit(worst)
             .agg(F.sort_array(F.collect_list(order)).alias("_r"), F.count(F.lit(1)).alias("_n"), F.sum("data_quality_score").alias("_s")))
    every = latest_snapshots.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("data_quality_score").alias("sum"),
                                          F.count("data_quality_score").alias("scored"))).scalar()
    others = F.col("_every.n") - F.col("_n")
    scored = F.col("_every.scored") - F.size(F.filter("_r", lambda r: r.data_quality_score.isNotNull()))
    rest = F.when(others > 0, F.format_string("- %d other datasets: mean score %s\n", others, F.coalesce(
        F.format_string("%.2f", F.try_divide(F.col("_every.sum") - F.coalesce("_s", F.lit(0)), scored)), F.lit("N/A"))))
    return shown.filter("_n > 0").withColumn("_every", every).select(
        F.lit("quality_metrics").alias("kind"),
        F.concat(F.lit("## Datasets of the lowest quality\n"), F.array_join(F.col("_r.line"), ""), F.coalesce(rest, F.lit(""))).alias("evidence_text"))


def common_error_evidence(common: DataFrame) -> DataFrame:
    """One row (kind 'common_errors', text) listing the common error groups."""
    line = F.format_string("- %s in %s: %d times, last %s; example: %s; solution: %s\n", _text("error_type"),
                           _text("layer"), F.col("occurrence_count"), _text("last_occurred"),
                           _text("example_message"), _text("solution"))
    rows = common.select(F.lit("common_errors").alias("kind"), F.col("occurrence_count").alias("_c"),
                         _text("error_type").alias("_y"), line.alias("_t"))
    return (rows.groupBy("kind")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("_c")).alias("c"), F.col("_y").alias("y"),
                                                      F.col("_t").alias("t")))).alias("_e"))
            .select("kind", F.concat(F.lit("## Errors that come up most\n"),
                                     F.array_join(F.transform("_e", lambda e: e["t"]), "")).alias("evidence_text")))


def build_prompts(found: DataFrame, evidence: DataFrame) -> DataFrame:
    """``found`` with a ``prompt``: the instruction for the response type, the chunks (``docs``),
    the table evidence the route asks for, the errors, then the question.  ``evidence`` holds one
    short text per kind, at most two rows, so it is broadcast."""
    base = found.join(F.broadcast(evidence), F.col("evidence") == F.col("kind"), "left")
    prompt = F.concat_ws(
        "\n",
        instruction(F.col("response_type")),
        F.when(F.col("docs").isNotNull(), F.concat(F.lit("## From the documentation\n"), F.col("docs"))),
        F.col("evidence_text"),
        F.when(F.col("errors").isNotNull(), F.concat(F.lit("## From the error log\n"), F.col("errors"))),
        F.concat(F.lit("## Asked\n"), F.col("question")))
    return base.withColumns({"doc_ids": F.coalesce("doc_ids", F.array().cast("array<bigint>")),
                             "error_ids": F.coalesce("error_ids", F.array().cast("array<string>")),
                             "prompt": prompt})
