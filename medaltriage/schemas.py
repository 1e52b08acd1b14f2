"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DoubleType,
                               FloatType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

TS = TimestampNTZType()

BRONZE_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "status"]

BRONZE_ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_date", StringType()),
    StructField("amount", DoubleType()),
    StructField("status", StringType()),
])

RAW_ORDERS = StructType(BRONZE_ORDERS.fields + [
    StructField("source_file", StringType()),
    StructField("ingested_at", TS),
])

SILVER_ORDERS = StructType(BRONZE_ORDERS.fields + [StructField("processed_date", TS)])

GOLD_DAILY_REVENUE = StructType([
    StructField("order_date", StringType()),
    StructField("total_orders", LongType()),
    StructField("total_revenue", DoubleType()),
    StructField("avg_order_value", DoubleType()),
])

ERROR_COLUMNS = ["error_id", "timestamp", "pipeline_name", "layer", "error_type",
                 "error_message", "solution", "status"]

ERROR_LOG = StructType([
    StructField("error_id", StringType()),
    StructField("timestamp", TS),
    StructField("pipeline_name", StringType()),
    StructField("layer", StringType()),
    StructField("error_type", StringType()),
    StructField("error_message", StringType()),
    StructField("solution", StringType()),
    StructField("status", StringType()),
])

ERROR_UPDATES = StructType([
    StructField("update_id", LongType()),
    StructField("error_id", StringType()),
    StructField("new_status", StringType()),
    StructField("updated_at", TS),
    StructField("updated_by", StringType()),
    StructField("note", StringType()),
])

QUALITY_COLUMNS = ["layer", "bronze_count", "silver_count", "filtered_count",
                   "filter_rate_pct", "data_quality_score", "metric_timestamp"]

QUALITY_METRICS = StructType([
    StructField("layer", StringType()),
    StructField("bronze_count", LongType()),
    StructField("silver_count", LongType()),
    StructField("filtered_count", LongType()),
    StructField("filter_rate_pct", DoubleType()),
    StructField("data_quality_score", DoubleType()),
    StructField("metric_timestamp", TS),
])

DOC_TEXTS = StructType([
    StructField("doc_id", LongType()),
    StructField("version", IntegerType()),
    StructField("path", StringType()),
    StructField("title", StringType()),
    StructField("body", StringType()),
    StructField("updated_at", TS),
])

DOC_FILES = StructType([
    StructField("path", StringType()),
    StructField("modification_time", TS),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

CHUNK_VECTORS = StructType([
    StructField("id", LongType()),
    StructField("doc_id", LongType()),
    StructField("chunk_no", IntegerType()),
    StructField("category", StringType()),
    StructField("text", StringType()),
    StructField("embedding", ArrayType(FloatType())),
    StructField("indexed_at", TS),
])

CHAT_QUESTIONS = StructType([
    StructField("question_id", LongType()),
    StructField("session_id", LongType()),
    StructField("asked_at", TS),
    StructField("question", StringType()),
    StructField("question_vec", ArrayType(FloatType())),
])

EXPECTATION_RULES = StructType([
    StructField("rule_name", StringType()),
    StructField("dataset", StringType()),
    StructField("predicate", StringType()),
    StructField("action", StringType()),
    StructField("enabled", BooleanType()),
])

CATALOG_TABLES = StructType([
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("purpose", StringType()),
])

CATALOG_EDGES = StructType([
    StructField("source", StringType()),
    StructField("target", StringType()),
])

__all__ = [name for name in dir() if name.isupper()] + [
    "ArrayType", "BinaryType", "BooleanType", "DateType", "DoubleType", "FloatType",
    "IntegerType", "LongType", "StringType", "StructField", "StructType", "TimestampNTZType",
]
