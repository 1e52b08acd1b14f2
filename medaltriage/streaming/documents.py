"""The documentation index kept current as new document versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from medaltriage.operators import retrieval as R
from medaltriage.schemas import DOC_TEXTS
from medaltriage.sources.tables import scan_table, update_table
from medaltriage.streaming.sinks import batch_limit

LIVE_INDEX = "live_documentation_index"


def start_document_index(spark: SparkSession, landing: str, warehouse: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True, embed=R.embed_texts) -> StreamingQuery:
    """Index document versions from files that arrive in ``landing``.

    The table ``LIVE_INDEX`` of the warehouse holds the chunks of each document's greatest version
    so far with their vectors, in buckets of documents, so a micro-batch rewrites only buckets it
    has documents for.  The table itself remembers the versions: a micro-batch that is repeated
    after a stop, or holds old versions, changes nothing."""
    def index(batch: DataFrame, epoch: int) -> None:
        held = batch.sparkSession
        arrived = batch.select("doc_id", "version", "body").persist()
        update_table(held, warehouse, LIVE_INDEX, "doc_id", arrived, lambda old: R.merge_versions(old, arrived, embed),
                     held.createDataFrame([], R.VERSIONED_INDEX))
        arrived.unpersist()

    writer = (spark.readStream.schema(DOC_TEXTS).options(**batch_limit(files_per_batch)).parquet(landing).writeStream
              .foreachBatch(index).option("checkpointLocation", checkpoint).queryName("document_index"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def documentation(spark: SparkSession, warehouse: str) -> DataFrame:
    """The documentation source table: doc_id, id, category and text of every current chunk."""
    return scan_table(spark, warehouse, LIVE_INDEX).filter("id IS NOT NULL").select("doc_id", "id", "category", "text")
