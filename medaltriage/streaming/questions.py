"""Classifying questions as they are asked: intent and keywords per question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medaltriage.operators import questions as N
from medaltriage.schemas import CHAT_QUESTIONS
from medaltriage.streaming.sinks import batch_limit


def question_intents(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", N.intent(F.col("question")).alias("intent"),
                            N.question_keywords(F.col("question")).alias("keywords"))


def start_question_intents(spark: SparkSession, questions_folder: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """A stateless stream: each new question file is classified once (file sink)."""
    stream = (spark.readStream.schema(CHAT_QUESTIONS).options(**batch_limit(files_per_batch))
              .parquet(questions_folder))
    writer = (question_intents(stream).writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).queryName("question_intents"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
