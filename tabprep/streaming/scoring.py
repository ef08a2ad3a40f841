"""Scoring new applicant files as they arrive, with a saved preparation and model.

The fitted ``PipelineModel`` is loaded once and applied to the file stream;
scores are appended to a Parquet table by the file sink, whose commit log in
the checkpoint makes every file's rows appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabprep.operators import models


def start_scoring(stream: DataFrame, model: PipelineModel, table: str, checkpoint: str, available_now: bool = True):
    scored = model.transform(stream).select("ID", models.score_column("gbt").alias("score"))
    writer = scored.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
