"""Recording a stream's observed metrics, one small JSON file per micro-batch.

``DataFrame.observe`` computes metrics as the records of a micro-batch go by, without changing
them; Spark reports them in the query's progress. This listener writes them to a folder, keyed
by batch id, so that a replayed batch replaces its own entry.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from keyedflow.session import write_text_file


class MetricsRecorder(StreamingQueryListener):
    """Writes the metrics observed under ``name`` by the query ``query_name`` to ``path``."""

    def __init__(self, spark: SparkSession, query_name: str, name: str, path: str):
        self._spark, self._query, self._name, self._path = spark, query_name, name, path.rstrip("/")
        self._query_id: str | None = None

    def onQueryStarted(self, event) -> None:
        if event.name == self._query:
            self._query_id = str(event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self._query or self._name not in progress.observedMetrics:
            return
        row = progress.observedMetrics[self._name].asDict()
        row["batch_id"] = progress.batchId
        write_text_file(self._spark, f"{self._path}/batch_id={progress.batchId}.json", json.dumps(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        """Detaches the recorder once its query has ended; the bus delivers this event after
        the query's last progress event. Removal runs on its own thread, outside the callback."""
        if self._query_id is not None and str(event.id) == self._query_id:
            threading.Thread(target=self._spark.streams.removeListener, args=(self,), daemon=True).start()


def read_metrics(spark: SparkSession, path: str):
    """The recorded metrics as a DataFrame, one row per micro-batch."""
    return spark.read.json(f"{path.rstrip('/')}/batch_id=*.json")
