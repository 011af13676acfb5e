"""Clustering inside the log consumer: fit once, label every batch.

The model is fitted on the first micro-batch that holds a clusterable request
(non-NULL status and method) and saved to ``model_path``, next to the query's
checkpoint.  Later batches, and a consumer restarted on the same checkpoint,
load that model instead of fitting again, so labels stay comparable across
batches.  A method the fitting batch never saw gets the next index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.operators.clustering import K, SEED, RequestClusters, request_points
from loglens.plans.workspace import path_exists

ASSIGNMENT_COLUMNS = ["partition", "offset", "host", "status", "method", "prediction"]


class BatchClusterer:
    """A consumer report: (parsed batch, batch id) -> cluster assignments."""

    def __init__(self, model_path: str, k: int = K, seed: int = SEED):
        self.model_path = model_path
        self.k = k
        self.seed = seed
        self.model: RequestClusters | None = None
        self.fitted_on: int | None = None

    def _model_for(self, logs: DataFrame, batch_id: int) -> RequestClusters | None:
        if self.model is None and path_exists(logs.sparkSession, self.model_path):
            self.model = RequestClusters.load(self.model_path)
        if self.model is None and not request_points(logs).isEmpty():
            self.model = RequestClusters.fit(logs, self.k, self.seed)
            self.model.save(self.model_path)
            self.fitted_on = batch_id
        return self.model

    def __call__(self, logs: DataFrame, batch_id: int) -> DataFrame:
        model = self._model_for(logs, batch_id)
        if model is None:
            return logs.limit(0).selectExpr(
                "partition", "offset", "host", "status", "method", "CAST(NULL AS INT) AS prediction")
        return model.assign(logs).select(*ASSIGNMENT_COLUMNS)
