"""Model fitting and persistence."""

import json
import logging
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame

from pricetide.sources import filesystem
from pricetide.sources.versions import VersionedFolder
from pricetide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fit_with_convergence_check(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a linear model and log a warning if it reaches its iteration limit."""
    model = estimator.fit(df)
    if model.summary.totalIterations >= estimator.getMaxIter():
        logger.warning(
            "%s stopped after %d iterations", estimator.uid, estimator.getMaxIter()
        )
    return model


class ModelStore(VersionedFolder):
    """Versioned storage for one model. Loading returns the latest saved version."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse.spark, warehouse.path(f"models/{name}"))

    def save(self, model: PipelineModel) -> None:
        folder = self._next_folder()
        model.save(f"{folder}/model")
        self._complete(folder)

    def load(self) -> PipelineModel:
        return PipelineModel.load(f"{self.latest_folder()}/model")

    def save_parameters(self, parameters: dict[str, Any]) -> None:
        """Save a model that consists only of a few parameters as JSON."""
        folder = self._next_folder()
        filesystem.write_text(
            self.spark, f"{folder}/parameters.json", json.dumps(parameters)
        )
        self._complete(folder)

    def load_parameters(self) -> dict[str, Any]:
        path = f"{self.latest_folder()}/parameters.json"
        return json.loads(filesystem.read_text(self.spark, path))
