"""Spark ML estimator for training a classifier head."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixloom.kernels.head import Head
from pixloom.operators.scoring import filter_valid_samples
from pixloom.training.fit import fit_classifier
from pixloom.training.model import HeadModel
from pixloom.training.settings import Settings


class HeadClassifier(Estimator, HasFeaturesCol, HasLabelCol):
    """Estimator that runs ``fit_classifier`` on the rows whose features and label are valid for ``head``."""

    settings = Param(Params._dummy(), "settings", "the training settings")
    keyCols = Param(Params._dummy(), "keyCols", "the columns that identify a row")

    def __init__(
        self,
        head: Head,
        settings: Settings = Settings(),
        keyCols: Sequence[str] = ("sample_id",),
        featuresCol: str = "features",
        labelCol: str = "label",
    ):
        super().__init__()
        self.head = head
        self._set(
            settings=settings,
            keyCols=list(keyCols),
            featuresCol=featuresCol,
            labelCol=labelCol,
        )

    def _fit(self, dataset: DataFrame) -> HeadModel:
        key_cols = self.getOrDefault(self.keyCols)
        settings = self.getOrDefault(self.settings)
        features = col(self.getFeaturesCol())
        label = col(self.getLabelCol()).cast("int")
        samples = filter_valid_samples(
            dataset.select(*key_cols, features.alias("features"), label.alias("label")),
            self.head,
        )
        return HeadModel(
            fit_classifier(samples, self.head, settings, key=key_cols).model.head,
            self.getFeaturesCol(),
        )
