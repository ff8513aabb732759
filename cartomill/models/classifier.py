"""A random forest classifier that predicts a label from geometric features alone."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from cartomill.execution import materialize, materialize_with_metrics
from cartomill.sources.store import Store

# Labelled rows whose key is divisible by this are held out of training to measure accuracy.
TEST_EVERY = 5

_MIN_TRAINING_TASKS = 8
_ROWS_PER_TRAINING_TASK = 500_000


@dataclass(frozen=True)
class ShapeClassifier:
    """A classifier for the target column ``label``, whose valid values are ``classes``.

    ``describe`` adds the feature array ``measures`` to a layer. The model and its per-class
    accuracy are saved together under ``models/<name>`` in a store.
    """

    name: str
    key: str
    label: str
    classes: tuple[str, ...]
    describe: Callable[[DataFrame], DataFrame]
    n_trees: int = 20
    max_depth: int = 8

    @property
    def table(self) -> str:
        """Name of the report table (``label, n_test, accuracy``); a null label marks the total."""
        return f"models/{self.name}"

    def train(self, layer: DataFrame, store: Store) -> DataFrame:
        """Train on a layer, save the model and its accuracy report, and classify every row.

        Adds ``split`` (``train``, ``test`` or ``unlabelled``) to the columns of ``classify``.
        """
        split = (
            when(
                ~coalesce(col(self.label).isin(*self.classes), lit(False)), "unlabelled"
            )
            .when(col(self.key) % TEST_EVERY == 0, "test")
            .otherwise("train")
        )
        examples, metrics = materialize_with_metrics(
            self.describe(layer).select(
                self.key, self.label, split.alias("split"), "measures"
            ),
            train=count_if(col("split") == "train"),
        )
        model, model_dir = None, None
        if metrics["train"] > 0:
            model_dir = f"{self.table}/model-{uuid.uuid4().hex}"
            fitted = self._fit(
                examples.filter(col("split") == "train"), metrics["train"]
            )
            fitted.save(f"{store.folder}/{model_dir}")
            # Reload: a newly fitted model references the session, which cannot be sent to executors.
            model = RandomForestClassificationModel.load(f"{store.folder}/{model_dir}")

        predictions = materialize(self._predict(model, examples))
        is_correct = (col("predicted") == col(self.label)).cast("double")
        report = (
            predictions.filter(col("split") == "test")
            .select(col(self.label).alias("label"), is_correct.alias("is_right"))
            .rollup("label")
            .agg(count("*").alias("n_test"), avg("is_right").alias("accuracy"))
        )
        store.replace(self.table, report, labels={"model": model_dir})
        return predictions

    def classify(self, layer: DataFrame, store: Store) -> DataFrame:
        """Add ``predicted`` and the ``probabilities`` map using the latest saved model."""
        model_dir = store.label(self.table, "model")
        if model_dir is None:
            raise FileNotFoundError(
                f"{store.folder} has no trained model {self.name!r}"
            )
        model = RandomForestClassificationModel.load(f"{store.folder}/{model_dir}")
        return self._predict(model, self.describe(layer))

    def _fit(self, examples: DataFrame, n_rows: int) -> RandomForestClassificationModel:
        label_index = array_position(lit(list(self.classes)), col(self.label)) - 1.0
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(self.classes)}}
        # Bagging depends on row order, so partition and sort by content to make it deterministic.
        train_df = (
            examples.repartition(
                max(_MIN_TRAINING_TASKS, n_rows // _ROWS_PER_TRAINING_TASK), "measures"
            )
            .sortWithinPartitions("measures", self.label)
            .select(
                array_to_vector("measures").alias("features"),
                label_index.alias("label", metadata=label_metadata),
            )
        )
        forest = RandomForestClassifier(
            numTrees=self.n_trees, maxDepth=self.max_depth, seed=1
        )
        return forest.fit(train_df)

    def _predict(
        self, model: RandomForestClassificationModel | None, df: DataFrame
    ) -> DataFrame:
        classes = lit(list(self.classes))
        if model is None:
            # Without training data, fall back to uniform class probabilities.
            scored = df.withColumn(
                "odds", lit([1 / len(self.classes)] * len(self.classes))
            )
        else:
            scored = model.transform(
                df.withColumn("features", array_to_vector("measures"))
            )
            scored = scored.withColumn("odds", vector_to_array("probability"))
        return scored.select(
            *(column for column in df.columns if column != "measures"),
            classes[array_position("odds", array_max("odds")).cast("int") - 1].alias(
                "predicted"
            ),
            map_from_arrays(classes, "odds").alias("probabilities"),
        )
