"""Decision trees that predict a connector's current type or power from its other ratings.

Trees need no feature scaling and are robust to outliers in the inputs. Ratings are highly repetitive,
so training runs on the distinct combinations, weighted by count, rather than on every connector. Plug
type is target-encoded (the mean target over its training rows), so there is no limit on its cardinality.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    get,
    least,
    lit,
    ln,
    when,
)

from chargelake.functions.charging import CHARGER_TYPES, VOLTS_TIMES_AMPS_KW
from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import stage_with_metrics, stage
from chargelake.sources.dataset import Dataset
from chargelake.sources.files import Folder, generate_unique_name
from chargelake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# Power above this is treated as a data error, such as watts entered as kilowatts.
MAX_PLAUSIBLE_KW = 1000

_TREE_PARAMS = {
    "labelCol": "target",
    "weightCol": "count",
    "maxDepth": 10,
    "maxBins": 128,
    "seed": 0,
}
_MISSING = -1.0


def _encode_power_type(column: str) -> Column:
    """Encode a known current type as 0, 1 or 2, and any other string as -1."""
    return array_position(lit(list(CHARGER_TYPES)), col(column)) - 1


def _with_plug_features(df: DataFrame, plug_encodings: DataFrame) -> DataFrame:
    """Join each row's plug target encodings. Unseen plug types get the global means, stored under the null key."""
    global_means = plug_encodings.filter("plug IS NULL").drop("plug").first()
    return look_up(df, plug_encodings, ["plug"]).fillna(global_means.asDict())


@dataclass(frozen=True)
class Trained:
    """A fitted decision tree pipeline and its lookup table of plug target encodings."""

    plugs: DataFrame
    tree: PipelineModel

    @classmethod
    def load(cls, folder: Folder) -> "Trained":
        return cls(
            folder.spark.read.parquet((folder / "plugs").path),
            PipelineModel.load((folder / "tree").path),
        )

    def save(self, folder: Folder) -> None:
        self.plugs.write.parquet((folder / "plugs").path)
        self.tree.write().save((folder / "tree").path)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.tree.transform(_with_plug_features(df, self.plugs))


class RatingModel(ABC):
    """Base class for connector rating models. One in five connectors, by id, is held out for evaluation."""

    name: str
    label: str
    predicted: str

    @abstractmethod
    def label_value(self) -> Column:
        """Return the ground-truth label, or null if it is missing or invalid."""

    @abstractmethod
    def numbers(self) -> list[Column]:
        """Return the numeric features, excluding the plug encodings."""

    @abstractmethod
    def plug_traits(self) -> list[str]:
        """Return SQL expressions over the encoded label, `target`, whose means form a plug type's target encoding."""

    @abstractmethod
    def learner(self) -> Estimator:
        """Return the decision tree estimator to fit."""

    @abstractmethod
    def encoded(self) -> Column:
        """Encode the label as the numeric training target."""

    @abstractmethod
    def decoded(self, prediction: Column) -> Column:
        """Decode the tree's prediction back to a label value."""

    @abstractmethod
    def error(self) -> Column:
        """Return the prediction error for a labelled row."""

    def train(self, connectors: DataFrame) -> Trained | None:
        """Fit on the labelled rows outside the holdout set. Return None if there are none."""
        labelled = self._prepared(connectors).filter(
            f"NOT held_out AND {self.label} IS NOT NULL"
        )
        target = self.encoded().cast("double").alias("target")
        examples = stage_with_metrics(
            labelled.groupBy("plug", *self._inputs(), target).count()
        )
        if not examples.count:
            return None
        mean_exprs = (
            f"round(sum(count * {target_expr}) / sum(count), 6)"
            for target_expr in self.plug_traits()
        )
        encoding_columns = {
            f"trait_{i}": expr(mean_expr) for i, mean_expr in enumerate(mean_exprs)
        }
        plug_encodings = stage(
            examples.rows.rollup("plug").agg(
                *(value.alias(name) for name, value in encoding_columns.items())
            )
        )
        stages = [
            VectorAssembler(
                inputCols=[*encoding_columns, *self._inputs()], outputCol="features"
            ),
            self.learner(),
        ]
        return Trained(
            plug_encodings,
            Pipeline(stages=stages).fit(
                _with_plug_features(examples.rows, plug_encodings)
            ),
        )

    def score(self, connectors: DataFrame, model: Trained | None) -> DataFrame:
        """Return every connector with its label and the model's prediction."""
        prepared = self._prepared(connectors)
        scored = (
            model.transform(prepared)
            if model
            else prepared.withColumn("prediction", lit(None).cast("double"))
        )
        prediction = when(
            col("prediction").isNotNull(), self.decoded(col("prediction"))
        )
        return scored.select(
            "connector_id",
            "processed",
            "held_out",
            self.label,
            prediction.alias(self.predicted),
        )

    def train_and_score(self, lake: Lakehouse, connectors: DataFrame) -> DataFrame:
        """Train, save and reload the model, then write its predictions and holdout error to the lakehouse."""
        model = self.train(connectors)
        if model:
            folder = (
                lake.folder("models", f"{self.name}_model") / generate_unique_name()
            )
            model.save(folder)
            model = Trained.load(folder)
        scores = (
            lake.table("models", f"{self.name}_scores")
            .replace(self.score(connectors, model))
            .read()
        )
        holdout = scores.filter(f"held_out AND {self.label} IS NOT NULL")
        metrics = holdout.agg(
            count("*").alias("held_out_rows"),
            avg(self.error().cast("double")).alias("mean_error"),
        )
        metrics_table = lake.table("models", f"{self.name}_evaluation").replace(metrics)
        log.info("%s: %s", metrics_table.name, metrics_table.read().first().asDict())
        return scores

    def _inputs(self) -> list[str]:
        return [f"input_{i}" for i in range(len(self.numbers()))]

    def _prepared(self, connectors: DataFrame) -> DataFrame:
        features = (
            coalesce(feature.cast("double"), lit(_MISSING))
            for feature in self.numbers()
        )
        base_columns = {
            "held_out": expr("coalesce(connector_id % 5 = 0, false)"),
            "plug": expr("concat_ws('=', 'plug', connector_type)"),
            self.label: self.label_value(),
        }
        return connectors.withColumns(
            base_columns | dict(zip(self._inputs(), features))
        )


class CurrentTypeModel(RatingModel):
    """Classifier for the current type, evaluated by misclassification rate."""

    name, label, predicted = "current_type", "label", "predicted"

    def label_value(self) -> Column:
        return when(col("power_type").isin(*CHARGER_TYPES), col("power_type"))

    def numbers(self) -> list[Column]:
        phases = expr(f"round(power_kw / {VOLTS_TIMES_AMPS_KW}, 1)")
        return [col("voltage"), col("amperage"), col("power_kw"), phases]

    def plug_traits(self) -> list[str]:
        return [
            f"int(target = {class_index})" for class_index in range(len(CHARGER_TYPES))
        ]

    def learner(self) -> Estimator:
        return DecisionTreeClassifier(**_TREE_PARAMS)

    def encoded(self) -> Column:
        return _encode_power_type(self.label)

    def decoded(self, prediction: Column) -> Column:
        return get(lit(list(CHARGER_TYPES)), prediction.cast("int"))

    def error(self) -> Column:
        return col(self.label) != col(self.predicted)


class PowerModel(RatingModel):
    """Regressor for power, evaluated by MAE in kW. Fits log power so that slow and fast chargers carry equal weight."""

    name, label, predicted = "power", "label_kw", "predicted_kw"

    def label_value(self) -> Column:
        return expr(
            f"IF(power_kw > 0 AND power_kw <= {MAX_PLAUSIBLE_KW}, power_kw, NULL)"
        )

    def numbers(self) -> list[Column]:
        return [
            col("voltage"),
            col("amperage"),
            expr(VOLTS_TIMES_AMPS_KW),
            _encode_power_type("power_type"),
        ]

    def plug_traits(self) -> list[str]:
        return ["target"]

    def learner(self) -> Estimator:
        return DecisionTreeRegressor(**_TREE_PARAMS)

    def encoded(self) -> Column:
        return ln(self.label)

    def decoded(self, prediction: Column) -> Column:
        return least(exp(prediction), lit(float(MAX_PLAUSIBLE_KW)))

    def error(self) -> Column:
        return F.abs(col(self.label) - col(self.predicted))


def predict_power_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the current type of every connector, including those the gold views count as unknown.

    The features are plug type, voltage, amperage and power. Connectors marked `held_out` are excluded from
    training, and the holdout error is stored and logged.
    """
    return CurrentTypeModel().train_and_score(
        Lakehouse.temporary(spark), Dataset(spark, data_dir).connectors
    )


def predict_power_kw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the power of every connector, including those whose reported power is missing or implausible.

    The features are plug type, current type, voltage and amperage. Connectors marked `held_out` are excluded
    from training, and the holdout error is stored and logged.
    """
    return PowerModel().train_and_score(
        Lakehouse.temporary(spark), Dataset(spark, data_dir).connectors
    )
