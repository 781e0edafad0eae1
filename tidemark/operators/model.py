"""The model whose arguments each launch logs, trained on its scoped input.

Launches carry ``model_kwargs`` (max_iter, learning_rate, tol).  These map
one to one onto Spark MLlib's factorization-machine regressor (``maxIter``,
``stepSize``, ``tol``), which trains with distributed mini-batch gradient
steps over the DataFrame's partitions.  The model predicts a line's unit
count from its amount, weekday and store, using the lines the launch's
allow lists select that parse cleanly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.transactions import parse_lines

DEFAULT_KWARGS = {"max_iter": 100, "learning_rate": 0.1, "tol": 1e-4}


@dataclass(frozen=True)
class FittedModel:
    model: PipelineModel
    rows: int
    rmse: float
    r2: float


def training_rows(scoped_lines: DataFrame) -> DataFrame:
    """Typed, fully parsed lines with the model's inputs and label."""
    parsed = parse_lines(scoped_lines).filter(F.col("ok"))
    return parsed.select(
        F.col("sales").cast("double").alias("amount"),
        F.dayofweek("sale_date").cast("double").alias("weekday"),
        F.col("store"),
        F.col("units").cast("double").alias("label"))


def fit_units_model(rows: DataFrame, max_iter: int | None, learning_rate: float | None,
                    tol: float | None, seed: int = 7) -> FittedModel:
    """Fit the regressor with a launch's arguments; absent ones take the defaults."""
    args = {"max_iter": max_iter, "learning_rate": learning_rate, "tol": tol}
    args = {k: (DEFAULT_KWARGS[k] if v is None else v) for k, v in args.items()}
    stages = [
        StringIndexer(inputCol="store", outputCol="store_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["store_ix"], outputCols=["store_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["amount", "weekday", "store_vec"], outputCol="features"),
        FMRegressor(featuresCol="features", labelCol="label", maxIter=int(args["max_iter"]),
                    stepSize=float(args["learning_rate"]), tol=float(args["tol"]), factorSize=4,
                    solver="adamW", seed=seed),
    ]
    model = Pipeline(stages=stages).fit(rows)
    predicted = model.transform(rows)
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    n = rows.count()
    rmse = ev.evaluate(predicted, {ev.metricName: "rmse"}) if n else float("nan")
    r2 = ev.evaluate(predicted, {ev.metricName: "r2"}) if n > 1 else float("nan")
    return FittedModel(model, n, rmse, r2)
