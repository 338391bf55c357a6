"""Scoring feature vectors with polynomial detector models.

A model is a coefficient table: one row per monomial with the exponents
e1..e6 of the six features and a weight; the all-zero row is the intercept.
The margin of a vector x is ``sum(weight * prod(x_i ** e_i))`` with
``x ** 0 == 1`` (also for x == 0).  A margin strictly above zero predicts the
model's positive label.

A cubic model over six features has at most 84 monomials, so its table is
bounded whatever the data size.  It is read once on the driver (after a
checked limit) and turned into one literal column expression, which Spark
evaluates inside generated code; the same expression serves batch tables and
streams.  Weights are applied by plain multiplication and addition, so dyadic
weights give exactly reproducible margins, zero included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPONENTS = ["e1", "e2", "e3", "e4", "e5", "e6"]
MODEL_COLUMNS = ["model_id", "detector", "alarm_type", "positive_label", *EXPONENTS, "weight"]

#: Number of monomials of degree at most 3 in six variables.
MAX_TERMS = 84


@dataclass(frozen=True)
class Model:
    model_id: str
    detector: str
    alarm_type: str
    positive_label: str
    terms: tuple[tuple[tuple[int, ...], float], ...]

    def margin(self, features: Column) -> Column:
        return margin_expression(features, self.terms)


def load_model(models: DataFrame, model_id: str) -> Model:
    """Read one model's coefficient rows; fail on an unknown id.

    Rows equal in model_id and exponents are copies and count once.
    """
    rows = (
        models.where(F.col("model_id") == model_id)
        .select(*MODEL_COLUMNS)
        .dropDuplicates(["model_id", *EXPONENTS])
        .limit(MAX_TERMS + 1)
        .collect()
    )
    if not rows:
        raise KeyError(f"unknown model id {model_id!r}")
    if len(rows) > MAX_TERMS:
        raise ValueError(f"model {model_id!r} has more than {MAX_TERMS} monomials")
    heads = {(r["detector"], r["alarm_type"], r["positive_label"]) for r in rows}
    if len(heads) != 1:
        raise ValueError(f"model {model_id!r} mixes detectors or labels: {sorted(heads)}")
    detector, alarm_type, positive_label = heads.pop()
    terms = tuple(
        sorted(
            (tuple(int(r[e]) for e in EXPONENTS), float(r["weight"]))
            for r in rows
        )
    )
    for exps, _ in terms:
        if any(e < 0 for e in exps) or sum(exps) > 3:
            raise ValueError(f"model {model_id!r} has a term of degree above 3: {exps}")
    return Model(model_id, detector, alarm_type, positive_label, terms)


def margin_expression(features: Column, terms) -> Column:
    """Literal polynomial over the elements of an array<double> column."""
    total = None
    for exps, weight in terms:
        term = F.lit(weight)
        for i, e in enumerate(exps):
            for _ in range(e):
                term = term * features.getItem(i)
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def prediction(model: Model, margin: Column, negative_label: str = "Normal") -> Column:
    return F.when(margin > 0, F.lit(model.positive_label)).otherwise(F.lit(negative_label))


def score_both(
    featurized: DataFrame,
    sqli: Model,
    xss: Model,
    keep: list[str],
) -> DataFrame:
    """Two rows per input row: one per model, with margin and prediction."""
    pairs = F.array(
        F.struct(
            F.lit(sqli.model_id).alias("model_id"),
            F.lit(sqli.alarm_type).alias("alarm_type"),
            F.lit(sqli.positive_label).alias("positive_label"),
            sqli.margin(F.col("sql_features")).alias("margin"),
        ),
        F.struct(
            F.lit(xss.model_id).alias("model_id"),
            F.lit(xss.alarm_type).alias("alarm_type"),
            F.lit(xss.positive_label).alias("positive_label"),
            xss.margin(F.col("xss_features")).alias("margin"),
        ),
    )
    scored = featurized.select(*keep, F.inline(pairs))
    return scored.withColumn(
        "prediction",
        F.when(F.col("margin") > 0, F.col("positive_label")).otherwise(F.lit("Normal")),
    )


def raised_alerts(scored: DataFrame) -> DataFrame:
    """Rows whose margin is strictly above zero."""
    return scored.where(F.col("margin") > 0)
