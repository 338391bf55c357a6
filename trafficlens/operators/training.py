"""Training the detectors on the cluster.

Each detector is a binary classifier over six features with the kernel
``K(x, y) = (x . y / 6) ** 3`` (degree 3, no constant term) and hinge loss
with penalty ``C``.  That kernel has an exact finite feature map: the 56
monomials of degree 3 in six variables, each scaled by ``sqrt(m / 216)``
where ``m`` is its multinomial coefficient.  A linear SVM over that map is
the kernel SVM, so training runs as MLlib's distributed ``LinearSVC``:

* ``regParam = 1 / (C * n)`` gives the C-SVM objective exactly
  (``0.5 |w|^2 + C * sum(hinge)`` divided by ``C * n``);
* ``standardization=True`` scales each monomial by its spread without
  centring, which keeps every term of degree 3 and converges far faster.

Either way the fitted weights fold back into one coefficient per monomial,
plus the intercept: a table of at most 57 rows in the layout of the detector
model table, scored by :mod:`trafficlens.operators.scoring`.

The train/test split has an exact size, ``floor(n / 3) * 2`` training rows
per detector, and is reproducible from a seed.  Rows are ordered by a seeded
hash; ranks come from per-bucket row numbers plus bucket offsets, so no step
gathers a detector's rows into one task.
"""

from __future__ import annotations

import itertools
import math

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.scoring import EXPONENTS, MAX_TERMS, MODEL_COLUMNS, margin_expression
from trafficlens.sources.corpus import ATTACK_LABELS

N_FEATURES = 6
DEGREE = 3

#: Hash bits that pick a row's bucket (2**10 buckets per detector), used to
#: rank rows without a global sort.
SPLIT_BUCKET_BITS = 10

#: Training rows for each task of a fit.  A fit goes over its rows some hundred
#: times, and a pass over few rows takes less time than starting its tasks.
ROWS_A_TASK = 250_000


def cubic_exponents() -> list[tuple[int, ...]]:
    """Exponent vectors of the 56 degree-3 monomials in six variables."""
    out = []
    for combo in itertools.combinations_with_replacement(range(N_FEATURES), DEGREE):
        exps = [0] * N_FEATURES
        for i in combo:
            exps[i] += 1
        out.append(tuple(exps))
    return out


def multinomial(exps: tuple[int, ...]) -> int:
    m = math.factorial(sum(exps))
    for e in exps:
        m //= math.factorial(e)
    return m


def kernel_scale(exps: tuple[int, ...]) -> float:
    """Scale of a monomial in the feature map of ``(x . y / 6) ** 3``."""
    return math.sqrt(multinomial(exps) / float(N_FEATURES**DEGREE))


def kernel_features(features: Column) -> Column:
    """The 56 scaled monomials of a six-element array, as an array."""
    terms = []
    for exps in cubic_exponents():
        term = F.lit(kernel_scale(exps))
        for i, e in enumerate(exps):
            for _ in range(e):
                term = term * features.getItem(i)
        terms.append(term)
    return F.array(*terms)


# ---------------------------------------------------------------- splitting


def seeded_ranks(rows: DataFrame, seed: int = 42, bucket_bits: int = SPLIT_BUCKET_BITS) -> DataFrame:
    """Rank each detector's rows at random: adds ``rank`` (from 1) and ``total``, the detector's rows.

    ``rows`` needs ``row_id`` and ``detector``.  Rows are ranked by
    ``xxhash64(seed, row_id)``: a row's rank is its row number inside its hash
    bucket plus the row count of the lower buckets of its detector.  Rows that
    share an id are told apart by their other columns.  Bucket counts are one
    small row per (detector, bucket), so their prefix sums are cheap and the
    join back is a broadcast of a table with a fixed bound.
    """
    h = F.xxhash64(F.lit(seed), F.col("row_id"))
    # Buckets are the top bits of the hash read as unsigned, so bucket order
    # and then signed order inside a bucket is the unsigned hash order.
    keyed = rows.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - bucket_bits)})
    counts = keyed.groupBy("detector", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy("detector").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy("detector")
    offsets = counts.select(
        "detector",
        "_b",
        F.coalesce(F.sum("_c").over(w_cum), F.lit(0)).alias("_off"),
        F.sum("_c").over(w_all).alias("total"),
    )
    w_rank = Window.partitionBy("detector", "_b").orderBy("_h", *rows.columns)
    ranked = keyed.withColumn("_r", F.row_number().over(w_rank)).join(
        F.broadcast(offsets), ["detector", "_b"]
    )
    return ranked.select(*rows.columns, (F.col("_off") + F.col("_r")).alias("rank"), "total")


def train_test_split(labelled: DataFrame, seed: int = 42, bucket_bits: int = SPLIT_BUCKET_BITS) -> DataFrame:
    """Assign each row to 'train' or 'test'; exactly floor(n/3)*2 train rows.

    The lowest ``n - floor(n/3)*2`` of a detector's seeded ranks form the
    test set, a uniform sample without replacement.
    """
    n = F.col("total")
    n_test = n - F.floor(n / 3) * 2
    return seeded_ranks(labelled, seed, bucket_bits).select(
        *labelled.columns,
        F.when(F.col("rank") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("part"),
    )


def split_counts(split: DataFrame) -> DataFrame:
    """Train and test row counts per detector."""
    return split.groupBy("detector").agg(
        F.count_if(F.col("part") == "train").alias("train_rows"),
        F.count_if(F.col("part") == "test").alias("test_rows"),
    )


# ---------------------------------------------------------------- fitting


def fit_detector(
    train: DataFrame,
    detector: str,
    model_id: str,
    c: float = 10000.0,
    standardize: bool = True,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> DataFrame:
    """Fit one detector and return its coefficient table.

    ``train`` holds that detector's training rows with ``features`` (six
    doubles) and ``label``.  The attack label is the positive class.
    Returns rows ``model_id, detector, alarm_type, positive_label, e1..e6,
    weight``: 56 degree-3 monomials and the intercept.
    """
    attack = ATTACK_LABELS[detector]
    n = train.count()
    if n == 0:
        raise ValueError(f"no training rows for detector {detector!r}")
    coefs, intercept = fit_weights(train, attack, n, c, standardize, max_iter, tol)
    rows = [
        (model_id, detector, attack, attack, *exps, float(w * kernel_scale(exps)))
        for exps, w in zip(cubic_exponents(), coefs)
    ]
    rows.append((model_id, detector, attack, attack, *([0] * N_FEATURES), intercept))
    spark = train.sparkSession
    return spark.createDataFrame(rows, model_table_schema())


def fit_weights(
    train: DataFrame,
    attack: str,
    n: int,
    c: float,
    standardize: bool = True,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> tuple[list[float], float]:
    """Weights of the 56 ``kernel_features`` and the intercept, fitted to ``n`` rows of both labels.

    The number of tasks follows ``n``, however many partitions ``train`` has.
    """
    data = train.select(
        array_to_vector(kernel_features(F.col("features"))).alias("kx"),
        (F.col("label") == attack).cast("double").alias("y"),
    ).coalesce(math.ceil(n / ROWS_A_TASK))
    svc = LinearSVC(
        featuresCol="kx",
        labelCol="y",
        regParam=1.0 / (c * n),
        standardization=standardize,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    fitted = svc.fit(data)
    return fitted.coefficients.toArray().tolist(), float(fitted.intercept)


def model_table_schema() -> str:
    ints = ", ".join(f"{e} INT" for e in EXPONENTS)
    return (
        "model_id STRING, detector STRING, alarm_type STRING, positive_label STRING, "
        f"{ints}, weight DOUBLE"
    )


def terms_of(model_rows: list) -> tuple:
    """(exponents, weight) pairs of collected coefficient rows."""
    return tuple(sorted((tuple(int(r[e]) for e in EXPONENTS), float(r["weight"])) for r in model_rows))


def collect_model(table: DataFrame) -> tuple:
    """The terms of one fitted coefficient table; fails on more than a model can have."""
    rows = table.select(*MODEL_COLUMNS).limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"the table has more than {MAX_TERMS} monomials")
    return terms_of(rows)


def score_with_table(df: DataFrame, table: DataFrame, attack: str) -> DataFrame:
    """Add ``margin`` and ``prediction`` to rows with ``features``."""
    margin = margin_expression(F.col("features"), collect_model(table))
    return df.withColumn("margin", margin).withColumn(
        "prediction", F.when(F.col("margin") > 0, F.lit(attack)).otherwise(F.lit("Normal"))
    )
