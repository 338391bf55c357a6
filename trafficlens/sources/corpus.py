"""The labelled payload corpus used to train and evaluate the detectors.

Each row holds an already extracted and decoded payload in byte view (one
character per byte) and the name of the corpus it belongs to.  The corpus
name carries both the detector and the label:

=============  ========  ============
corpus         detector  label
=============  ========  ============
sqli_attack    sqli      SqlInjection
sqli_benign    sqli      Normal
xss_attack     xss       Xss
xss_benign     xss       Normal
=============  ========  ============

Payloads are used as stored: no decoding, trimming or case change.  Null and
empty payloads carry no features and are left out; repeated payloads stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import features as feat

#: corpus name -> (detector, label)
CORPUS_LABELS = {
    "sqli_attack": ("sqli", "SqlInjection"),
    "sqli_benign": ("sqli", "Normal"),
    "xss_attack": ("xss", "Xss"),
    "xss_benign": ("xss", "Normal"),
}

#: detector -> its attack label
ATTACK_LABELS = {"sqli": "SqlInjection", "xss": "Xss"}


def _lookup(corpus: Column, index: int) -> Column:
    out = None
    for name, pair in CORPUS_LABELS.items():
        out = (F.when if out is None else out.when)(corpus == name, F.lit(pair[index]))
    return out


def corpus_detector(corpus: Column) -> Column:
    return _lookup(corpus, 0)


def corpus_label(corpus: Column) -> Column:
    return _lookup(corpus, 1)


def usable_payload(payload: Column) -> Column:
    """Payloads that carry features: neither null nor empty."""
    return payload.isNotNull() & (F.length(payload) > 0)


def label_union(corpus: DataFrame) -> DataFrame:
    """Label every usable row: attack corpora by attack type, benign as Normal.

    A plain union of the four corpora, so duplicates stay with their own
    labels; rows of an unknown corpus name are left out.
    """
    c = F.col("corpus")
    return corpus.where(usable_payload(F.col("payload"))).select(
        "row_id",
        "corpus",
        corpus_detector(c).alias("detector"),
        corpus_label(c).alias("label"),
        "payload",
    ).where(F.col("detector").isNotNull())


def corpus_vector(payload: Column, detector: Column) -> Column:
    """The detector's six-feature vector; the five rates are shared."""
    rates = feat.shared_rates(payload)
    flag = F.when(detector == "sqli", feat.sql_keyword_flag(payload)).otherwise(
        feat.xss_keyword_flag(payload)
    )
    return F.array(flag.cast("double"), *rates)


def read_corpus(corpus: DataFrame) -> DataFrame:
    """Labelled rows with their detector's feature vector."""
    labelled = label_union(corpus)
    return labelled.withColumn(
        "features", corpus_vector(F.col("payload"), F.col("detector"))
    )


def read_payload_csv(spark, path: str, corpus_name: str) -> DataFrame:
    """Read one corpus exported as CSV with a header and a ``payload`` column.

    Cells are read as ISO-8859-1, so each byte becomes one character: the
    byte view the features expect.  Quoted cells may hold doubled quotes,
    backslashes and newlines; an empty cell reads as null and is later left
    out.  Row ids are unique within the read (not stable across reads).
    """
    rows = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "ISO-8859-1")
        .csv(path)
    )
    return rows.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.lit(corpus_name).alias("corpus"),
        F.col("payload"),
        F.lit(path).alias("source"),
    )
