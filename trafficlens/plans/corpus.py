"""Queries over the labelled payload corpus (``payload_corpus``).

Feature queries, labelling, the exact train/test split, training, the model
store and the evaluation reports.  Each function takes a session and the
folder holding the tables and returns a lazy DataFrame (training runs its
fit when called, the result table stays lazy).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.functions import features as feat
from trafficlens.functions.text import md5_hex as _md5_hex
from trafficlens.operators import distributions, evaluation, requests, training, validation
from trafficlens.operators.detection import WEB_SQLI_MODEL, WEB_XSS_MODEL
from trafficlens.operators.scoring import load_model
from trafficlens.session import scratch_path
from trafficlens.sources import corpus as corpus_src
from trafficlens.sources import json_log
from trafficlens.sources.topics import MESSAGE_KEY

#: Penalty of the reference classifier family.
DEFAULT_C = 10000.0
DEFAULT_SEED = 42


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.CORPUS_TABLE)


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return c.where(corpus_src.usable_payload(F.col("payload")))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Usable labelled rows with their detector's feature vector."""
    return corpus_src.read_corpus(_corpus(spark, folder)).select(
        "row_id", "detector", "label", "features"
    )


def label_union(spark: SparkSession, folder: str) -> DataFrame:
    """Attack corpora labelled by attack type, benign ones Normal."""
    return corpus_src.label_union(_corpus(spark, folder)).select("row_id", "detector", "label")


def sql_vector(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("row_id", feat.sql_vector("payload").alias("vector"))


def xss_vector(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("row_id", feat.xss_vector("payload").alias("vector"))


def sql_keyword_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("row_id", feat.sql_keyword_flag("payload").alias("flag"))


def xss_keyword_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("row_id", feat.xss_keyword_flag("payload").alias("flag"))


def special_char_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select(
        "row_id", feat.special_char_rate("payload").alias("special_char_rate")
    )


def escape_prefix_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select(
        "row_id", feat.escape_prefix_rate("payload").alias("escape_prefix_rate")
    )


def upper_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("row_id", feat.upper_rate("payload").alias("upper_rate"))


def digit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("row_id", feat.digit_rate("payload").alias("digit_rate"))


def space_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder).select("row_id", feat.space_rate("payload").alias("space_rate"))


def md5_hex(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 of each non-null payload's bytes (empty payloads included)."""
    c = _corpus(spark, folder).where(F.col("payload").isNotNull())
    return c.select("row_id", _md5_hex("payload").alias("md5"))


def corpus_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, dropped rows and mean features per corpus, in one aggregation."""
    c = _corpus(spark, folder)
    usable = corpus_src.usable_payload(F.col("payload"))
    detector = corpus_src.corpus_detector(F.col("corpus"))
    vec = F.when(usable, corpus_src.corpus_vector(F.col("payload"), detector))
    names = ["flag", "special", "prefix", "upper", "digit", "space"]
    return (
        c.where(detector.isNotNull())
        .select("corpus", usable.alias("_u"), vec.alias("_v"))
        .groupBy("corpus")
        .agg(
            F.count_if("_u").alias("rows"),
            F.count_if(~F.col("_u")).alias("dropped"),
            *[F.avg(F.col("_v").getItem(i)).alias(f"mean_{n}") for i, n in enumerate(names)],
        )
    )


def payload_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile payload length per corpus.

    ``percentile_approx`` merges per-partition sketches, so no corpus is
    gathered into one task; its rank error is at most ``n / accuracy``.
    """
    qs = [0.5, 0.9, 0.99]
    lengths = _usable(spark, folder).select("corpus", F.length("payload").alias("len"))
    agg = lengths.groupBy("corpus").agg(
        F.percentile_approx("len", qs, accuracy).alias("_p")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_p").alias("length"))
    return agg.select("corpus", F.inline(pairs)).select(
        "corpus", F.col("q").cast("double").alias("q"), F.col("length").cast("int").alias("length")
    )


def _fixed_web_models(spark: SparkSession, folder: str):
    models = tables.load(spark, folder, tables.MODEL_TABLE)
    return load_model(models, WEB_SQLI_MODEL), load_model(models, WEB_XSS_MODEL)


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable corpus row scored by its detector's fixed web model."""
    sqli, xss = _fixed_web_models(spark, folder)
    return evaluation.score_labelled(corpus_src.read_corpus(_corpus(spark, folder)), sqli, xss)


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Wrong predictions of each fixed web model, in total and by label."""
    return evaluation.error_counts(score_corpus(spark, folder))


def detection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Error, detection and false-alarm rate of each fixed web model."""
    sqli, xss = _fixed_web_models(spark, folder)
    attack = {sqli.model_id: sqli.alarm_type, xss.model_id: xss.alarm_type}
    return evaluation.rates(score_corpus(spark, folder), attack).select(
        "model_id", "attacks", "normals", "error_rate", "detection_rate", "false_alarm_rate"
    )


def _labelled_split(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Labelled rows with features and part, kept on disk: training reads them several times."""
    path = scratch_path(spark, "split")
    training.train_test_split(read_corpus(spark, folder), seed).write.parquet(path)
    return spark.read.parquet(path)


def train_test_split(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each labelled row's part, 'train' or 'test', exact sizes per detector."""
    labelled = corpus_src.label_union(_corpus(spark, folder)).select("row_id", "detector")
    return training.train_test_split(labelled, seed)


def train_test_split_counts(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train and test row counts per detector."""
    return training.split_counts(train_test_split(spark, folder, seed))


def train_detector(
    spark: SparkSession,
    folder: str,
    detector: str = "sqli",
    model_id: str | None = None,
    c: float = DEFAULT_C,
    standardize: bool = True,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
    max_iter: int = 100,
) -> DataFrame:
    """Fit one detector on its training rows; save and return its table."""
    model_id = model_id or f"{detector}_trained"
    split = _labelled_split(spark, folder, seed)
    train = split.where((F.col("part") == "train") & (F.col("detector") == detector))
    table = training.fit_detector(train, detector, model_id, c, standardize, max_iter=max_iter)
    store = store or scratch_path(spark, "models")
    evaluation.save_models(table, store)
    return evaluation.load_model_table(spark, store, model_id)


def train_detector_exact(spark: SparkSession, folder: str, detector: str = "sqli") -> DataFrame:
    """The C-SVM objective on raw (unstandardized) features."""
    return train_detector(
        spark, folder, detector, model_id=f"{detector}_exact", standardize=False, max_iter=200
    )


def train_detectors(
    spark: SparkSession,
    folder: str,
    seed: int = DEFAULT_SEED,
    c: float = DEFAULT_C,
    standardize: bool = True,
    store: str | None = None,
) -> DataFrame:
    """Fit both detectors at the same time, save them, and report hold-out rates per detector."""
    store = store or scratch_path(spark, "models")
    split = _labelled_split(spark, folder, seed)

    def fit(detector: str) -> DataFrame:
        train = split.where((F.col("detector") == detector) & (F.col("part") == "train"))
        return training.fit_detector(train, detector, f"{detector}_trained", c, standardize)

    with ThreadPoolExecutor(len(corpus_src.ATTACK_LABELS)) as pool:
        fitted = list(pool.map(inheritable_thread_target(spark)(fit), corpus_src.ATTACK_LABELS))
    reports = []
    for (detector, attack), table in zip(corpus_src.ATTACK_LABELS.items(), fitted):
        rows = split.where(F.col("detector") == detector)
        evaluation.save_models(table, store)
        saved = evaluation.load_model_table(spark, store, f"{detector}_trained")
        scored = training.score_with_table(rows.where(F.col("part") == "test"), saved, attack)
        reports.append(evaluation.rates(scored, {detector: attack}, group="detector"))
    out = reports[0].unionByName(reports[1])
    return out.select(
        "detector",
        F.col("rows").alias("test_rows"),
        "errors",
        "missed",
        "false_alarms",
        "error_rate",
        "detection_rate",
        "false_alarm_rate",
    )


def cross_validate_detectors(
    spark: SparkSession,
    folder: str,
    penalties: Sequence[float] = validation.PENALTIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Errors of each detector under each penalty by cross-validation, with the best penalty marked."""
    return validation.cross_validate(read_corpus(spark, folder), penalties, seed=seed)


def save_load_model(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Save every model of the detector table, then load them back."""
    models = tables.load(spark, folder, tables.MODEL_TABLE)
    store = store or scratch_path(spark, "models")
    evaluation.save_models(models, store)
    return evaluation.load_model_tables(spark, store)


def calibrate_thresholds(spark: SparkSession, folder: str, budget: float = distributions.FALSE_ALARMS) -> DataFrame:
    """The alert threshold of each fixed web model that keeps false alarms within a budget."""
    return distributions.calibrated_thresholds(score_corpus(spark, folder), budget)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Features of live requests compared with those of the training corpus."""
    messages = tables.load_topic(spark, folder, tables.HTTP_TOPIC_TABLE)
    filtered = requests.filter_requests(json_log.accepted(json_log.classify_messages(messages)))
    vectors = requests.featurize_requests(filtered).select(*MESSAGE_KEY, "sql_features", "xss_features").dropDuplicates(MESSAGE_KEY)
    sides = F.array(*(F.struct(F.lit(d).alias("detector"), F.col(c).alias("features")) for d, c in (("sqli", "sql_features"), ("xss", "xss_features"))))
    return distributions.feature_drift(read_corpus(spark, folder), vectors.select(F.inline(sides)))
