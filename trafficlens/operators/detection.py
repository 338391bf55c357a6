"""Detection over decoded HTTP requests: filter, featurize, score, alert.

One filtered request feeds both detectors; each raises its own alert, so a
request gives zero, one or two alert rows.  Every step is a narrow
transformation (no shuffle) until the optional redelivery de-duplication at
the end, which runs on the few alert rows rather than on the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.alerts import alert_doc_id, alert_document
from trafficlens.operators.requests import featurize_requests, filter_requests, materialize
from trafficlens.operators.scoring import Model, raised_alerts, score_both
from trafficlens.sources.json_log import as_record
from trafficlens.sources.topics import MESSAGE_KEY

WEB_SQLI_MODEL = "sqli_web_v1"
WEB_XSS_MODEL = "xss_web_v1"
SAVED_SQLI_MODEL = "sqli_saved_v1"


def score_requests(accepted: DataFrame, sqli: Model, xss: Model, keep: list[str] | None = None) -> DataFrame:
    """Two scored rows per filtered request (single decoding)."""
    keep = keep or MESSAGE_KEY
    feats = featurize_requests(filter_requests(accepted, 1, 1))
    return score_both(feats, sqli, xss, keep=keep)


def detect_all(accepted: DataFrame, sqli: Model, xss: Model, keep: list[str] | None = None) -> DataFrame:
    """Alerts of both web detectors: the ``keep`` columns (by default the
    message key and ``src_ip``) and ``alarm_type``."""
    keep = keep or [*MESSAGE_KEY, "src_ip"]
    scored = score_requests(accepted, sqli, xss, keep=keep)
    cols = [c for c in keep if c != "src_ip"]
    return raised_alerts(scored).select(*cols, "alarm_type", *(["src_ip"] if "src_ip" in keep else []))


def alert_documents(accepted: DataFrame, sqli: Model, xss: Model) -> DataFrame:
    """Index rows of the web detector: doc_id, alarm_type and the alert body."""
    scored = score_requests(accepted, sqli, xss, keep=[*MESSAGE_KEY, "body"])
    alerts = raised_alerts(scored)
    return alerts.select(
        alert_doc_id(F.col("alarm_type")).alias("doc_id"),
        "alarm_type",
        alert_document(as_record(F.col("body")), F.col("alarm_type")).alias("doc"),
    )


def score_saved(accepted: DataFrame, saved: Model, keep: list[str] | None = None) -> DataFrame:
    """Saved-model SQLi scores with double decoding (filter 2/1, features 2/2)."""
    keep = keep or MESSAGE_KEY
    filtered = filter_requests(accepted, 2, 1)
    feats = featurize_requests(filtered, 2, 2, detectors=("sqli",), filter_depths=(2, 1))
    # A filter on the margin would otherwise work out the features for each of its terms.
    scored = materialize(feats.select(*keep, "sql_features"), {"margin": saved.margin(F.col("sql_features"))})
    return scored.select(*keep, "margin", (F.col("margin") > 0).alias("positive"))


def saved_alert_documents(accepted: DataFrame, saved: Model, alarm_type: str = "SqlInjection") -> DataFrame:
    """Index rows of the saved-model SQLi detector."""
    scored = score_saved(accepted, saved, keep=[*MESSAGE_KEY, "body"]).where(F.col("positive"))
    alarm = F.lit(alarm_type)
    return scored.select(
        alert_doc_id(alarm).alias("doc_id"),
        alarm.alias("alarm_type"),
        alert_document(as_record(F.col("body")), alarm).alias("doc"),
    )
