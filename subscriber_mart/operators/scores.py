"""Model scores delivered as JSON payloads by the score API."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Reasons a payload cannot be staged, in the order they are checked.
REASONS = ("http_error", "no_key", "bad_json", "no_score", "bad_score")

# A JSON number, as a score sent as text must read.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_payloads(payloads: DataFrame, key: str = "subscriber_id") -> DataFrame:
    """Adds ``score`` (DOUBLE), ``band`` and the first failed ``reason`` (NULL when valid).

    The payload is read as a JSON object of text values, so a score sent as a number and one
    sent as text holding a number read alike; keys always come from the table's columns. Text
    after the object makes the payload bad JSON: as an only array element, it would not parse.
    """
    whole = F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    obj = F.when(whole, F.from_json(F.col("payload"), "map<string,string>", {"allowSingleQuotes": "false"}))
    raw_score = obj["score"]
    score = F.when(raw_score.rlike(NUMBER), raw_score.try_cast("double"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col(key).isNull(), F.lit("no_key"))
        .when(obj.isNull(), F.lit("bad_json"))
        .when(raw_score.isNull(), F.lit("no_score"))
        .when(score.isNull() | F.isnan(score) | (score < 0) | (score > 1), F.lit("bad_score"))
    )
    return payloads.select("*", score.alias("score"), obj["band"].alias("band"), reason.alias("reason"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Payloads that fail, once per payload id, with their first reason."""
    return parsed.filter(F.col("reason").isNotNull()).dropDuplicates(["payload_id"])


def latest_scores(parsed: DataFrame, key: str = "subscriber_id", model: str = "model_name") -> DataFrame:
    """The latest valid payload per subscriber and model (latest request, then higher payload id)."""
    valid = parsed.filter(F.col("reason").isNull())
    w = Window.partitionBy(key, model).orderBy(F.col("requested_at").desc(), F.col("payload_id").desc())
    return valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
