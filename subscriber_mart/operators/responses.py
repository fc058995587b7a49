"""Campaign feedback: feed union, validation, history append, rates and subscriber matching."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.text import phone_digits, upper_code

# Feeds of each segment's campaign feedback.
SEGMENT_FEEDS = {
    "FIXED": ("callback_after", "callback_before", "collections", "onboarding"),
    "POSTPAID": ("collections_postpaid",),
}

# Outcomes a feedback line may carry once trimmed and upper-cased.
OUTCOMES = ("ACCEPTED", "DECLINED", "NO_ANSWER", "CALLBACK", "PROMISE_TO_PAY")


def feed_segment(feed: F.Column) -> F.Column:
    """Segment a feed belongs to; NULL for an unknown feed."""
    expr = None
    for seg, feeds in SEGMENT_FEEDS.items():
        cond = feed.isin(list(feeds))
        expr = F.when(cond, F.lit(seg)) if expr is None else expr.when(cond, F.lit(seg))
    return expr


def union_responses(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Stages several feeds as one table: columns matched by name (missing ones NULL), each
    row tagged with its feed and segment."""
    out = None
    for feed, df in feeds.items():
        tagged = df.withColumn("feed", F.lit(feed))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no feeds given")
    return tag_responses(out)


def tag_responses(df: DataFrame) -> DataFrame:
    """Adds ``segment`` from the feed and normalises ``outcome`` (trimmed, upper-cased, empty NULL)."""
    return df.withColumn("segment", feed_segment(F.col("feed"))).withColumn("outcome", upper_code("outcome"))


def validate_responses(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits feedback lines into ``(valid, rejected)``; rejected lines carry the first failed ``reason``.

    A line is valid with a contact time, a known outcome and a subscriber id or phone.
    """
    outcome = upper_code("outcome")
    reason = (
        F.when(F.col("contact_ts").isNull(), F.lit("no_contact_ts"))
        .when(outcome.isNull() | ~outcome.isin(list(OUTCOMES)), F.lit("bad_outcome"))
        .when(F.col("subscriber_id").isNull() & F.col("msisdn").isNull(), F.lit("no_subscriber"))
    )
    marked = df.withColumn("outcome", outcome).withColumn("reason", reason)
    return marked.filter(F.col("reason").isNull()).drop("reason"), marked.filter(F.col("reason").isNotNull())


def new_responses(staged: DataFrame, history: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Staged responses whose id the history has not seen, once per id (copies are identical)."""
    return staged.dropDuplicates([id_col]).join(history.select(id_col), id_col, "left_anti")


def response_rates(responses: DataFrame) -> DataFrame:
    """Acceptance rate per campaign and feed, counting each response once; lines without an
    outcome are left out."""
    r = responses.select("response_id", "campaign_code", "feed", upper_code("outcome").alias("outcome")).dropDuplicates(["response_id"])
    r = r.filter(F.col("outcome").isNotNull())
    return r.groupBy("campaign_code", "feed").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("outcome") == "ACCEPTED").alias("accepted")
    ).withColumn("acceptance_rate", (F.col("accepted") / F.col("responses")).cast("double"))


def duplicate_files(responses: DataFrame, file_col: str = "file_name", id_col: str = "response_id") -> DataFrame:
    """Files with some response id more than once: line and distinct counts, and whether the
    whole file was delivered ``k >= 2`` times (every id repeated the same number of times)."""
    per_id = responses.groupBy(file_col, id_col).agg(F.count(F.lit(1)).alias("_k"))
    per_file = per_id.groupBy(file_col).agg(
        F.sum("_k").alias("lines"), F.count(F.lit(1)).alias("distinct_responses"),
        F.min("_k").alias("_min"), F.max("_k").alias("_max"),
    )
    return per_file.filter(F.col("_max") > 1).select(
        file_col, "lines", "distinct_responses", (F.col("lines") - F.col("distinct_responses")).alias("repeated_lines"),
        ((F.col("_min") == F.col("_max")) & (F.col("_min") >= 2)).alias("whole_file_repeated"),
    )


def phone_directory(snapshots: DataFrame, key: str = "subscriber_id") -> DataFrame:
    """Normalised phone number -> number of distinct subscribers holding it and the id when unique."""
    pairs = snapshots.select(phone_digits("msisdn").alias("phone"), key).filter(F.col("phone").isNotNull()).distinct()
    return pairs.groupBy("phone").agg(F.count(F.lit(1)).alias("_holders"), F.min(key).alias("_only"))


def match_subscribers(responses: DataFrame, snapshots: DataFrame, key: str = "subscriber_id") -> DataFrame:
    """Each response resolved to a subscriber: by its id, else by its normalised phone number
    when exactly one subscriber holds it (``ambiguous`` when several, ``none`` when nobody)."""
    r = responses.select("response_id", key, phone_digits("msisdn").alias("phone")).dropDuplicates(["response_id"])
    by_id = r.filter(F.col(key).isNotNull()).select("response_id", F.col(key).alias("matched_subscriber"), F.lit("id").alias("method"))
    no_id = r.filter(F.col(key).isNull())
    # Without a phone either there is nothing to look up; such rows would all meet in one join task.
    nowhere = no_id.filter(F.col("phone").isNull()).select("response_id", F.lit(None).cast(r.schema[key].dataType).alias("matched_subscriber"), F.lit("none").alias("method"))
    looked = no_id.filter(F.col("phone").isNotNull()).join(phone_directory(snapshots, key), "phone", "left")
    by_phone = looked.select(
        "response_id",
        F.when(F.col("_holders") == 1, F.col("_only")).alias("matched_subscriber"),
        F.when(F.col("_holders") == 1, F.lit("msisdn")).when(F.col("_holders") > 1, F.lit("ambiguous")).otherwise(F.lit("none")).alias("method"),
    )
    return by_id.unionByName(by_phone).unionByName(nowhere)


def response_summary(responses: DataFrame, as_of: _dt.date, key: str = "subscriber_id") -> DataFrame:
    """Per subscriber, responses contacted up to the end of ``as_of``: count, latest contact and
    the outcome of the latest response (ties by the greater response id)."""
    r = responses.select("response_id", key, "contact_ts", upper_code("outcome").alias("outcome"))
    r = r.filter(F.col(key).isNotNull() & (F.col("contact_ts") < F.lit(as_of + _dt.timedelta(days=1)).cast("timestamp_ntz")))
    r = r.dropDuplicates(["response_id"])
    return r.groupBy(key).agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("contact_ts").alias("last_contact_ts"),
        F.max_by("outcome", F.struct("contact_ts", "response_id")).alias("last_outcome"),
    )
