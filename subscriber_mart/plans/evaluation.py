"""Jobs that hold campaigns, offers, scores and the published mart against what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import lower_code, upper_code
from subscriber_mart.operators import scores
from subscriber_mart.plans.campaigns import PARSED_SCORES_CTE
from subscriber_mart.plans.common import STAGED_CTE, newest_staged_day, sql_day_key, sql_lower, sql_upper
from subscriber_mart.sources.tables import read_table


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign from e-mail to answer: subscribers mailed, opening, clicking, responding, accepting.

    A step counts at or after the one it follows, so its latest time decides, which is combined
    before the shuffle. Only the first open after the mail needs a look at single events.
    """
    person = ["campaign_code", "subscriber_id"]
    mail = read_table(spark, root, "email_activity").select(*person, lower_code("event_type").alias("step"), F.col("event_ts").alias("at"))
    mail = mail.filter(F.col("step").isin("sent", "open", "click"))
    answers = read_table(spark, root, "campaign_responses").select(
        *person, F.when(upper_code("outcome") == "ACCEPTED", "accepted").otherwise("responded").alias("step"), F.col("contact_ts").alias("at"))
    step, when = F.col("step"), F.col("at")
    people = mail.unionByName(answers).dropna(subset=person).groupBy(*person).agg(
        F.min(F.when(step == "sent", when)).alias("sent"), F.max(F.when(step == "click", when)).alias("clicked"),
        F.max(F.when(step.isin("responded", "accepted"), when)).alias("responded"), F.max(F.when(step == "accepted", when)).alias("accepted"),
    ).filter(F.col("sent").isNotNull())
    opened = (mail.filter(step == "open").join(people.select(*person, "sent"), person).filter(when >= F.col("sent"))
              .groupBy(*person).agg(F.min("at").alias("opened")))
    return people.join(opened, person, "left").groupBy("campaign_code").agg(
        F.count(F.lit(1)).alias("mailed"), F.count("opened").alias("opened"),
        F.count_if(F.col("clicked") >= F.col("opened")).alias("clicked"),
        F.count_if(F.col("responded") >= F.col("sent")).alias("responded"),
        F.count_if(F.col("accepted") >= F.col("sent")).alias("accepted"),
    )


def offer_topup_effect(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per offer: how often it was made, how many of those subscribers topped up within ``days`` days,
    and their top-up amounts in the ``days`` before and after.

    Offers meet recharges by subscriber and stretch of ``days`` days, so a reseller line with a large
    share of all recharges is spread over its stretches and each recharge meets only offers near it.
    """
    made = read_table(spark, root, "offer_drops").groupBy("drop_file", "subscriber_id", "offer_id").agg(F.min("dropped_at").alias("made_at"))
    stretch = lambda ts: F.floor(F.unix_date(F.to_date(ts)) / F.lit(days))
    span = F.expr(f"INTERVAL {days} DAYS")
    moments = made.select("subscriber_id", "made_at").distinct().withColumn(
        "stretch", F.explode(F.sequence(stretch(F.col("made_at") - span), stretch(F.col("made_at") + span))))
    topups = (read_table(spark, root, "recharge_events").select("recharge_id", "subscriber_id", "recharge_ts", "amount")
              .dropDuplicates(["recharge_id"]).withColumn("stretch", stretch(F.col("recharge_ts"))))
    ts, t = F.col("recharge_ts"), F.col("made_at")
    around = (topups.join(moments, ["subscriber_id", "stretch"]).filter((ts >= t - span) & (ts < t + span))
              .groupBy("subscriber_id", "made_at").agg(
                  F.count_if(ts >= t).alias("after"), F.sum(F.when(ts < t, F.col("amount"))).alias("amount_before"),
                  F.sum(F.when(ts >= t, F.col("amount"))).alias("amount_after")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c)
    return made.join(around, ["subscriber_id", "made_at"], "left").groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(F.col("after") > 0).alias("topped_up"), total("amount_before"), total("amount_after"))


def churn_score_backtest(spark: SparkSession, root: str, model: str = "churn_v3", horizon: int = 14) -> DataFrame:
    """Per tenth of the churn score: scored subscribers of the base, and how many had left it ``horizon`` days later.

    The driver holds the snapshot days, one value each.
    """
    parsed = scores.parse_payloads(read_table(spark, root, "model_scores").filter(F.col("model_name") == model))
    scored = parsed.filter(F.col("reason").isNull()).dropDuplicates(["payload_id"]).select(
        "subscriber_id", F.to_date("requested_at").alias("asked"), F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int").alias("band"))
    base = read_table(spark, root, "base_snapshot").select("subscriber_id", parse_day_key("snap_key").alias("day")).dropna().distinct()
    days = F.lit(sorted(r.day for r in base.select("day").distinct().collect())).cast("array<date>")
    marks = scored.select("asked").distinct().select(
        "asked", F.array_max(F.filter(days, lambda d: d <= F.col("asked"))).alias("before"),
        F.array_min(F.filter(days, lambda d: d >= F.date_add("asked", horizon))).alias("after")).dropna()
    counted = scored.join(marks, "asked").join(base.withColumnRenamed("day", "before"), ["subscriber_id", "before"], "left_semi")
    still = base.select("subscriber_id", F.col("day").alias("after"), F.lit(True).alias("stayed"))
    out = counted.join(still, ["subscriber_id", "after"], "left").groupBy("band").agg(
        F.count(F.lit(1)).alias("scores"), F.count_if(F.col("stayed").isNull()).alias("churned"))
    return out.withColumn("churn_rate", F.col("churned") / F.col("scores"))


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers on whom the published mart and the snapshot behind it disagree, per segment.

    A segment is held against the newest snapshot day up to its latest published day; only that day
    is read and staged.
    """
    snapshot = read_table(spark, root, "base_snapshot")
    mart = read_table(spark, root, "mart_current").select(
        upper_code("susc_mkt").alias("segment"), "subscriber_id", upper_code("status").alias("mart_status"),
        F.col("plan_id").alias("mart_plan_id"), "data_dt", F.lit(True).alias("_mart"))
    latest = mart.groupBy("segment").agg(F.max("data_dt").alias("day")).filter("segment IS NOT NULL").collect()
    source = snapshot.select("segment", "subscriber_id", "status", "plan_id").filter(F.lit(False))
    for r in latest:
        _, rows = newest_staged_day(snapshot, r.segment, ["account_id"], up_to=r.day)
        source = source.unionByName(rows.filter(F.col("segment") == r.segment).select(source.columns))
    source = source.select("segment", "subscriber_id", F.col("status").alias("snapshot_status"), F.col("plan_id").alias("snapshot_plan_id"),
                           F.lit(True).alias("_source"))
    finding = (F.when(F.col("_mart").isNull(), "missing").when(F.col("_source").isNull(), "left_over")
               .when(~(F.col("mart_status").eqNullSafe(F.col("snapshot_status")) & F.col("mart_plan_id").eqNullSafe(F.col("snapshot_plan_id"))), "changed"))
    return mart.join(source, ["segment", "subscriber_id"], "full").withColumn("finding", finding).filter("finding IS NOT NULL").select(
        "segment", "subscriber_id", "finding", "mart_status", "snapshot_status", "mart_plan_id", "snapshot_plan_id")


CAMPAIGN_FUNNEL_SQL = f"""
WITH e AS (SELECT campaign_code, subscriber_id, event_ts, {sql_lower('event_type')} AS kind FROM email_activity
           WHERE campaign_code IS NOT NULL AND subscriber_id IS NOT NULL),
m AS (SELECT campaign_code, subscriber_id, min(event_ts) AS t FROM e WHERE kind = 'sent' GROUP BY 1, 2),
o AS (SELECT campaign_code, subscriber_id, min(event_ts) AS t FROM e JOIN m USING (campaign_code, subscriber_id)
      WHERE kind = 'open' AND event_ts >= m.t GROUP BY 1, 2),
c AS (SELECT DISTINCT campaign_code, subscriber_id, true AS hit FROM e JOIN o USING (campaign_code, subscriber_id) WHERE kind = 'click' AND event_ts >= o.t),
r AS (SELECT campaign_code, subscriber_id, count(*) FILTER (WHERE {sql_upper('outcome')} = 'ACCEPTED') AS yes
      FROM campaign_responses JOIN m USING (campaign_code, subscriber_id) WHERE contact_ts >= m.t GROUP BY 1, 2)
SELECT campaign_code, count(*) AS mailed, count(o.t) AS opened, count(c.hit) AS clicked, count(r.yes) AS responded, count(*) FILTER (WHERE r.yes > 0) AS accepted
FROM m LEFT JOIN o USING (campaign_code, subscriber_id) LEFT JOIN c USING (campaign_code, subscriber_id) LEFT JOIN r USING (campaign_code, subscriber_id)
GROUP BY 1"""

OFFER_TOPUP_EFFECT_SQL = """
WITH o AS (SELECT drop_file, subscriber_id, offer_id, min(dropped_at) AS t FROM offer_drops GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT recharge_id, subscriber_id, recharge_ts, amount FROM recharge_events),
x AS (SELECT o.drop_file, o.subscriber_id, o.offer_id, count(r.recharge_id) FILTER (WHERE recharge_ts >= t) AS n,
             sum(amount) FILTER (WHERE recharge_ts < t) AS a, sum(amount) FILTER (WHERE recharge_ts >= t) AS b
      FROM o LEFT JOIN r ON r.subscriber_id = o.subscriber_id AND recharge_ts >= t - INTERVAL 7 DAY AND recharge_ts < t + INTERVAL 7 DAY
      GROUP BY 1, 2, 3)
SELECT offer_id, count(*) AS offers, count(*) FILTER (WHERE n > 0) AS topped_up,
       CAST(coalesce(sum(a), 0) AS DECIMAL(18,2)) AS amount_before, CAST(coalesce(sum(b), 0) AS DECIMAL(18,2)) AS amount_after
FROM x GROUP BY 1"""

CHURN_SCORE_BACKTEST_SQL = f"""
WITH {PARSED_SCORES_CTE},
b AS (SELECT DISTINCT subscriber_id, {sql_day_key('snap_key')} AS day FROM base_snapshot WHERE {sql_day_key('snap_key')} IS NOT NULL),
s AS (SELECT subscriber_id, least(CAST(floor(score * 10) AS INTEGER), 9) AS band,
             (SELECT max(day) FROM b WHERE day <= CAST(requested_at AS DATE)) AS before,
             (SELECT min(day) FROM b WHERE day >= CAST(requested_at AS DATE) + 14) AS after
      FROM c WHERE reason IS NULL AND model_name = 'churn_v3'),
k AS (SELECT band, n.subscriber_id IS NULL AS gone FROM s JOIN b ON b.subscriber_id = s.subscriber_id AND b.day = s.before
      LEFT JOIN b AS n ON n.subscriber_id = s.subscriber_id AND n.day = s.after WHERE s.after IS NOT NULL)
SELECT band, count(*) AS scores, count(*) FILTER (WHERE gone) AS churned, CAST(count(*) FILTER (WHERE gone) AS DOUBLE) / count(*) AS churn_rate
FROM k GROUP BY 1"""

MART_RECONCILIATION_SQL = f"""
WITH {STAGED_CTE},
m AS (SELECT {sql_upper('susc_mkt')} AS segment, subscriber_id, {sql_upper('status')} AS status, plan_id, data_dt FROM mart_current),
t AS (SELECT segment, max(data_dt) AS last FROM m GROUP BY 1),
d AS (SELECT segment, max(snap_day) AS day FROM t JOIN staged USING (segment) WHERE snap_day <= last GROUP BY 1),
b AS (SELECT segment, subscriber_id, status, plan_id FROM staged JOIN d USING (segment) WHERE snap_day = day)
SELECT segment, subscriber_id,
       CASE WHEN m.data_dt IS NULL THEN 'missing' WHEN b.segment IS NULL THEN 'left_over' ELSE 'changed' END AS finding,
       m.status AS mart_status, b.status AS snapshot_status, m.plan_id AS mart_plan_id, b.plan_id AS snapshot_plan_id
FROM m FULL JOIN b USING (segment, subscriber_id)
WHERE m.data_dt IS NULL OR b.segment IS NULL OR m.status IS DISTINCT FROM b.status OR m.plan_id IS DISTINCT FROM b.plan_id"""
