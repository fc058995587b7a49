"""Jobs over all contacts with subscribers: how hard each one is contacted, and whether campaigns keep them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import lower_code, upper_code
from subscriber_mart.plans.common import sql_day_key, sql_lower, sql_upper
from subscriber_mart.sources.tables import read_table

KINDS = ("calls", "emails", "offers")


def all_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Every contact once as (subscriber_id, at, kind): calls, e-mails sent, and offer drops that name the subscriber."""
    calls = read_table(spark, root, "campaign_responses").select("response_id", "subscriber_id", F.col("contact_ts").alias("at"))
    mails = read_table(spark, root, "email_activity").filter(lower_code("event_type") == "sent").select(
        "event_id", "subscriber_id", F.col("event_ts").alias("at"))
    offers = read_table(spark, root, "offer_drops").groupBy("drop_file", "subscriber_id").agg(F.min("dropped_at").alias("at"))
    found = [calls.dropna().dropDuplicates(["response_id"]), mails.dropna().dropDuplicates(["event_id"]), offers.dropna(subset=["subscriber_id", "at"])]
    found = [df.select("subscriber_id", "at", F.lit(kind).alias("kind")) for df, kind in zip(found, KINDS)]
    return found[0].unionByName(found[1]).unionByName(found[2])


def contact_pressure(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per subscriber: contacts of each kind, and the most within any ``days`` days with the time they start.

    A window that starts in one stretch of ``days`` days ends in the next at the latest. Windows are counted
    within a stretch, which also sees the contacts of the next one, so a line that is contacted all
    the time is spread over its stretches. Contacts at one instant are added up before they are shuffled.
    """
    span = days * 86_400_000_000
    counts = {k: F.count_if(F.col("kind") == k).alias(k) for k in KINDS}
    moments = all_contacts(spark, root).groupBy("subscriber_id", "at").agg(*counts.values(), F.count(F.lit(1)).alias("n"))
    moments = moments.withColumn("_us", F.unix_micros(F.col("at").cast("timestamp")))
    own = F.floor(F.col("_us") / F.lit(span))
    dealt = moments.withColumn("_own", own).withColumn("_stretch", F.explode(F.array(own, own - 1)))
    ahead = Window.partitionBy("subscriber_id", "_stretch").orderBy("_us").rangeBetween(Window.currentRow, span - 1)
    starts = dealt.withColumn("_held", F.sum("n").over(ahead)).filter(F.col("_own") == F.col("_stretch"))
    peak = F.max(F.struct("_held", (-F.col("_us")).alias("_early"), "at"))
    return starts.groupBy("subscriber_id").agg(*[F.sum(k).alias(k) for k in KINDS], peak.alias("_peak")).select(
        "subscriber_id", *KINDS, F.col("_peak._held").alias("peak_contacts"), F.col("_peak.at").alias("peak_from"))


def campaign_retention_effect(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """Per campaign: contacts, how many of those subscribers had left the base ``horizon`` days later, and how
    many would have left had they gone like subscribers of their segment whom the campaign never reached.

    Subscribers are never paired with each other: a comparison group is the whole segment on that day less those
    with a response of the campaign, and both are counts. The driver holds the snapshot days, one value each.
    """
    snapshot = read_table(spark, root, "base_snapshot").select(
        "subscriber_id", parse_day_key("snap_key").alias("before"), upper_code("segment").alias("segment"), "loaded_at").filter("before IS NOT NULL")
    newest = F.min(F.struct((-F.unix_micros(F.col("loaded_at").cast("timestamp"))).alias("_age"), F.col("segment").isNull().alias("_null"), "segment"))
    base = snapshot.groupBy("subscriber_id", "before").agg(newest["segment"].alias("segment"))
    days = F.lit(sorted(r.before for r in snapshot.select("before").distinct().collect())).cast("array<date>")

    answers = read_table(spark, root, "campaign_responses").select("response_id", "campaign_code", "subscriber_id", F.to_date("contact_ts").alias("asked"))
    answers = answers.filter("subscriber_id IS NOT NULL")
    contacts = answers.filter("asked IS NOT NULL").dropDuplicates(["response_id"])
    marks = contacts.select("asked").distinct().select(
        "asked", F.array_max(F.filter(days, lambda d: d <= F.col("asked"))).alias("before"),
        F.array_min(F.filter(days, lambda d: d >= F.date_add("asked", horizon))).alias("after")).dropna()

    # Everybody present on a day that some contact is held against, and whether they had left by its later day.
    still = base.select("subscriber_id", F.col("before").alias("after"), F.lit(False).alias("gone"))
    present = base.join(marks.select("before", "after").distinct(), "before").join(still, ["subscriber_id", "after"], "left").withColumn(
        "gone", F.coalesce("gone", F.lit(True)))
    group = ["before", "after", "segment"]
    size = lambda name: [F.count(F.lit(1)).alias(name), F.count_if("gone").alias(f"{name}_gone")]
    counted = contacts.join(marks, "asked").join(present, ["subscriber_id", "before", "after"]).groupBy("campaign_code", *group).agg(*size("contacts"))
    whole = present.groupBy(*group).agg(*size("whole"))
    reached = answers.select("campaign_code", "subscriber_id").distinct().join(present, "subscriber_id").groupBy("campaign_code", *group).agg(*size("reached"))

    same = lambda a, b, cols: [a[c].eqNullSafe(b[c]) for c in cols]
    held = counted.join(whole, same(counted, whole, group)).drop(*[whole[c] for c in group])
    held = held.join(reached, same(counted, reached, ["campaign_code", *group])).drop(*[reached[c] for c in ["campaign_code", *group]])
    others = F.col("whole") - F.col("reached")
    share = F.when(others > 0, (F.col("whole_gone") - F.col("reached_gone")) / others).otherwise(F.lit(0.0))
    return held.groupBy("campaign_code").agg(
        F.sum("contacts").alias("contacts"), F.sum("contacts_gone").alias("left_base"), F.sum(F.col("contacts") * share).alias("expected_left"))


CONTACT_PRESSURE_SQL = f"""
WITH c AS (
  SELECT subscriber_id, 'call' AS kind, contact_ts AS t FROM (SELECT DISTINCT response_id, subscriber_id, contact_ts FROM campaign_responses)
  WHERE subscriber_id IS NOT NULL AND contact_ts IS NOT NULL
  UNION ALL SELECT subscriber_id, 'email', event_ts FROM (SELECT DISTINCT event_id, subscriber_id, event_ts FROM email_activity WHERE {sql_lower('event_type')} = 'sent')
  UNION ALL SELECT subscriber_id, 'offer', min(dropped_at) FROM offer_drops GROUP BY drop_file, subscriber_id),
w AS (SELECT *, count(*) OVER (PARTITION BY subscriber_id ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL '604799999999 microseconds' FOLLOWING) AS held FROM c),
p AS (SELECT subscriber_id, held, t FROM w QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY held DESC, t) = 1)
SELECT subscriber_id, count(*) FILTER (WHERE kind = 'call') AS calls, count(*) FILTER (WHERE kind = 'email') AS emails,
       count(*) FILTER (WHERE kind = 'offer') AS offers, any_value(p.held) AS peak_contacts, any_value(p.t) AS peak_from
FROM c JOIN p USING (subscriber_id) GROUP BY subscriber_id"""

CAMPAIGN_RETENTION_EFFECT_SQL = f"""
WITH b AS (SELECT subscriber_id, {sql_day_key('snap_key')} AS day, {sql_upper('segment')} AS segment FROM base_snapshot
           WHERE {sql_day_key('snap_key')} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY subscriber_id, snap_key ORDER BY loaded_at DESC, {sql_upper('segment')} NULLS LAST) = 1),
r AS (SELECT DISTINCT response_id, campaign_code, subscriber_id, CAST(contact_ts AS DATE) AS asked FROM campaign_responses WHERE subscriber_id IS NOT NULL),
d AS (SELECT asked, (SELECT max(day) FROM b WHERE day <= asked) AS before, (SELECT min(day) FROM b WHERE day >= asked + 14) AS after
      FROM (SELECT DISTINCT asked FROM r WHERE asked IS NOT NULL)),
k AS (SELECT campaign_code, before, after, segment, count(*) AS n, count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM b x WHERE x.subscriber_id = r.subscriber_id AND x.day = d.after)) AS gone
      FROM r JOIN d USING (asked) JOIN b ON b.subscriber_id = r.subscriber_id AND b.day = before WHERE after IS NOT NULL GROUP BY 1, 2, 3, 4),
o AS (SELECT k.campaign_code, k.before, k.after, k.segment, avg(CASE WHEN x.subscriber_id IS NULL THEN 1.0 ELSE 0.0 END) AS share
      FROM k JOIN b ON b.day = k.before AND b.segment IS NOT DISTINCT FROM k.segment
      LEFT JOIN b x ON x.subscriber_id = b.subscriber_id AND x.day = k.after
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.campaign_code = k.campaign_code AND r.subscriber_id = b.subscriber_id) GROUP BY 1, 2, 3, 4)
SELECT k.campaign_code, CAST(sum(n) AS BIGINT) AS contacts, CAST(sum(gone) AS BIGINT) AS left_base, CAST(sum(n * coalesce(share, 0)) AS DOUBLE) AS expected_left
FROM k LEFT JOIN o ON o.campaign_code = k.campaign_code AND o.before = k.before AND o.after = k.after AND o.segment IS NOT DISTINCT FROM k.segment
GROUP BY 1"""
