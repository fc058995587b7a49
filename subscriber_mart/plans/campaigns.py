"""Campaign jobs: feedback feeds, score payloads and offer drops."""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.files import parse_drop_name, parse_feed_name
from subscriber_mart.operators import offers, responses, scores
from subscriber_mart.operators.enrichment import assemble_profile
from subscriber_mart.plans.common import AS_OF, STAGED_CTE, newest_segment_rows, sql_upper
from subscriber_mart.session import run_folder
from subscriber_mart.sources.tables import read_table


def campaign_response_rates(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance rate of each campaign per feed, each response counted once."""
    return responses.response_rates(read_table(spark, root, "campaign_responses"))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed files delivered more than once or holding repeated lines."""
    return responses.duplicate_files(read_table(spark, root, "campaign_responses"))


def response_feed_union(spark: SparkSession, root: str) -> DataFrame:
    """Every response line of every feed in one schema, tagged with feed and segment."""
    lines = read_table(spark, root, "campaign_responses")
    return responses.tag_responses(lines).select(
        "response_id", "feed", "segment", "file_name", "delivery_dt", "subscriber_id", "contact_ts", "outcome"
    )


def response_subscriber_match(spark: SparkSession, root: str) -> DataFrame:
    """Each response resolved to a subscriber by id, else by normalised phone number."""
    return responses.match_subscribers(read_table(spark, root, "campaign_responses"), read_table(spark, root, "base_snapshot"))


def response_enrichment(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Fixed-line subscribers of the latest snapshot with response count, latest contact and outcome."""
    base = newest_segment_rows(spark, root, "FIXED").select("subscriber_id")
    summary = responses.response_summary(read_table(spark, root, "campaign_responses"), as_of)
    return assemble_profile(base, [(summary, "subscriber_id", {"responses": 0})]).select(
        "subscriber_id", "responses", "last_contact_ts", "last_outcome"
    )


def delivery_file_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered file name parsed into prefix and day, feed files checked against their folder day."""
    feed = read_table(spark, root, "campaign_responses")
    prefix, day = parse_feed_name(F.col("file_name"))
    feed_files = (
        feed.select("file_name", "delivery_dt")
        .groupBy("file_name")
        .agg(F.min("delivery_dt").alias("_lo"), F.max("delivery_dt").alias("_hi"), F.count_if(F.col("delivery_dt").isNull()).alias("_nulls"))
        .select(
            "file_name", prefix.alias("prefix"), day.alias("file_day"), F.lit(None).cast("string").alias("drop_time"),
            F.coalesce((F.col("_lo") == day) & (F.col("_hi") == day) & (F.col("_nulls") == 0), F.lit(False)).alias("matches_folder"),
        )
    )
    d_prefix, d_day, d_time = parse_drop_name(F.col("drop_file"))
    drops = read_table(spark, root, "offer_drops").select("drop_file").distinct().select(
        F.col("drop_file").alias("file_name"), d_prefix.alias("prefix"), d_day.alias("file_day"), d_time.alias("drop_time"),
        F.lit(None).cast("boolean").alias("matches_folder"),
    )
    return feed_files.unionByName(drops)


def score_api_load(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid model score per subscriber and model from the score API payloads; rejected
    payloads are written to the run's quarantine table with their reason."""
    parsed = scores.parse_payloads(read_table(spark, root, "model_scores"))
    scores.quarantine(parsed).write.parquet(posixpath.join(run_folder(spark, "score_load"), "quarantine"))
    return scores.latest_scores(parsed).select("subscriber_id", "model_name", "score", "band", "requested_at", "payload_id")


def score_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Score payloads that cannot be staged, with the first reason each fails."""
    parsed = scores.parse_payloads(read_table(spark, root, "model_scores"))
    return scores.quarantine(parsed).select("payload_id", "model_name", "reason")


def offer_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's offers ranked by best score over all drops."""
    ranked = offers.stage_offers(read_table(spark, root, "offer_drops"))
    return ranked.select("subscriber_id", "offer_id", "best_score", "offer_rank", "offers")


# Expected days of the daily offer drop and its cutoff.
OFFER_DAYS = (_dt.date(2026, 9, 20), _dt.date(2026, 10, 31))
OFFER_CUTOFF = "15:00"


def offer_arrival_status(spark: SparkSession, root: str, days=OFFER_DAYS, cutoff: str = OFFER_CUTOFF) -> DataFrame:
    """Each expected daily offer drop marked on time, late or missing."""
    return offers.offer_arrivals(read_table(spark, root, "offer_drops"), days[0], days[1], cutoff)


CAMPAIGN_RESPONSE_RATES_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, campaign_code, feed, {sql_upper('outcome')} AS outcome FROM campaign_responses)
SELECT campaign_code, feed, count(*) AS responses, count(*) FILTER (WHERE outcome = 'ACCEPTED') AS accepted,
       CAST(count(*) FILTER (WHERE outcome = 'ACCEPTED') AS DOUBLE) / count(*) AS acceptance_rate
FROM r WHERE outcome IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH k AS (SELECT file_name, response_id, count(*) AS k FROM campaign_responses GROUP BY 1, 2)
SELECT file_name, sum(k) AS lines, count(*) AS distinct_responses, sum(k) - count(*) AS repeated_lines,
       (min(k) = max(k) AND min(k) >= 2) AS whole_file_repeated
FROM k GROUP BY 1 HAVING max(k) > 1"""

RESPONSE_FEED_UNION_SQL = f"""
SELECT response_id, feed, CASE WHEN feed = 'collections_postpaid' THEN 'POSTPAID' ELSE 'FIXED' END AS segment,
       file_name, delivery_dt, subscriber_id, contact_ts, {sql_upper('outcome')} AS outcome
FROM campaign_responses"""

RESPONSE_SUBSCRIBER_MATCH_SQL = """
WITH r AS (SELECT DISTINCT response_id, subscriber_id, NULLIF(regexp_replace(msisdn, '[^0-9]', '', 'g'), '') AS phone FROM campaign_responses),
p AS (SELECT DISTINCT NULLIF(regexp_replace(msisdn, '[^0-9]', '', 'g'), '') AS phone, subscriber_id FROM base_snapshot),
d AS (SELECT phone, count(*) AS n, min(subscriber_id) AS only_id FROM p WHERE phone IS NOT NULL GROUP BY 1)
SELECT r.response_id,
       CASE WHEN r.subscriber_id IS NOT NULL THEN r.subscriber_id WHEN d.n = 1 THEN d.only_id END AS matched_subscriber,
       CASE WHEN r.subscriber_id IS NOT NULL THEN 'id' WHEN d.n = 1 THEN 'msisdn' WHEN d.n > 1 THEN 'ambiguous' ELSE 'none' END AS method
FROM r LEFT JOIN d ON r.subscriber_id IS NULL AND r.phone = d.phone"""

RESPONSE_ENRICHMENT_SQL = f"""
WITH {STAGED_CTE},
base AS (SELECT subscriber_id FROM staged WHERE segment = 'FIXED' AND snap_day = (SELECT max(snap_day) FROM staged WHERE segment = 'FIXED')),
r AS (SELECT DISTINCT response_id, subscriber_id, contact_ts, {sql_upper('outcome')} AS outcome FROM campaign_responses
      WHERE subscriber_id IS NOT NULL AND contact_ts < TIMESTAMP '2026-11-02 00:00:00'),
k AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY contact_ts DESC, response_id DESC) AS rn FROM r),
s AS (SELECT subscriber_id, count(*) AS responses, max(contact_ts) AS last_contact_ts,
             max(outcome) FILTER (WHERE rn = 1) AS last_outcome FROM k GROUP BY 1)
SELECT b.subscriber_id, coalesce(s.responses, 0) AS responses, s.last_contact_ts, s.last_outcome
FROM base b LEFT JOIN s USING (subscriber_id)"""

DELIVERY_FILE_PARSING_SQL = r"""
WITH f AS (SELECT file_name, min(delivery_dt) AS lo, max(delivery_dt) AS hi FROM campaign_responses GROUP BY 1),
p AS (SELECT file_name, NULLIF(regexp_extract(file_name, '^(.+)_([0-9]{8})\.csv$', 1), '') AS prefix,
             NULLIF(regexp_extract(file_name, '^(.+)_([0-9]{8})\.csv$', 2), '') AS k, lo, hi FROM f),
d AS (SELECT DISTINCT drop_file FROM offer_drops)
SELECT file_name, prefix, CAST(try_strptime(k, '%Y%m%d') AS DATE) AS file_day, CAST(NULL AS VARCHAR) AS drop_time,
       coalesce(lo = CAST(try_strptime(k, '%Y%m%d') AS DATE) AND hi = CAST(try_strptime(k, '%Y%m%d') AS DATE), false) AS matches_folder
FROM p
UNION ALL
SELECT drop_file, NULLIF(regexp_extract(drop_file, '^(.+)_([0-9]{8})_([0-9]{4})\.csv$', 1), ''),
       CAST(try_strptime(NULLIF(regexp_extract(drop_file, '^(.+)_([0-9]{8})_([0-9]{4})\.csv$', 2), ''), '%Y%m%d') AS DATE),
       NULLIF(regexp_extract(drop_file, '^(.+)_([0-9]{8})_([0-9]{4})\.csv$', 3), ''), CAST(NULL AS BOOLEAN)
FROM d"""

PARSED_SCORES_CTE = """
p AS (SELECT DISTINCT payload_id, subscriber_id, model_name, requested_at, payload, http_status,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN 1 ELSE 0 END AS obj
      FROM model_scores),
q AS (SELECT *, CASE WHEN obj = 1 THEN json_extract(payload, '$.score') END AS sj,
             CASE WHEN obj = 1 THEN json_extract_string(payload, '$.score') END AS ss,
             CASE WHEN obj = 1 THEN json_extract_string(payload, '$.band') END AS band FROM p),
v AS (SELECT *, CASE WHEN json_type(sj) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR') THEN TRY_CAST(ss AS DOUBLE) END AS score FROM q),
c AS (SELECT *, CASE WHEN http_status <> 200 THEN 'http_error' WHEN subscriber_id IS NULL THEN 'no_key'
                     WHEN obj = 0 THEN 'bad_json' WHEN sj IS NULL OR json_type(sj) = 'NULL' THEN 'no_score'
                     WHEN score IS NULL OR isnan(score) OR score < 0 OR score > 1 THEN 'bad_score' END AS reason FROM v)"""

SCORE_API_LOAD_SQL = f"""
WITH {PARSED_SCORES_CTE}
SELECT subscriber_id, model_name, score, band, requested_at, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id, model_name ORDER BY requested_at DESC, payload_id DESC) AS rn
  FROM c WHERE reason IS NULL) WHERE rn = 1"""

SCORE_PAYLOAD_QUARANTINE_SQL = f"""
WITH {PARSED_SCORES_CTE}
SELECT payload_id, model_name, reason FROM c WHERE reason IS NOT NULL"""

OFFER_RANKING_SQL = """
WITH b AS (SELECT subscriber_id, offer_id, max(score) AS best_score, count(*) AS offers FROM offer_drops
           WHERE score IS NOT NULL GROUP BY 1, 2)
SELECT subscriber_id, offer_id, best_score,
       CAST(row_number() OVER (PARTITION BY subscriber_id ORDER BY best_score DESC, offer_id) AS INTEGER) AS offer_rank, offers
FROM b"""

OFFER_ARRIVAL_STATUS_SQL = r"""
WITH f AS (SELECT drop_file, min(dropped_at) AS first_at,
                  CAST(try_strptime(regexp_extract(drop_file, '_([0-9]{8})_[0-9]{4}\.csv$', 1), '%Y%m%d') AS DATE) AS day
           FROM offer_drops GROUP BY 1),
d AS (SELECT day, min(first_at) AS first_drop, count(*) AS files FROM f WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(DATE '2026-09-20', DATE '2026-10-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT cal.day, d.first_drop, coalesce(d.files, 0) AS files,
       CASE WHEN d.first_drop IS NULL THEN 'missing' WHEN d.first_drop > cal.day + INTERVAL 15 HOUR THEN 'late' ELSE 'on_time' END AS status
FROM cal LEFT JOIN d USING (day)"""
