"""Contact pressure and campaign retention on built contacts, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from subscriber_mart.plans import contacts
from tests.test_evaluation import at, tables

ANSWERS = "response_id long, campaign_code string, subscriber_id long, contact_ts timestamp_ntz"


def test_a_window_leaves_out_its_end_and_counts_each_contact_once(spark):
    # Contacts made up for the test: calls one microsecond short of seven days apart, and exactly seven days apart.
    last = at(8, 10) - dt.timedelta(microseconds=1)
    calls = [(1, "C", 7, at(1, 10)), (1, "C", 7, at(1, 10)), (2, "C", 7, last), (3, "C", 8, at(1, 10)), (4, "C", 8, at(8, 10)), (5, "C", 9, None), (6, "C", None, at(1))]
    mails = [(1, 7, at(1, 10), " SENT"), (2, 7, at(1, 11), "open"), (3, None, at(1), "sent")]
    offers = [("a", 8, 1, at(20, 13)), ("a", 8, 2, at(20, 12))]
    root = tables(spark, campaign_responses=(calls, ANSWERS), offer_drops=(offers, "drop_file string, subscriber_id long, offer_id long, dropped_at timestamp_ntz"),
                  email_activity=(mails, "event_id long, subscriber_id long, event_ts timestamp_ntz, event_type string"))
    got = {tuple(r) for r in contacts.contact_pressure(spark, root).collect()}
    assert got == {(7, 2, 1, 0, 3, at(1, 10)), (8, 2, 0, 1, 1, at(1, 10))}


def test_campaigns_are_held_against_subscribers_they_never_reached(spark):
    # Eight subscribers on the 1st, two of them without a segment; only 1, 3, 5 and 7 are left on the 15th.
    base = [(s, 20260901, None if s > 6 else "fixed ", at(1, 3)) for s in range(1, 9)] + [(s, 20260915, "FIXED", at(15, 3)) for s in (1, 3, 5, 7)]
    # Subscriber 2 answered twice, 3 without a time: both are reached, so 4, 5 and 6 are the group of 1 and 2.
    answers = [(1, "C", 1, at(1, 9)), (2, "C", 2, at(1, 9)), (3, "C", 2, at(1, 10)), (4, "C", 3, None), (5, "C", 8, at(1, 9)), (6, "C", 99, at(1, 9)), (7, "D", 1, at(2))]
    root = tables(spark, campaign_responses=(answers, ANSWERS),
                  base_snapshot=(base, "subscriber_id long, snap_key int, segment string, loaded_at timestamp_ntz"))
    got = contacts.campaign_retention_effect(spark, root).collect()
    assert [(r.campaign_code, r.contacts, r.left_base, round(r.expected_left, 6)) for r in got] == [("C", 4, 3, 2.0)]
