"""Multi-touch outreach campaigns: enrolment, touch plans, delivery events.

Campaigns are few (a fixed, small table) and are broadcast after their size
is measured. Enrolments and events grow with the data; the first campaign
may hold a large share of them, so every per-campaign or per-member step is
an aggregate that combines map-side before its shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.functions import text as T
from leadmill.functions.timestamps import ntz
from leadmill.operators.lookups import broadcast_if_small

PAIR = ["campaign_id", "lead_id"]
EVENT_KINDS = ("sent", "replied", "bounced")
# Stand-in join key matching campaigns that target every sector (NULL
# segment); the control character keeps it apart from any real sector text.
ANY_SEGMENT = "\u0000any-segment"


def enrolled_pairs(campaign_leads: DataFrame) -> DataFrame:
    """Distinct (campaign_id, lead_id) enrolments with both keys present."""
    return (campaign_leads.filter(F.col("campaign_id").isNotNull() & F.col("lead_id").isNotNull())
            .select(*PAIR).distinct())


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies are identical, any copy is kept.

    Event ids spread evenly over the shuffle, whatever campaign is hot.
    """
    others = [c for c in events.columns if c != "event_id"]
    return (events.groupBy("event_id").agg(F.any_value(F.struct(*others)).alias("_e"))
            .select("event_id", "_e.*"))


def event_totals(events: DataFrame) -> DataFrame:
    """Per (campaign_id, lead_id): sends, last send, first reply, whether any
    reply or bounce, and the latest bounce's reason (by ts, then event_id).

    ``events`` must already hold each event once. Kinds compare ignoring
    case; other kinds are ignored. The partial aggregates are mergeable, so
    they combine map-side and can also be folded batch by batch.
    """
    kind = F.lower(F.col("kind"))
    return (events.withColumn("_kind", kind).filter(F.col("_kind").isin(*EVENT_KINDS))
            .groupBy(*PAIR)
            .agg(F.count_if(F.col("_kind") == "sent").alias("sends"),
                 F.max(F.when(F.col("_kind") == "sent", F.col("ts"))).alias("last_sent_at"),
                 F.min(F.when(F.col("_kind") == "replied", F.col("ts"))).alias("first_replied_at"),
                 F.count_if(F.col("_kind") == "replied").alias("replies"),
                 F.count_if(F.col("_kind") == "bounced").alias("bounces"),
                 F.max_by(F.col("bounce_reason"),
                          F.when(F.col("_kind") == "bounced", F.struct("ts", "event_id"))
                          ).alias("bounce_reason")))


def member_state() -> dict[str, Column]:
    """touch_number and status from event totals (NULL totals mean no events)."""
    sends = F.coalesce(F.col("sends"), F.lit(0))
    status = (F.when(F.coalesce(F.col("bounces"), F.lit(0)) > 0, F.lit("bounced"))
              .when(F.coalesce(F.col("replies"), F.lit(0)) > 0, F.lit("replied"))
              .when(sends > 0, F.lit("sent")).otherwise(F.lit("pending")))
    return {"touch_number": F.greatest(sends, F.lit(1)).cast("int"), "status": status}


def apply_events(campaign_leads: DataFrame, totals: DataFrame) -> DataFrame:
    """Each enrolment with its folded touch number, status and times."""
    joined = enrolled_pairs(campaign_leads).join(totals, PAIR, "left")
    return joined.withColumns(member_state()).select(
        *PAIR, "touch_number", "status", "last_sent_at", "first_replied_at", "bounce_reason")


def apply_campaign_events(campaign_leads: DataFrame, events: DataFrame) -> DataFrame:
    """Fold delivery events into every enrolment; events of pairs not enrolled
    are ignored, and arrival order or lateness do not matter."""
    return apply_events(campaign_leads, event_totals(dedupe_events(events)))


def touch_schedule(campaigns: DataFrame, campaign_leads: DataFrame, start: dt.datetime) -> DataFrame:
    """Planned time of touch n of every enrolment: start + (n - 1) x interval days.

    Campaigns without a positive touch count or with no interval plan nothing.
    """
    plans = broadcast_if_small(
        campaigns.filter((F.col("touch_count") >= 1) & F.col("interval_days").isNotNull())
        .select("campaign_id", "touch_count", "interval_days"))
    pairs = campaign_leads.select(*PAIR).distinct()
    start_at = ntz(start)
    return (pairs.join(plans, "campaign_id")
            .select(*PAIR, "interval_days",
                    F.explode(F.sequence(F.lit(1), F.col("touch_count"))).alias("touch"))
            .select(*PAIR, "touch",
                    (start_at + F.make_dt_interval(
                        days=((F.col("touch") - 1) * F.col("interval_days")))).alias("planned_at")))


def due_touches(campaigns: DataFrame, members: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Members of active campaigns due for their next touch at ``as_of``.

    Pending members get touch 1; sent members get the next touch when touches
    remain and the interval since the last send has elapsed.
    """
    active = broadcast_if_small(campaigns.filter(F.col("status") == "active")
                                .select("campaign_id", "touch_count", "interval_days"))
    now = ntz(as_of)
    elapsed = (F.col("last_sent_at") + F.make_dt_interval(days=F.col("interval_days"))) <= now
    pending = F.col("status") == "pending"
    sent_due = ((F.col("status") == "sent") & (F.col("touch_number") < F.col("touch_count"))
                & F.coalesce(elapsed, F.lit(False)))
    return (members.join(active, "campaign_id")
            .filter(pending | F.coalesce(sent_due, F.lit(False)))
            .select(*PAIR, F.when(pending, F.lit(1)).otherwise(F.col("touch_number") + 1)
                    .cast("int").alias("next_touch")))


def campaign_funnel(campaigns: DataFrame, campaign_leads: DataFrame, members: DataFrame) -> DataFrame:
    """Per campaign: enrolled leads, members reached (a send), replied and bounced, reply rate."""
    enrolled = (campaign_leads.filter(F.col("lead_id").isNotNull())
                .groupBy("campaign_id").agg(F.count_distinct("lead_id").alias("enrolled")))
    outcomes = (members.groupBy("campaign_id")
                .agg(F.count_if(F.col("last_sent_at").isNotNull()).alias("sent"),
                     F.count_if(F.col("status") == "replied").alias("replied"),
                     F.count_if(F.col("status") == "bounced").alias("bounced")))
    out = (campaigns.select("campaign_id")
           .join(enrolled, "campaign_id", "left").join(outcomes, "campaign_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campaign_id", F.coalesce("enrolled", zero).alias("enrolled"),
        F.coalesce("sent", zero).alias("sent"), F.coalesce("replied", zero).alias("replied"),
        F.coalesce("bounced", zero).alias("bounced"),
        F.when(F.coalesce("sent", zero) > 0, F.col("replied") / F.col("sent")).alias("reply_rate"))


def enrol_leads(leads: DataFrame, campaigns: DataFrame, existing: DataFrame) -> DataFrame:
    """New enrolments: each lead in every campaign whose segment equals its
    sector exactly, or whose segment is NULL (every sector); pairs already in
    ``existing`` are left out, so enrolling twice adds nothing.

    ``leads`` holds (lead_id, sector). The NULL-segment rule becomes an
    equi-join: each lead also carries a stand-in key that matches exactly the
    NULL-segment campaigns, so no lead/campaign pairs are built and filtered.
    """
    targets = broadcast_if_small(campaigns.select(
        "campaign_id", F.coalesce(F.col("segment"), F.lit(ANY_SEGMENT)).alias("_match")))
    keys = leads.select("lead_id", F.explode(F.array(F.col("sector"), F.lit(ANY_SEGMENT))).alias("_match")) \
        .filter(F.col("_match").isNotNull())
    pairs = keys.join(targets, "_match").select(*PAIR).distinct()
    known = existing.filter(F.col("campaign_id").isNotNull() & F.col("lead_id").isNotNull()).select(*PAIR)
    return (pairs.join(known, PAIR, "left_anti")
            .select(*PAIR, F.lit(1).alias("touch_number"), F.lit("pending").alias("status")))


def fold_into_enrolments(campaign_leads: DataFrame, events: DataFrame) -> DataFrame:
    """Every ``campaign_leads`` row with its values folded from the events.

    Rows lacking a key stay as they are and skip the join.
    """
    keyed = F.col("campaign_id").isNotNull() & F.col("lead_id").isNotNull()
    totals = event_totals(dedupe_events(events)).withColumnRenamed("bounce_reason", "_reason")
    folded = campaign_leads.filter(keyed).join(totals, PAIR, "left").withColumns({
        **member_state(), "sent_at": F.col("last_sent_at"), "replied_at": F.col("first_replied_at"),
        "bounce_reason": F.col("_reason")})
    return folded.select(*campaign_leads.columns).unionByName(campaign_leads.filter(~keyed))


def touch_history(campaign_leads: DataFrame, events: DataFrame) -> DataFrame:
    """Every touch sent to an enrolled lead, numbered by its time, then its event id."""
    sent = dedupe_events(events).filter(F.lower("kind") == "sent")
    order = Window.partitionBy(*PAIR).orderBy("ts", "event_id")
    return (sent.join(enrolled_pairs(campaign_leads), PAIR, "left_semi")
            .select(*PAIR, F.row_number().over(order).alias("touch"), F.col("ts").alias("sent_at"), "event_id"))


def contacted_members(campaign_leads: DataFrame, events: DataFrame) -> DataFrame:
    """Enrolled pairs with a send: when it was first sent and whether the lead replied."""
    kind = F.lower("kind")
    return (dedupe_events(events).groupBy(*PAIR)
            .agg(F.min(F.when(kind == "sent", F.col("ts"))).alias("first_sent_at"),
                 F.coalesce(F.bool_or(kind == "replied"), F.lit(False)).alias("replied"))
            .filter(F.col("first_sent_at").isNotNull())
            .join(enrolled_pairs(campaign_leads), PAIR, "left_semi"))


def with_known_score(rows: DataFrame, scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct ``rows`` (lead_id, first_sent_at, ...) with ``columns`` of the latest
    score known at ``first_sent_at`` (NULL: of all) as the struct ``_score``."""
    known = scores.select(F.col("lead_id").alias("_lead"), F.struct("scored_at", "id").alias("_order"),
                          F.struct(*columns).alias("_values"))
    in_time = F.col("first_sent_at").isNull() | (F.col("_order.scored_at") <= F.col("first_sent_at"))
    return (rows.join(known, (F.col("lead_id") == F.col("_lead")) & in_time, "left")
            .groupBy(*rows.columns).agg(F.max_by("_values", "_order").alias("_score")))


def replies_by_score(campaign_leads: DataFrame, events: DataFrame, scores: DataFrame) -> DataFrame:
    """Contacted and replying members per model and tier of the score known at first contact."""
    at_contact = with_known_score(contacted_members(campaign_leads, events), scores, ("model_used", "tier"))
    return (at_contact.groupBy("_score.model_used", "_score.tier")
            .agg(F.count(F.lit(1)).alias("contacted"), F.count_if("replied").alias("replied"))
            .withColumn("reply_rate", F.col("replied") / F.col("contacted")))


# Values that a touch message may use, by the table that supplies them.
LEAD_VALUES = ("full_name", "first_name", "last_name", "email", "company", "role", "sector")
SCORE_VALUES = ("personalization_hook",)


def touch_messages(due: DataFrame, leads: DataFrame, scores: DataFrame, template: str) -> DataFrame:
    """The filled ``template`` of every due touch, or what its lead lacks for it.

    A lead's first row and its latest score supply the values. Without an
    address, or with an empty value for a placeholder, ``message`` is NULL and
    ``missing`` names what is lacking.
    """
    names = T.placeholders(template)
    unknown = set(names) - {*LEAD_VALUES, *SCORE_VALUES, "next_touch"}
    if unknown:
        raise ValueError(f"unknown placeholders: {sorted(unknown)}")
    wanted = due.select("lead_id").distinct()
    lead = (leads.join(wanted, "lead_id", "left_semi").groupBy("lead_id")
            .agg(F.min_by(F.struct(*LEAD_VALUES), "id").alias("_l")).select("lead_id", "_l.*"))
    score = (scores.join(wanted, "lead_id", "left_semi").groupBy("lead_id")
             .agg(F.max_by(F.struct(*SCORE_VALUES), F.struct("scored_at", "id")).alias("_s"))
             .select("lead_id", "_s.*"))
    rows = (due.join(lead, "lead_id", "left").join(score, "lead_id", "left")
            .withColumn("EMAIL_", T.clean_email(F.col("email"))))
    lacks = [F.when(~F.coalesce(F.contains("EMAIL_", F.lit("@")), F.lit(False)), F.lit("email"))]
    lacks += [F.when(F.coalesce(T.strip(F.col(n).cast("string")), F.lit("")) == "", F.lit(n)) for n in names]
    rows = rows.withColumn("missing", F.array_distinct(F.array_compact(F.array(*lacks))))
    return rows.select(*PAIR, "next_touch", F.col("EMAIL_").alias("EMAIL"),
                       F.when(F.size("missing") == 0, T.render(template)).alias("message"), "missing")
