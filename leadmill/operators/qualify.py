"""Qualification of lead submissions over recorded service answers.

For every distinct submission: validate the payload, fill defaults, attach
the verification of its address, gate on deliverability, attach the
research text of its company and the decoded score, apply the table
integrity rules and derive the outcome. One plan covers the whole batch:

* submissions are de-duplicated by id and joined to the latest scoring
  answer per id; both sides are hash-partitioned on the id by their
  aggregates, so that join adds no shuffle;
* only valid rows are joined to verifications (by address) and only
  accepted rows to research (by company); rows that cannot match skip the
  join instead of piling up under a NULL key in one partition;
* lookups are broadcast only under a measured size; otherwise keys holding
  more than 1% of the rows (one company can hold a large share of all leads)
  are salted over several join partitions (see ``lookups.skew_safe_join``);
* the long research texts are joined last, so that no later shuffle moves them,
  and a shuffled join leaves the leads of a company side by side, which lets
  the written files hold the company's text about once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions import text as T
from leadmill.functions.json_values import settled
from leadmill.functions.keys import lead_key
from leadmill.operators import intake
from leadmill.operators.lookups import measure_lookups, skew_safe_join
from leadmill.operators.responses import (
    DEFAULT_CATCH_ALL_STATUSES, DEFAULT_THRESHOLD, decode_enrichment, decode_score_body,
    decode_verification, fallback_score_columns, latest,
)
from leadmill.sources.schemas import SCORE_KEYS, TEXT_SIZES

CONTEXT_CHARS = 600
DEFAULT_MODEL_LABEL = "recorded-scoring-model"
DEFAULT_PROVIDER_LABEL = "recorded-research-model"

# Research request: asks for the four topics about one company. The company
# text is inserted verbatim.
ENRICHMENT_TEMPLATE = (
    "Research the company \"{company}\" and report, as short factual notes: "
    "(1) an overview of what it does, (2) news from the last six months, "
    "(3) the technologies it is known to use, and (4) the main challenges it faces.")

# Scoring request: the lead line, the research context and the answer format.
SCORING_INSTRUCTIONS = (
    "\nResearch context: {context}\n\n"
    "Rate how promising this B2B lead is. Answer with one JSON object and nothing else, "
    "with exactly these keys: score, tier, fit_score, intent_score, timing_score "
    "(integers 0-100), rationale (two sentences) and personalization_hook "
    "(one concrete detail to open an outreach message with). "
    "Tier bands: A for a score of 80 or more, B for 50 to 79, C below 50.")

LEAD_LINE = "Name: {full_name} | Role: {role} | Company: {company} | Sector: {sector}"


def _size_ok(columns: dict[str, int]) -> Column:
    ok = F.lit(True)
    for name, limit in columns.items():
        ok = ok & F.coalesce(F.length(F.rtrim(F.col(name))) <= limit, F.lit(True))
    return ok


class Qualification:
    """Lazily built stages of one qualification run over a batch of submissions.

    ``submissions`` may hold redelivered copies; the response tables are the
    recorded answers. Every stage is a DataFrame; nothing runs until a caller
    acts on one.

    ``persist`` keeps the stages that several results share until ``release``;
    leave it off when only one stage is wanted. ``own_answers`` decodes only the
    answers to this batch's own requests, for batches far smaller than the
    answer tables. ``checked`` takes that stage from another run over the same
    submissions, whose payloads then aren't parsed again.
    """

    def __init__(self, submissions: DataFrame, verifier_responses: DataFrame,
                 enrichment_responses: DataFrame, scoring_responses: DataFrame,
                 threshold: int = DEFAULT_THRESHOLD,
                 catch_all_statuses: Sequence[str] = DEFAULT_CATCH_ALL_STATUSES,
                 reject_catch_all: bool = False, model_label: str = DEFAULT_MODEL_LABEL,
                 persist: bool = False, own_answers: bool = False, checked: DataFrame | None = None):
        self.raw_submissions = submissions
        self.verifier_responses = verifier_responses
        self.enrichment_responses = enrichment_responses
        self.scoring_responses = scoring_responses
        self.threshold = threshold
        self.catch_all_statuses = tuple(catch_all_statuses)
        self.reject_catch_all = reject_catch_all
        self.model_label = model_label
        self._persisted: list[DataFrame] = []
        self.persist = persist
        self.own_answers = own_answers
        if checked is not None:
            self.checked = checked

    # --- intake ----------------------------------------------------------
    @cached_property
    def submissions(self) -> DataFrame:
        return intake.dedupe_submissions(self.raw_submissions)

    @cached_property
    def checked(self) -> DataFrame:
        """Every distinct submission with ``valid`` and ``errors``.

        Kept: both the valid and the invalid branch read it.
        """
        return self._keep(intake.check_payloads(self.submissions).withColumn("valid", settled(F.col("valid"))))

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.persist:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        """Drop the persisted stages of this run."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def valid(self) -> DataFrame:
        """Valid submissions with lead fields after defaults and raw payload."""
        return intake.encode_raw_payload(self.checked.filter("valid"))

    @cached_property
    def invalid(self) -> DataFrame:
        return self.checked.filter(~F.col("valid"))

    def _answers(self, responses: DataFrame, key: str) -> DataFrame:
        if not self.own_answers:
            return responses
        asked, small = self._asked[key]
        return responses.join(F.broadcast(asked) if small else asked, key, "left_semi")

    @cached_property
    def _asked(self) -> dict[str, tuple[DataFrame, bool]]:
        """The request keys of this batch for each service, measured together (one job)."""
        valid = self.checked.filter("valid")
        return measure_lookups({key: valid.select(key).distinct() for key in ("email", "company", "submission_id")},
                               keep=self._persisted)

    def _attach(self, rows: DataFrame, name: str, key: str) -> DataFrame:
        """Left-join a lookup; without ``persist`` adaptive execution picks the join."""
        if not self.persist:
            return rows.join(self._lookups[name], key, "left")
        lookup, small = self._measured[name]
        return skew_safe_join(rows, lookup, key, "submission_id", small=small,
                              keys=self.checked.filter("valid").select(key))

    # --- verification ----------------------------------------------------
    @cached_property
    def verifications(self) -> DataFrame:
        return decode_verification(self._answers(self.verifier_responses, "email"), self.threshold,
                                   self.catch_all_statuses, self.reject_catch_all)

    @cached_property
    def _measured(self) -> dict[str, tuple[DataFrame, bool]]:
        """Both lookups persisted and measured together (one job); each with
        whether it is small enough to broadcast."""
        return measure_lookups(self._lookups, keep=self._persisted)

    @cached_property
    def _lookups(self) -> dict[str, DataFrame]:
        verification = self.verifications.select(
            "email", settled(F.col("deliverable")).alias("_v_deliverable"),
            F.col("hunter_score").alias("_v_score"), F.col("status").alias("_v_status"),
            F.col("is_catch_all").alias("_v_catch_all"),
            F.col("score_readable").alias("_v_readable"))
        research = self.research.select(
            "company", F.col("company_desc").alias("_r_desc"),
            F.col("raw_response").alias("_r_raw"), F.lit(True).alias("_r_found"))
        return {"verification": verification, "research": research}

    @cached_property
    def verified(self) -> DataFrame:
        """Valid submissions with the verification of their exact address.

        A missing answer counts as a failed call: (false, 0, 'unknown').
        """
        # ``raw_data`` holds the payload; the intake columns would only be copied along.
        rows = self.valid.drop("payload", "channel", "errors", "valid")
        joined = self._attach(rows, "verification", "email")
        answered = F.col("_v_deliverable").isNotNull()
        return joined.withColumns({
            "deliverable": F.coalesce("_v_deliverable", F.lit(False)),
            "hunter_score": F.coalesce("_v_score", F.lit(0)),
            "email_status": F.when(answered, F.col("_v_status")).otherwise(F.lit("unknown")),
            "is_catch_all": F.coalesce("_v_catch_all", F.lit(False)),
            "verification_answered": answered,
            "verification_readable": F.coalesce("_v_readable", F.lit(False)),
        }).drop("_v_deliverable", "_v_score", "_v_status", "_v_catch_all", "_v_readable")

    @cached_property
    def routed(self) -> DataFrame:
        """``route`` is 'accepted' for deliverable addresses, else 'rejected'.

        Kept: both routes read it.
        """
        return self._keep(self.verified.withColumns({
            "route": F.when(F.col("deliverable"), "accepted").otherwise("rejected"),
            "reason": F.when(~F.col("deliverable"), F.lit("email_invalid")),
        }))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.routed.filter("deliverable")

    @cached_property
    def rejected(self) -> DataFrame:
        return self.routed.filter(~F.col("deliverable"))

    # --- research --------------------------------------------------------
    @cached_property
    def research(self) -> DataFrame:
        return decode_enrichment(self._answers(self.enrichment_responses, "company"))

    def enrichment_requests(self) -> DataFrame:
        """One research request per distinct company text among accepted leads."""
        return (self.accepted.select("company").distinct()
                .withColumn("request", T.render(ENRICHMENT_TEMPLATE)))

    @cached_property
    def researched(self) -> DataFrame:
        """Accepted submissions with the research text of their exact company string.

        '' when the company was never researched; NULL when the recorded
        answer's content was null.
        """
        return self._with_research(self.accepted)

    def _with_research(self, accepted: DataFrame) -> DataFrame:
        joined = self._attach(accepted, "research", "company")
        found = F.coalesce("_r_found", F.lit(False))
        return joined.withColumns({
            "company_desc": F.when(found, F.col("_r_desc")).otherwise(F.lit("")),
            "raw_response": F.col("_r_raw"),
            "context": T.truncate(F.when(found, F.col("_r_desc")).otherwise(F.lit("")), CONTEXT_CHARS),
        }).drop("_r_desc", "_r_raw", "_r_found")

    def scoring_requests(self) -> DataFrame:
        """One scoring request per accepted lead: lead line, context, answer format.

        Without a context (the research text is NULL) the request is NULL.
        """
        request = F.when(F.col("context").isNotNull(), T.render(LEAD_LINE + SCORING_INSTRUCTIONS))
        return self.researched.select("submission_id", "context", request.alias("request"))

    # --- scoring ---------------------------------------------------------
    @cached_property
    def scored(self) -> DataFrame:
        """Accepted submissions with their decoded score.

        The fallback applies when no answer exists, which decodes like an unreadable
        one, and when the research text is NULL, since no request could be built from
        it. Answers are joined before they are decoded: a batch decodes only its own.
        """
        answers = latest(self._answers(self.scoring_responses, "submission_id"), "submission_id")
        answered = self.accepted.join(answers.select("submission_id", "body"), "submission_id", "left")
        joined = self._with_research(decode_score_body(answered).drop("body"))
        use_answer = F.col("company_desc").isNotNull()
        fallback = fallback_score_columns()
        cols = {k: F.when(use_answer, F.col(k)).otherwise(fallback[k]) for k in SCORE_KEYS}
        cols["scoring_failed"] = F.when(use_answer, F.col("failed")).otherwise(F.lit(True))
        cols["bad_value"] = F.when(use_answer, F.col("bad_value")).otherwise(F.lit(False))
        return joined.withColumns(cols).drop("failed", "context")

    # --- storage rules and outcome ---------------------------------------
    @cached_property
    def stored_flags(self) -> DataFrame:
        """Processed rows with ``stored``: integrity rules pass and no bad value.

        Kept: the outcome table and the wide table both read it.
        """
        not_null = F.col("full_name").isNotNull()
        domains = (F.coalesce(F.col("score").between(0, 100), F.lit(True))
                   & F.coalesce(F.col("tier").isin("A", "B", "C"), F.lit(True)))
        lead_sizes = {k: v for k, v in TEXT_SIZES["leads"].items()
                      if k in ("full_name", "email", "company", "role", "sector", "source")}
        sizes = _size_ok(lead_sizes) & _size_ok({"tier": TEXT_SIZES["scores"]["tier"]}) \
            & _size_ok({"email_status": TEXT_SIZES["validations"]["email_status"]}) \
            & F.lit(len(self.model_label) <= TEXT_SIZES["scores"]["model_used"])
        stored = not_null & domains & sizes & ~F.col("bad_value")
        return self._keep(self.scored.withColumns({
            "stored": stored,
            "lead_id": F.when(stored, lead_key(F.col("submission_id"))),
        }))

    @cached_property
    def wide(self) -> DataFrame:
        """Stored leads with verification, research and score in one row."""
        return self.stored_flags.filter("stored").select(
            "submission_id", "lead_id", "full_name", "email", "company", "role", "sector",
            "source", "raw_data", "hunter_score", "email_status", "is_catch_all", "deliverable",
            "company_desc", "raw_response", *SCORE_KEYS, "scoring_failed")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.outcome_rows()

    def outcome_rows(self, *carried: str) -> DataFrame:
        """One outcome per distinct submission, with the ``carried`` columns.

        'invalid' (reason 'invalid_payload'), 'rejected' (reason
        'email_invalid') or 'processed' with key, score, tier and whether the
        lead was stored.
        """
        nulls = {"lead_id": F.lit(None).cast("string"), "score": F.lit(None).cast("int"),
                 "tier": F.lit(None).cast("string"), "scoring_failed": F.lit(None).cast("boolean"),
                 "stored": F.lit(False)}
        invalid = self.invalid.select("submission_id", F.lit("invalid").alias("status"),
                                      F.lit("invalid_payload").alias("reason"),
                                      *[v.alias(k) for k, v in nulls.items()], *carried)
        rejected = self.rejected.select("submission_id", F.lit("rejected").alias("status"),
                                        F.lit("email_invalid").alias("reason"),
                                        *[v.alias(k) for k, v in nulls.items()], *carried)
        processed = self.stored_flags.select(
            "submission_id", F.lit("processed").alias("status"),
            F.lit(None).cast("string").alias("reason"), "lead_id", "score", "tier",
            "scoring_failed", "stored", *carried)
        return invalid.unionByName(rejected).unionByName(processed)

    def lead_outcomes(self) -> DataFrame:
        """The outcome record per valid submission: rejected, or processed with key, score, tier."""
        return (self.outcomes.filter(F.col("status") != "invalid")
                .select("submission_id", "status", "reason", "lead_id", "score", "tier"))
