"""A row-by-row Python statement of the qualification rules, for tests.

It reads small tables into memory and applies each rule with the standard
``json`` module, so the Spark jobs can be checked against an independent,
brute-force version on the small and odd test tables.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FAILED = (0, "C", 0, 0, 0, "Scoring failed", "")
SCORE_KEYS = ["score", "tier", "fit_score", "intent_score", "timing_score", "rationale",
              "personalization_hook"]
# Unicode white space plus the information separators U+001C..U+001F.
WS = {chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                       *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]}


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def strict_object(text):
    """The dict when ``text`` is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_no_constants, object_pairs_hook=_no_duplicates)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def half_away(v) -> int:
    return int(Decimal(str(v)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def email_ok(email: str) -> bool:
    if email.count("@") != 1 or any(c in WS for c in email):
        return False
    local, domain = email.split("@")
    labels = domain.split(".")
    return bool(local) and len(labels) >= 2 and all(labels)


def payload_errors(payload) -> list[str]:
    obj = strict_object(payload)
    if obj is None:
        return ["not_json"]
    errors = []
    for key in ("full_name", "email", "company", "role"):
        value = obj.get(key)
        bad = not isinstance(value, str)
        if key == "email" and not bad:
            bad = not email_ok(value)
        if bad:
            errors.append(key)
    for key in ("sector", "source"):
        if key in obj and obj[key] is not None and not isinstance(obj[key], str):
            errors.append(key)
    return errors


def lower_domain(email: str) -> str:
    local, _, domain = email.partition("@")
    return f"{local}@{domain.lower()}"


def latest_by(records: list[dict], key: str) -> dict:
    best = {}
    for r in records:
        k = r[key]
        order = (r["fetched_at"], r["response_id"])
        if k not in best or order > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def decode_verification(body, threshold=70):
    obj = strict_object(body)
    if obj is None:
        return (False, 0, "unknown")
    data = obj.get("data", {})
    if not isinstance(data, dict):
        return (False, 0, "unknown")
    if "score" in data and not is_number(data["score"]):
        return (False, 0, "unknown")
    score = data.get("score", 0)
    status = data.get("status", "unknown")
    if status is not None and not isinstance(status, str):
        status = json.dumps(status)
    return (score >= threshold, half_away(score), status)


def decode_research(body):
    obj = strict_object(body)
    try:
        content = obj["choices"][0]["message"]["content"]
    except (TypeError, KeyError, IndexError):
        return ""
    if content is None:
        return None
    return content if isinstance(content, str) else ""


def _int_value(v):
    if v is None:
        return None, False
    if is_number(v):
        n = half_away(v)
        return (n, False) if -2**31 <= n < 2**31 else (None, True)
    if isinstance(v, str):
        s = v.strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", s) and len(s) <= 12 and -2**31 <= int(s) < 2**31:
            return int(s), False
    return None, True


def _text_value(v):
    if v is None:
        return None, False
    if isinstance(v, str):
        return v, False
    if is_number(v) or isinstance(v, bool):
        return json.dumps(v), False
    return None, True


def decode_score(body):
    """(values, failed, bad_value) of one scoring answer."""
    obj = strict_object(body)
    if obj is None or sorted(obj) != sorted(SCORE_KEYS):
        return FAILED, True, False
    values, bad = [], False
    for key in SCORE_KEYS:
        value, b = (_int_value if key in ("score", "fit_score", "intent_score", "timing_score")
                    else _text_value)(obj[key])
        values.append(value)
        bad = bad or b
    return tuple(values), False, bad


def qualify(tables_dir: str) -> dict[int, dict]:
    """Outcome per distinct submission_id, by the rules of the batch job."""
    subs = {}
    for r in rows(tables_dir, "submissions"):
        subs.setdefault(r["submission_id"], r)
    verifier = {k: decode_verification(v["body"])
                for k, v in latest_by(rows(tables_dir, "verifier_responses"), "email").items()}
    research = {k: decode_research(v["body"])
                for k, v in latest_by(rows(tables_dir, "enrichment_responses"), "company").items()}
    scoring = {k: decode_score(v["body"])
               for k, v in latest_by(rows(tables_dir, "scoring_responses"), "submission_id").items()}
    out = {}
    for sid, r in subs.items():
        if payload_errors(r["payload"]):
            out[sid] = dict(status="invalid", reason="invalid_payload", score=None, tier=None,
                            scoring_failed=None, stored=False)
            continue
        obj = strict_object(r["payload"])
        email = lower_domain(obj["email"])
        deliverable, _, _ = verifier.get(email, (False, 0, "unknown"))
        if not deliverable:
            out[sid] = dict(status="rejected", reason="email_invalid", score=None, tier=None,
                            scoring_failed=None, stored=False)
            continue
        desc = research.get(obj["company"], "")
        if sid in scoring and desc is not None:
            values, failed, bad = scoring[sid]
        else:
            values, failed, bad = FAILED, True, False
        score, tier = values[0], values[1]
        fields = {"full_name": obj["full_name"], "email": email, "company": obj["company"],
                  "role": obj["role"], "sector": obj.get("sector", ""),
                  "source": obj.get("source", "webhook")}
        limits = {"full_name": 255, "email": 255, "company": 255, "role": 255,
                  "sector": 100, "source": 100}
        sizes_ok = all(v is None or len(v.rstrip(" ")) <= limits[k] for k, v in fields.items()) \
            and (tier is None or len(tier.rstrip(" ")) <= 1)
        domains_ok = (score is None or 0 <= score <= 100) and (tier is None or tier in ("A", "B", "C"))
        out[sid] = dict(status="processed", reason=None, score=score, tier=tier,
                        scoring_failed=failed, stored=bool(sizes_ok and domains_ok and not bad))
    return out
