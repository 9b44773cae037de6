"""Text clean-up of contact fields as native column expressions.

Spark's ``trim`` removes only the space character, and Java's ``\\D`` only
knows ASCII digits, so the expressions below use Unicode-aware classes:
white space is the Unicode ``White_Space`` property plus the information
separators U+001C..U+001F (what Python's ``str.strip`` removes), and digits
are every decimal digit (general category ``Nd``).
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: Unicode white space and
# the four information separators.
WHITE_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_OUTER_SPACE = rf"(?U)^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"


def strip(value: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(value, _OUTER_SPACE, "")


def has_white_space(value: Column) -> Column:
    return value.rlike(rf"(?U){WHITE_SPACE_CLASS}")


def clean_email(email: Column) -> Column:
    """CRM form of an address: stripped, then lower-cased by full Unicode rules."""
    return F.lower(strip(email))


def clean_first_name(first_name: Column) -> Column:
    """NULL becomes ''; stripped; case, accents and inner spaces kept."""
    return strip(F.coalesce(first_name, F.lit("")))


def clean_last_name(last_name: Column) -> Column:
    """As the first name, then upper-cased by full Unicode rules (ß -> SS)."""
    return F.upper(clean_first_name(last_name))


def normalize_phone(phone: Column) -> Column:
    """Phone in the 33-prefixed digit form, or '' when the rule does not apply.

    Only the decimal digits are kept. Ten digits starting with 0 become 33
    followed by the last nine; digits starting with 33 pass unchanged;
    anything else, NULL included, becomes ''.
    """
    digits = F.regexp_replace(F.coalesce(phone, F.lit("")), r"\P{Nd}", "")
    return (F.when((F.length(digits) == 10) & digits.startswith("0"),
                   F.concat(F.lit("33"), F.substring(digits, 2, 9)))
            .when(digits.startswith("33"), digits)
            .otherwise(F.lit("")))


def lower_email_domain(email: Column) -> Column:
    """Lower-case the part after the last '@'; the local part is unchanged."""
    domain = F.substring_index(email, "@", -1)
    local = F.left(email, F.length(email) - F.length(domain))
    return F.when(F.contains(email, F.lit("@")), F.concat(local, F.lower(domain))).otherwise(email)


def email_is_well_formed(email: Column) -> Column:
    """Exactly one '@', no white space, a non-empty local part and a domain of
    at least two non-empty dot-separated labels."""
    one_at = (F.length(email) - F.length(F.regexp_replace(email, "@", ""))) == 1
    local = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    return (one_at & ~has_white_space(email) & (F.length(local) > 0)
            & domain.rlike(r"^[^.]+(\.[^.]+)+$"))


def truncate(text: Column, limit: int) -> Column:
    """First ``limit`` characters (code points); NULL stays NULL."""
    return F.substring(text, 1, limit)


def placeholders(template: str) -> list[str]:
    """Names of the ``{name}`` placeholders of a template, in order, each once."""
    return list(dict.fromkeys(name for _, name, _, _ in Formatter().parse(template) if name is not None))


def render(template: str, values: dict[str, Column] | None = None) -> Column:
    """Fill each ``{name}`` of ``template`` from ``values``, or else from the
    column of that name, printing NULL as ``None``; ``{{`` and ``}}`` are braces.

    Values are copied literally, so braces and percent signs inside them are
    never interpreted.
    """
    pieces = [F.lit("")]
    for literal, name, _, _ in Formatter().parse(template):
        pieces.append(F.lit(literal))
        if name is not None:
            value = (values or {}).get(name, F.col(name))
            pieces.append(F.coalesce(value.cast("string"), F.lit("None")))
    return F.concat(*pieces)
