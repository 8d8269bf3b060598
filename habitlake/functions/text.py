"""Message text rules and report text formatting, as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient number rules for the measured value (ASCII digits and white space).
# A token matching NOT_A_NUMBER is rejected; one matching DECIMAL_NUMBER is read
# after removing underscores; anything else counts as zero.
NOT_A_NUMBER = r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$"
DECIMAL_NUMBER = r"^\s*[+-]?((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)([eE][+-]?\d(_?\d)*)?\s*$"


def classify(text: Column, keywords: Sequence[str | tuple[str, str]]) -> Column:
    """Habit name of the first keyword (in rule order) that occurs in ``text``; NULL if none.

    A keyword is the habit's name, or a pair of keyword and habit name.

    Case-sensitive substring test on exact code points: rule order wins over
    position in the text.
    """
    expr = None
    for rule in keywords:
        keyword, habit = (rule, rule) if isinstance(rule, str) else rule
        hit = text.contains(F.lit(keyword))
        expr = F.when(hit, F.lit(habit)) if expr is None else expr.when(hit, F.lit(habit))
    return expr if expr is not None else F.lit(None).cast("string")


def mark_value(text: Column, mark: str) -> Column:
    """1 when the success mark occurs anywhere in the text, else 0."""
    return F.when(text.contains(F.lit(mark)), F.lit(1)).otherwise(F.lit(0))


def second_token(text: Column) -> Column:
    """Second piece of ``text`` split at every U+0020 space; NULL when there is no space."""
    return F.when(text.contains(" "), F.split_part(text, F.lit(" "), F.lit(2)))


def number_outcome(token: Column) -> Column:
    """'reject' (nan/inf), 'number' (a decimal literal) or 'zero' (anything else, NULL included)."""
    return (
        F.when(token.rlike(NOT_A_NUMBER), F.lit("reject"))
        .when(token.rlike(DECIMAL_NUMBER), F.lit("number"))
        .otherwise(F.lit("zero"))
    )


def lenient_number(token: Column, outcome: Column) -> Column:
    """The token read as a double for 'number', 0 for 'zero', NULL for 'reject'."""
    return (
        F.when(outcome == "number", F.regexp_replace(token, "_", "").try_cast("double"))
        .when(outcome == "zero", F.lit(0.0))
    )


def capitalize(name: Column) -> Column:
    """First character upper case, the rest lower case ('leer LIBROS' -> 'Leer libros')."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substr(name, F.lit(2))))


def html_escape(text: Column) -> Column:
    """Escape & < > " ' for HTML text and attribute values."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def is_mail_address(address: Column) -> Column:
    """One '@' with text before it, no white space, and a dot after the '@' that is neither first nor last."""
    return F.coalesce(address.rlike(r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"), F.lit(False))


def ratio_label(ratio: Column) -> Column:
    """Shortest decimal text of a two-decimal ratio with at least one fractional digit, plus '%'.

    12.50 -> '12.5%', 0.00 or NULL -> '0.0%', 150.00 -> '150.0%', 77.09 -> '77.09%'.
    This equals the shortest round-trip text of the ratio as a double.
    """
    text = F.coalesce(ratio.cast("decimal(20,2)").cast("string"), F.lit("0.00"))
    return F.concat(F.regexp_replace(text, "0$", ""), F.lit("%"))
