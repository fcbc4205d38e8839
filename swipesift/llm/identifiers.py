"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

The patterns match only from the start of a character run and use possessive quantifiers to avoid
backtracking. This does not change the matches, but keeps matching time linear and prevents stack
overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from swipesift.llm.arrays import let
from swipesift.llm.spans import locate

# Every identifier contains a match for this pattern, while most texts do not.
IDENTIFIER_PREFILTER = r"@|\+[0-9]|[0-9][ .-]?[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, idx_from_right: Column) -> Column:
        weighted = digit.cast("int") * (idx_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        weighted_digits = transform(split(reverse(digits), ""), apply_luhn_weight)
        checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid)


@dataclass(frozen=True)
class Detector:
    """Finds matches of ``pattern`` and validates them with ``accepts``.

    Substrings of a rejected match are not retried.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull

    def spans(self, text: Column) -> Column:
        """Return the spans of valid matches in ``text``, each tagged with ``kind``."""
        valid_spans = F.filter(
            locate(text, self.pattern), lambda span: self.accepts(span["value"])
        )
        return transform(
            valid_spans, lambda span: span.withField("kind", lit(self.kind))
        )


DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: length(_extract_digits(v)).between(9, 15),
    ),
)
