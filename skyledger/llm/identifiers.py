"""Detect direct identifiers (PII): email addresses, IP addresses, card numbers and phone numbers.

Each kind is scanned independently for leftmost, non-overlapping matches, in linear time. A match
that fails validation is dropped, and no part of it is rescanned for that kind.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match that fails at the start of a run of local-part characters also fails later in that run.
_EMAIL_AT_RUN_START = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_IDENTIFIERS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "entity": pa.string(),
        }
    )
)


def _find_emails(text: str) -> Iterator[re.Match]:
    match = "@" in text and _EMAIL_AT_RUN_START.search(text)
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_RUN_START.search(
            text, match.end()
        )


def _normalise_ip_address(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return None if luhn_sum % 10 else digits


def _normalise_phone_number(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    return f"+{digits}" if 9 <= len(digits) <= 15 else None


# Maps each kind to a search function and a normaliser, which returns None for an invalid match.
_DETECTORS = {
    "email": (_find_emails, str.lower),
    "ip": (_IP.finditer, _normalise_ip_address),
    "card": (_CARD.finditer, _normalise_card_number),
    "phone": (_PHONE.finditer, _normalise_phone_number),
}
KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[tuple[str, int, int, str]]:
    """Return (kind, start, end, normalised value) per identifier, ordered by start, then kind."""
    spans = [
        (kind, *match.span(), entity)
        for kind, (search, normalise) in _DETECTORS.items()
        for match in search(text)
        if (entity := normalise(match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def identifiers(text: Column | str) -> Column:
    """Apply ``find_identifiers`` to a column, returning an array of structs.

    Offsets are in code points. A null text yields an empty array.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long, entity: string>>")
    def search(texts: pa.Array) -> pa.Array:
        spans_per_text = [[]] * len(texts)
        for i in np.flatnonzero(
            pc.match_substring_regex(texts, "[@0-9]").fill_null(False)
        ):
            spans_per_text[i] = find_identifiers(texts[i].as_py())
        return pa.array(spans_per_text, _IDENTIFIERS_TYPE)

    return search(text)
