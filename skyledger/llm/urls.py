"""URL parsing and manual allow/block rules for hosts and paths."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, struct, when

from skyledger.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow/block rule matching a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path without query or fragment; empty if the URL is null or has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching ``rule`` (host + path) and its ``verdict``, or null.

    Ties are broken by the longer host, then by order in ``rules``.
    """
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host)))
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
