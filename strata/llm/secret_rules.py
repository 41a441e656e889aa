"""Patterns of credentials and the trigrams that a text must hold to match them."""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

# A character class or product of alternatives larger than this ends a literal run.
MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value_group`` must hold at least ``value_chars`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    value_chars: int = 0


# The first three kinds are the base set. A run of characters with a least
# length is written {n,}: it finds what a filter on the longest run would.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published token formats of common services, and credentials inside addresses.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s:@/]+:[^\s:@/]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _strings(items) -> set[str] | None:
    """Every lower-case string that ``items`` can match, or None if too many."""
    found = {""}
    for kind, arg in items:
        if kind is op.LITERAL:
            options = {chr(arg).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            options = {chr(c).lower() for _, c in arg}
        elif kind is op.SUBPATTERN:
            options = _strings(arg[3])
        elif kind is op.BRANCH:
            parts = [_strings(branch) for branch in arg[1]]
            options = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and arg[1] <= 1:
            options = _strings(arg[2])
            options = options if options is None or arg[0] else options | {""}
        elif kind is op.MAX_REPEAT and arg[0] == arg[1] <= 8:
            options = _strings(list(arg[2]) * arg[0])
        else:
            options = None
        if options is None or len(found) * len(options) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What any match of ``pattern`` implies about the lower-case text's trigrams.

    All clauses must hold; a clause holds if the text has every trigram of one
    of its alternatives. An empty list means that the pattern has no mandatory
    trigram and needs a full scan.
    """
    clauses, run = [], {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            clauses.append([{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(run)])

    for item in parser.parse(pattern):
        options = _strings([item])
        if options is not None and len(run) * len(options) <= MAX_STRINGS:
            run = {a + b for a in run for b in options}
        else:
            close()
            run = options or {""}
    close()
    return clauses
