"""Text cleaning as Column expressions.

All of these run inside the JVM (regular expressions, ``initcap``, array
higher-order functions) so they stay in whole-stage code generation or at
least in vectorised JVM evaluation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: the Unicode
# White_Space property (Java's \s under (?U)) plus the four ASCII
# information separators U+001C..U+001F.
WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = r"(?U)^" + WS + r"+|" + WS + r"+$"
_INNER_WS = r"(?U)" + WS + r"+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def collapse_whitespace(c) -> Column:
    """Trim, then turn every inner run of white space into one space."""
    return unicode_trim(F.regexp_replace(_col(c), _INNER_WS, " "))


def upper_trim(c) -> Column:
    """Upper-case, then trim; inner spaces stay."""
    return unicode_trim(F.upper(_col(c)))


def lower_trim(c) -> Column:
    """Lower-case, then trim; inner spaces stay."""
    return unicode_trim(F.lower(_col(c)))


def title_case(c) -> Column:
    """Capitalise each maximal run of letters and lower-case the rest of it.

    Any non-letter (hyphen, apostrophe, digit, space) starts a new run, so
    ``ana-lu d'avila 3rd`` becomes ``Ana-Lu D'Avila 3Rd``. The text is split
    into alternating letter and non-letter runs, ``initcap`` is applied to
    each run (a run has no spaces, so it only touches its first letter), and
    the runs are joined back. NULL stays NULL.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def trimmed_title(c) -> Column:
    """Trim Unicode white space, then title-case."""
    return title_case(unicode_trim(c))


def full_name(first, middle, last) -> Column:
    """Join three name parts with spaces (NULL as empty) and normalise white space.

    All three NULL gives the empty string.
    """
    joined = F.concat_ws(" ", F.coalesce(_col(first), F.lit("")),
                         F.coalesce(_col(middle), F.lit("")),
                         F.coalesce(_col(last), F.lit("")))
    return collapse_whitespace(joined)


def strip_parenthetical(c) -> Column:
    """Remove the span from the first '(' that has a later ')' through the last ')'.

    The white space directly before that '(' goes too, and the result is
    trimmed. ``A (x) B (y)`` gives ``A``. Without such a pair the text is only
    trimmed.
    """
    return unicode_trim(F.regexp_replace(_col(c), r"(?s)(?U)" + WS + r"*\(.*\)", ""))


def extract_parenthetical(c) -> Column:
    """Text between the first '(' that has a later ')' and the next ')'.

    ``A (x) B (y)`` gives ``x``, ``A ()`` gives ``''`` and text without a
    pair gives NULL, which ``regexp_extract`` alone cannot tell apart from
    an empty match.
    """
    return F.get(F.regexp_extract_all(_col(c), F.lit(r"(?s)\((.*?)\)"), 1), 0)


def is_json_object(value: str) -> Column:
    """Whether the text column ``value`` is exactly one JSON object, with any JSON white space around it.

    ``try_parse_json`` reads the first JSON value and ignores what follows it;
    wrapping the text in [ ] and counting elements rejects trailing content. An
    object that gives a field twice doesn't say which value holds, so it is rejected too.
    """
    bare = F.btrim(F.col(value), F.lit(" \t\r\n"))
    single = F.json_array_length(F.concat(F.lit("["), F.col(value), F.lit("]"))) == F.lit(1)
    return F.coalesce(F.try_parse_json(value).isNotNull() & bare.startswith("{") & bare.endswith("}") & single,
                      F.lit(False))
