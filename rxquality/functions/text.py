"""String helpers shared by the curation, governance and audit jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``clean_text``: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim leading and trailing white space (not just spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_code(c) -> Column:
    """Trim white space and upper-case a code column; NULL stays NULL."""
    return F.upper(clean_text(c))


def is_blank(c) -> Column:
    """NULL, empty, or only white space."""
    col = _col(c)
    return col.isNull() | (F.length(clean_text(col)) == 0)


def not_blank(c) -> Column:
    return ~is_blank(c)


# Identifier patterns screened in free text.  Spark's regular expressions are
# Java's; ``(?U)`` makes \d, \s, \w and \b follow Unicode rules.
SSN_PATTERN = r"\b\d{3}-\d{2}-\d{4}\b"
MBI_PATTERN = r"\b1[A-Z0-9]{10}[A-Z]\b"
SLASH_DATE_PATTERN = r"\b\d{1,2}/\d{1,2}/\d{4}\b"
PHONE_PATTERN = r"\b\d{3}[-. ]\d{3}[-. ]\d{4}\b"
MEMBER_ID_PATTERN = r"\bMBR\d{8}\b"
MEMBER_ID_LABEL_PATTERN = r"member[_\s]id[:\s]+\S+"

# The three patterns reported by name, in reporting order.
PHI_PATTERNS = (SSN_PATTERN, MBI_PATTERN, SLASH_DATE_PATTERN)
PHI_ISSUE_PREFIX = "Potential PHI pattern detected: "
UNMASKED_MEMBER_ISSUE = "Potential unmasked member ID in response"


def unicode_re(pattern: str, ignore_case: bool = False) -> str:
    return ("(?iU)" if ignore_case else "(?U)") + pattern


def phi_issues(text) -> Column:
    """The identifier-pattern issues of a text column, in order (NULL is empty).

    One issue per reported pattern that matches anywhere; then an unmasked
    member-id issue when a labelled member id appears, unless the text holds a
    full member id or a masked ``MBR***`` anywhere.
    """
    t = F.coalesce(_col(text), F.lit(""))
    items = [F.when(t.rlike(unicode_re(p)), F.lit(PHI_ISSUE_PREFIX + p)) for p in PHI_PATTERNS]
    member_issue = F.when(
        ~t.rlike(unicode_re(MEMBER_ID_PATTERN))
        & t.rlike(unicode_re(MEMBER_ID_LABEL_PATTERN, ignore_case=True))
        & ~F.contains(t, F.lit("MBR***")),
        F.lit(UNMASKED_MEMBER_ISSUE))
    return F.filter(F.array(*items, member_issue), lambda x: x.isNotNull())


REDACTION_PATTERNS = (
    unicode_re(SSN_PATTERN),
    unicode_re(MBI_PATTERN),
    unicode_re(SLASH_DATE_PATTERN),
    unicode_re(PHONE_PATTERN),
    unicode_re(MEMBER_ID_PATTERN),
    unicode_re(MEMBER_ID_LABEL_PATTERN, ignore_case=True),
)
REDACTED = "[REDACTED]"


def redact(text) -> tuple[Column, Column]:
    """Replace every identifier match with ``[REDACTED]``, pattern by pattern.

    Returns (redacted text, number of matches replaced).  Each pattern runs on
    the output of the previous one, and its matches are counted on that same
    input.  NULL text gives NULL and 0.
    """
    current = _col(text)
    count = F.lit(0)
    for pattern in REDACTION_PATTERNS:
        count = count + F.coalesce(F.regexp_count(current, F.lit(pattern)), F.lit(0))
        current = F.regexp_replace(current, pattern, REDACTED)
    return current, count.cast("int")
