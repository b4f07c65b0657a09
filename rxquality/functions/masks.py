"""Role-based masks and keyed pseudonyms.

Masks are applied last, after every filter, join and count has used the real
ids: masked ids collide by design.  They shape extracts; they do not protect
files from anyone who can read them directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see member ids in full, and roles that also see payments and all rows.
FULL_ID_ROLES = ("CLINICAL", "ADMIN", "DATA_ENGINEER")
UNRESTRICTED_ROLES = ("ADMIN", "DATA_ENGINEER")
PARTIAL_ID_ROLES = ("ANALYST", "APP_USER")
AUDITOR_ROLE = "AUDITOR"


def mask_member_id(member_id, role: str) -> Column:
    """member_id as ``role`` may see it. Roles compare exactly."""
    c = F.col(member_id) if isinstance(member_id, str) else member_id
    if role in FULL_ID_ROLES:
        return c
    if role in PARTIAL_ID_ROLES:
        return F.concat(F.lit("MBR***"), F.right(c, F.lit(4)))
    if role == AUDITOR_ROLE:
        return F.lit("MBR-REDACTED")
    return F.lit("***MASKED***")


def mask_financial(amount, role: str) -> Column:
    """Payments are visible to unrestricted roles only; others get a typed NULL."""
    c = F.col(amount) if isinstance(amount, str) else amount
    if role in UNRESTRICTED_ROLES:
        return c
    return F.lit(None).cast("decimal(12,2)")


def member_token(member_id, key: str) -> Column:
    """Lower-case hex SHA-256 of ``key|member_id`` (UTF-8): a stable pseudonym."""
    c = F.col(member_id) if isinstance(member_id, str) else member_id
    return F.sha2(F.concat(F.lit(key + "|"), c), 256)


def suppress_small_cells(df, count_col: str, k: int = 11, mode: str = "drop",
                         blank_cols: list[str] | None = None):
    """Hide cells whose ``count_col`` is NULL or under ``k``.

    ``mode="drop"`` removes them; ``mode="blank"`` keeps the row, sets the
    listed columns (default: the count) to NULL and adds ``suppressed``.
    """
    small = F.col(count_col).isNull() | (F.col(count_col) < k)
    if mode == "drop":
        return df.filter(~small)
    if mode != "blank":
        raise ValueError("mode must be 'drop' or 'blank'")
    targets = blank_cols or [count_col]
    return df.select(*[F.when(~small, F.col(c)).alias(c) if c in targets else F.col(c)
                       for c in df.columns], small.alias("suppressed"))
