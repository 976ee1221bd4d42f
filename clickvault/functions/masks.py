"""Partial masks for personal data.

Each mask maps a string to a partly hidden string and NULL to NULL.  They are
plain column expressions, so Spark evaluates them inside generated code; the
same definitions are also offered as SQL functions for SQL callers.  Values are
never trimmed or re-cased, and lengths count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(c: Column | str) -> Column:
    """First two characters of the local part, '***@', then the domain.

    The text is split at every '@': the domain is the second part, so
    'abc@x@y' gives 'ab***@x'.  Text without '@' gives NULL.
    """
    email = _col(c)
    local = F.substring_index(email, "@", 1)
    domain = F.get(F.split(email, "@", -1), 1)
    return F.when(
        email.contains("@"),
        F.concat(F.substring(local, 1, 2), F.lit("***@"), domain),
    )


def mask_credit_card(c: Column | str) -> Column:
    """'****-****-****-' and the last four characters (all, if fewer)."""
    return F.concat(F.lit("****-****-****-"), F.right(_col(c), F.lit(4)))


def mask_ip(c: Column | str) -> Column:
    """First and fourth '.'-separated parts around '.XXX.XXX.'; NULL if fewer than four parts."""
    parts = F.split(_col(c), r"\.", -1)
    return F.when(
        F.size(parts) >= 4,
        F.concat(F.get(parts, 0), F.lit(".XXX.XXX."), F.get(parts, 3)),
    )


def mask_name(c: Column | str) -> Column:
    """First character and '***'; an empty name gives '***'."""
    return F.concat(F.substring(_col(c), 1, 1), F.lit("***"))


def mask_user_id(c: Column | str) -> Column:
    """'USR_***' and the last two characters (the whole id if shorter)."""
    return F.concat(F.lit("USR_***"), F.right(_col(c), F.lit(2)))


# Which mask protects which column of the user dimension.
USER_MASK_POLICY = {
    "full_name": mask_name,
    "email": mask_email,
    "credit_card_num": mask_credit_card,
    "ip_address": mask_ip,
}

USER_COLUMNS = ("user_id", "full_name", "email", "credit_card_num", "ip_address")


def mask_users(users: DataFrame, policy: dict | None = None) -> DataFrame:
    """Apply the mask policy to a user dimension; ``user_id`` stays clear."""
    policy = USER_MASK_POLICY if policy is None else policy
    present = {c: fn(c) for c, fn in policy.items() if c in users.columns}
    return users.withColumns(present)


# SQL bodies of the same masks, for CREATE FUNCTION.  Each takes one STRING.
MASK_SQL_BODIES = {
    "mask_email": (
        "email",
        "CASE WHEN email IS NULL OR instr(email, '@') = 0 THEN NULL "
        "ELSE concat(substring(substring_index(email, '@', 1), 1, 2), '***@', "
        "get(split(email, '@', -1), 1)) END",
    ),
    "mask_credit_card": ("card", "concat('****-****-****-', right(card, 4))"),
    "mask_ip": (
        "ip",
        "CASE WHEN size(split(ip, '[.]', -1)) >= 4 THEN "
        "concat(get(split(ip, '[.]', -1), 0), '.XXX.XXX.', get(split(ip, '[.]', -1), 3)) END",
    ),
    "mask_name": ("name", "concat(substring(name, 1, 1), '***')"),
    "mask_user_id": ("user_id", "concat('USR_***', right(user_id, 2))"),
}


def register_mask_functions(spark: SparkSession) -> list[str]:
    """Register the five masks as session SQL functions; returns their names.

    SQL functions defined with ``RETURN`` are inlined by the optimizer, so a
    query calling them runs exactly like one using the column expressions.
    """
    for name, (arg, body) in MASK_SQL_BODIES.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arg} STRING) "
            f"RETURNS STRING RETURN {body}"
        )
    return list(MASK_SQL_BODIES)


def mask_failures(users: DataFrame) -> DataFrame:
    """Rows whose personal value is present but masks to NULL.

    Only email and ip_address masks can fail.  The raw value is never output,
    only its length in characters.
    """
    checks = [
        ("email", mask_email("email")),
        ("ip_address", mask_ip("ip_address")),
    ]
    parts = [
        users.filter(F.col(col).isNotNull() & masked.isNull()).select(
            "user_id",
            F.lit(col).alias("column_name"),
            F.length(col).cast("int").alias("raw_length"),
        )
        for col, masked in checks
    ]
    return parts[0].unionByName(parts[1])
