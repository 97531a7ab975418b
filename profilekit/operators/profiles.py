"""Curated and analytics projections of flat profiles, and the id checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.functions import age_years, email_domain, full_address, full_name, is_uuid, pseudonymize
from profilekit.schemas import CURATED_COLUMNS, PROFILE_KEY

# Leaves the curated projection reads.
CURATED_LEAVES = [
    "uuid", "gender", "nat", "title", "first", "last", "username", "email", "phone",
    "city", "state", "country", "dob_date", "registered_date",
]

# Leaves the analytics projection reads.
ANALYTICS_LEAVES = ["email", "nat", "country", "dob_age"]

DEFAULT_AS_OF = dt.date(2024, 6, 10)


def curate(profiles: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF, keep: Iterable[str] = ()) -> DataFrame:
    """The 17 curated columns of every profile, null and invalid ids included.

    Email and phone are replaced by their SHA-256 digests; age is computed
    from the birth date as of ``as_of``; registration and birth dates are kept
    as the unparsed text.
    """
    columns = {
        "id": F.col("uuid"),
        "gender": F.col("gender"),
        "nationality": F.col("nat"),
        "title": F.col("title"),
        "first": F.col("first"),
        "last": F.col("last"),
        "full_name": full_name("first", "last"),
        "username": F.col("username"),
        "email": pseudonymize("email"),
        "phone": pseudonymize("phone"),
        "full_address": full_address("city", "state", "country"),
        "age": age_years("dob_date", as_of),
        "inscription": F.col("registered_date"),
        "birthday": F.col("dob_date"),
        "city": F.col("city"),
        "country": F.col("country"),
        "state": F.col("state"),
    }
    return profiles.select(*PROFILE_KEY, *keep, *[columns[c].alias(c) for c in CURATED_COLUMNS])


def analytics_view(profiles: DataFrame, keep_email: bool = True, keep: Iterable[str] = ()) -> DataFrame:
    """Four plain fields per profile, as stored for the dashboards.

    ``keep_email=False`` stores only the email domain, which is all the
    reports need, instead of the plain address.
    """
    email = F.col("email") if keep_email else email_domain("email").alias("email_domain")
    return profiles.select(
        *PROFILE_KEY,
        *keep,
        email,
        F.col("nat").alias("nationality"),
        F.col("country"),
        F.col("dob_age").alias("age"),
    )


def id_rejects(profiles: DataFrame, id_col: str = "uuid") -> DataFrame:
    """Profiles whose id cannot key the curated table, with the reason."""
    reason = F.when(F.col(id_col).isNull(), F.lit("null_id")).when(~is_uuid(id_col), F.lit("not_uuid"))
    return (
        profiles.select(*PROFILE_KEY, F.col(id_col).alias("id"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def require_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is not null."""
    return df.filter(F.col(key).isNotNull())


def require_valid_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose id is a UUID, the id lower-cased so that case variants meet."""
    return df.filter(is_uuid(id_col)).withColumn(id_col, F.lower(F.col(id_col)))
