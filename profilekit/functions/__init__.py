"""Column-level functions: names, addresses, digests, ages, domains, ids."""

from profilekit.functions.columns import (
    age_years,
    birth_date,
    email_domain,
    full_address,
    full_name,
    is_hex_digest,
    is_uuid,
    normalise_text_key,
    pseudonymize,
    recovered_uuid,
)

__all__ = [
    "age_years",
    "birth_date",
    "email_domain",
    "full_address",
    "full_name",
    "is_hex_digest",
    "is_uuid",
    "normalise_text_key",
    "pseudonymize",
    "recovered_uuid",
]
