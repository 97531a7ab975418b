"""Schemas of the message log, the profile envelope and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw message log: the columns a Kafka source yields, as stored at rest.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

_S = T.StringType
_I = T.IntegerType


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# One profile as declared by the ingest job. Undeclared JSON fields are
# ignored on read; postcode is text so that "0123" and "AB1 2CD" survive.
PROFILE_SCHEMA = _struct(
    ("gender", _S()),
    ("nat", _S()),
    ("name", _struct(("title", _S()), ("first", _S()), ("last", _S()))),
    (
        "location",
        _struct(
            ("street", _struct(("number", _I()), ("name", _S()))),
            ("city", _S()),
            ("state", _S()),
            ("country", _S()),
            ("postcode", _S()),
            ("coordinates", _struct(("latitude", _S()), ("longitude", _S()))),
        ),
    ),
    ("email", _S()),
    ("login", _struct(("uuid", _S()), ("username", _S()), ("password", _S()))),
    ("dob", _struct(("date", _S()), ("age", _I()))),
    ("registered", _struct(("date", _S()), ("age", _I()))),
    ("phone", _S()),
    ("cell", _S()),
)

# Flat name -> nested path of the 23 profile leaves, in declaration order.
PROFILE_LEAVES: dict[str, str] = {
    "gender": "gender",
    "nat": "nat",
    "title": "name.title",
    "first": "name.first",
    "last": "name.last",
    "street_number": "location.street.number",
    "street_name": "location.street.name",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "email": "email",
    "uuid": "login.uuid",
    "username": "login.username",
    "password": "login.password",
    "dob_date": "dob.date",
    "dob_age": "dob.age",
    "registered_date": "registered.date",
    "registered_age": "registered.age",
    "phone": "phone",
    "cell": "cell",
}

# Position of a document and of a profile within the log.
DOCUMENT_KEY = ["partition", "offset", "line_no"]
PROFILE_KEY = ["partition", "offset", "line_no", "position"]

# The curated profile, in stored column order.
CURATED_COLUMNS = [
    "id",
    "gender",
    "nationality",
    "title",
    "first",
    "last",
    "full_name",
    "username",
    "email",
    "phone",
    "full_address",
    "age",
    "inscription",
    "birthday",
    "city",
    "country",
    "state",
]

CURATED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "age" else T.StringType()) for c in CURATED_COLUMNS]
)

ANALYTICS_COLUMNS = ["email", "nationality", "country", "age"]

PROFILE_DOCS_SCHEMA = _struct(
    ("doc_oid", _S()), ("email", _S()), ("nationality", _S()), ("country", _S()), ("age", _I())
)
