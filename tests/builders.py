"""Small inputs that tests build: messages, profiles and envelopes.

All names, emails, phones and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from profilekit.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def profile(uuid=None, first=None, last=None, nat=None, city=None, state=None, country=None, email=None,
            dob=None, age=None, phone=None, postcode=None, **extra) -> dict:
    p = {
        "gender": extra.pop("gender", "female"),
        "nat": nat,
        "name": {"title": "Ms", "first": first, "last": last},
        "location": {"street": {"number": 1, "name": "Main"}, "city": city, "state": state, "country": country,
                     "postcode": postcode, "coordinates": {"latitude": "1.0", "longitude": "2.0"}},
        "email": email,
        "login": {"uuid": uuid, "username": "u", "password": "p"},
        "dob": {"date": dob, "age": age},
        "registered": {"date": "2010-01-01T00:00:00.000Z", "age": 14},
        "phone": phone,
        "cell": "000",
    }
    p.update(extra)
    return p


def envelope(*profiles) -> str:
    return json.dumps({"results": list(profiles), "info": {"seed": "x"}})


def messages_df(spark, rows):
    """rows: (key, value_text, partition, offset, timestamp) tuples."""
    data = [
        (None if k is None else k.encode(), None if v is None else v.encode("utf-8"), "profiles.raw", p, o, ts)
        for k, v, p, o, ts in rows
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def write_messages(spark, rows, path):
    messages_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
