"""Small hand-built topic records and clicks for unit tests.

Every email, name, phone and record below is made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

from strideflow import schemas

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def profile(email=None, birth="1950-04-03", name="Test Person", phone="5550001111", **extra) -> str:
    doc = {"customerName": name, "email": email, "phone": phone, "birthDay": birth}
    doc.update(extra)
    return json.dumps({k: v for k, v in doc.items() if v is not None or k in extra}, separators=(",", ":"))


def envelope(members, set_name="Customer", scores=None, key=None, array="zSetEntries", score_field="score") -> str:
    scores = scores or [0.0] * len(members)
    entries = [{"element": m, score_field: s} for m, s in zip(members, scores)]
    doc = {"key": key if key is not None else b64(set_name), "existType": "NONE", "ch": False, "incr": False,
           array: entries}
    return json.dumps(doc, separators=(",", ":"))


def record(value, offset, ts=None, partition=0, key=None, topic="redis-server"):
    raw = None if value is None else bytearray(value.encode() if isinstance(value, str) else value)
    k = None if key is None else bytearray(key.encode())
    return (k, raw, topic, partition, offset, ts or T0 + dt.timedelta(seconds=offset), 0)


def records_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def risk_value(customer, score, date="2026-03-02T12:00:00.000Z", **extra) -> str:
    doc = {"customer": customer, "score": score, "riskDate": date}
    doc.update(extra)
    return json.dumps(doc, separators=(",", ":"))


def clicks_df(spark, rows):
    """rows: (event_id, customer, assessment_id, seconds after T0, received delay seconds)."""
    data = [(e, c, a, None if s is None else T0 + dt.timedelta(seconds=s),
             (T0 + dt.timedelta(seconds=(s or 0) + d))) for e, c, a, s, d in rows]
    return spark.createDataFrame(data, schemas.STEP_EVENT)
