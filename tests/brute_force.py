"""Plain-Python versions of the rules, used as brute-force oracles in tests.

They follow the written rules record by record, with the standard json
module, and share no code with the library.
"""

from __future__ import annotations

import json
import re

FIELDS = ["first_name", "last_name", "gender", "address", "post_code", "email", "username", "dob",
          "registered_date", "phone", "picture"]
REQUIRED = ["username", "email", "first_name", "last_name", "registered_date"]
PATHS = {"first_name": "name.first", "last_name": "name.last", "gender": "gender",
         "post_code": "location.postcode", "email": "email", "username": "login.username", "dob": "dob.date",
         "registered_date": "registered.date", "phone": "phone", "picture": "picture.medium"}
EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", re.ASCII)
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z", re.S)
MISSING = object()


def get(o, path):
    for p in path.split("."):
        if not isinstance(o, dict) or p not in o:
            return MISSING
        o = o[p]
    return o


def as_text(x):
    if x is MISSING or x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def decode_message(value: bytes | None):
    """11 text fields of a message payload, or None when it is corrupt."""
    if value is None or len(value) == 0:
        return None
    try:
        o = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(o, dict):
        return None
    return {f: as_text(o.get(f, MISSING)) for f in FIELDS}


def blank(x):
    return x is None or x == ""


def stream_flags(o: dict) -> dict:
    return {
        "required_blank": sum(blank(o[f]) for f in REQUIRED),
        "email_ok": blank(o["email"]) or EMAIL.fullmatch(o["email"]) is not None,
        "date_ok": blank(o["registered_date"]) or DATE.fullmatch(o["registered_date"]) is not None,
        "gender_ok": blank(o["gender"]) or o["gender"] in ("male", "female", "other"),
        "length_ok": blank(o["username"]) or 3 <= len(o["username"]) <= 30,
    }


def stream_valid(o: dict) -> bool:
    f = stream_flags(o)
    return f["required_blank"] == 0 and f["email_ok"] and f["date_ok"] and f["gender_ok"] and f["length_ok"]


def page_records(body: str | None, status: int):
    """Result elements of a usable page, or None when the page is not usable."""
    if status != 200 or body is None:
        return None
    try:
        b = json.loads(body)
    except ValueError:
        return None
    if not isinstance(b, dict) or not isinstance(b.get("results"), list):
        return None
    return b["results"]


def flatten(e) -> tuple[dict, dict]:
    """(raw typed leaves, flat text) of one API result."""
    raw = {f: (get(e, PATHS[f]) if isinstance(e, dict) else MISSING) for f in PATHS}
    parts = [get(e, "location." + p) if isinstance(e, dict) else MISSING
             for p in ["street.number", "street.name", "city", "state", "country"]]
    addr = None
    if not any(p is MISSING or p is None for p in parts):
        t = [as_text(p) for p in parts]
        addr = f"{t[0]} {t[1]}, {t[2]}, {t[3]}, {t[4]}"
    raw["address"] = addr
    flat = {f: (addr if f == "address" else as_text(raw[f])) for f in FIELDS}
    return raw, flat


def falsy(v) -> bool:
    return v is MISSING or v is None or v == "" or v is False or v == [] or v == {} or (
        type(v) in (int, float) and v == 0)


def ingest_verdict(raw: dict) -> dict:
    req = not any(falsy(raw[f]) for f in REQUIRED)
    em = isinstance(raw["email"], str) and EMAIL.fullmatch(raw["email"]) is not None
    dt = isinstance(raw["registered_date"], str) and DATE.fullmatch(raw["registered_date"]) is not None

    def type_ok(f):
        v = raw[f]
        if f == "post_code":
            return isinstance(v, (str, int))
        return isinstance(v, str)

    bad = [f for f in FIELDS if not type_ok(f)]
    cv = {}
    if not (isinstance(raw["gender"], str) and raw["gender"] in ("male", "female", "other")):
        cv["gender"] = "Value must be one of: male, female, other"
    u = raw["username"]
    if isinstance(u, str) and len(u) < 3:
        cv["username"] = "Minimum length: 3"
    if isinstance(u, str) and len(u) > 30:
        cv["username"] = "Maximum length: 30"
    valid = req and em and dt and not bad and not cv
    return {"required_fields": req, "email_format": em, "date_format": dt, "invalid_data_types": bad or None,
            "constraint_violations": cv or None, "is_valid": valid}
