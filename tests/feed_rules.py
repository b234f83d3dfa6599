"""A plain-Python statement of the feed rules, used as a brute-force check
for the Spark feed operators on small inputs."""

from __future__ import annotations

import json
import re

EXTRA_KEYS = ["uid", "renting", "returning", "last_updated", "has_ebikes", "ebikes",
              "payment", "payment_terminal", "slots", "rental_uris"]


def is_text(x):
    return isinstance(x, str)


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def is_bool(x):
    return isinstance(x, bool)


def is_integral(x):
    if isinstance(x, bool):
        return False
    if isinstance(x, int):
        return -2**63 <= x < 2**63
    if isinstance(x, float):
        return x.is_integer()
    if isinstance(x, str):
        return re.fullmatch(r"[+-]?[0-9]+", x) is not None
    return False


def to_int(x):
    return int(x) if is_integral(x) else None


def text_list(x):
    return isinstance(x, list) and all(is_text(i) for i in x)


def location_ok(loc):
    return (isinstance(loc, dict) and is_text(loc.get("city")) and is_text(loc.get("country"))
            and is_num(loc.get("latitude")) and is_num(loc.get("longitude")))


def network_summary_ok(n):
    return (isinstance(n, dict) and is_text(n.get("id")) and is_text(n.get("name"))
            and is_text(n.get("href"))
            and (is_text(n.get("company")) or text_list(n.get("company")))
            and location_ok(n.get("location"))
            and (n.get("gbfs_href") is None or is_text(n.get("gbfs_href")))
            and (n.get("ebikes") is None or is_bool(n.get("ebikes"))))


def extra_ok(e):
    if e is None:
        return True
    if not isinstance(e, dict):
        return False
    rules = {"uid": is_text, "has_ebikes": is_bool, "payment-terminal": is_bool,
             "payment_terminal": is_bool, "payment": text_list,
             "rental_uris": lambda v: isinstance(v, dict)}
    for k in ("renting", "returning", "last_updated", "ebikes", "slots"):
        rules[k] = lambda v: is_integral(v) or is_text(v)
    return all(e.get(k) is None or ok(e[k]) for k, ok in rules.items())


def station_ok(s):
    return (isinstance(s, dict) and is_text(s.get("id")) and is_text(s.get("name"))
            and is_text(s.get("timestamp")) and is_num(s.get("latitude"))
            and is_num(s.get("longitude")) and is_integral(s.get("free_bikes"))
            and (s.get("empty_slots") is None or is_integral(s.get("empty_slots")))
            and extra_ok(s.get("extra")))


def vehicle_ok(v):
    return (isinstance(v, dict) and is_text(v.get("id")) and is_text(v.get("timestamp"))
            and is_num(v.get("latitude")) and is_num(v.get("longitude")))


def parse(payload):
    try:
        return json.loads(payload)
    except (ValueError, TypeError):
        return None


def document_ok(payload):
    doc = parse(payload)
    if not isinstance(doc, dict):
        return False
    n = doc.get("network")
    if not network_summary_ok(n):
        return False
    st = n.get("stations")
    if not isinstance(st, list) or not all(station_ok(s) for s in st):
        return False
    ve = n.get("vehicles")
    if ve is not None and (not isinstance(ve, list) or not all(vehicle_ok(v) for v in ve)):
        return False
    return True


def clean_clock(t):
    return t[:-1] if t.endswith("Z") and "+" in t else t


def extra_projection(e):
    if e is None:
        return None
    out = {k: e.get(k) for k in EXTRA_KEYS}
    pt = e.get("payment-terminal")
    out["payment_terminal"] = pt if pt is not None else e.get("payment_terminal")
    return out


def normalize(rows):
    """rows: iterable of (network_id, fetched_at, payload) -> reading tuples
    (extra as a parsed dict, for comparison by value)."""
    out = []
    for network_id, fetched_at, payload in set(rows):
        if not document_ok(payload):
            continue
        n = parse(payload)["network"]
        for s in n["stations"]:
            free = to_int(s["free_bikes"])
            empty = to_int(s.get("empty_slots")) if s.get("empty_slots") is not None else 0
            ex = s.get("extra")
            es = to_int(ex.get("slots")) if isinstance(ex, dict) and ex.get("slots") is not None else None
            out.append((s["id"], s["name"], float(s["latitude"]), float(s["longitude"]), free, empty,
                        es if es is not None else free + empty,
                        extra_projection(ex), clean_clock(s["timestamp"]), fetched_at,
                        n["location"]["city"], fetched_at.date()))
    return out
