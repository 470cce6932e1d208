"""Plain-Python statements of the payload rules, applied row by row to small tables.

These are the slow, obvious versions the Spark jobs are checked against.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)(Z|[+-][0-9]{2}:[0-9]{2})?")
REPORTERS = {"USA": 842}


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constant(token):
    raise ValueError(token)


def strict_json(text):
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=_reject_constant), True
    except ValueError:
        return None, False


def to_double(v, nan_text=True):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        if DECIMAL.fullmatch(v):
            return float(v)
        if nan_text and v == "NaN":
            return float("nan")
    return None


def to_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v) or abs(v) >= 2**31:
            return None
        return int(v)
    if isinstance(v, str) and INTEGER.fullmatch(v):
        n = int(v)
        return n if -2**31 <= n < 2**31 else None
    return None


def to_ts(v):
    if not isinstance(v, str):
        return None
    m = ISO.fullmatch(v)
    if not m:
        return None
    clock = m.group(2)
    if len(clock) == 5:
        clock += ":00"
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)} {clock}")
    except ValueError:
        return None
    zone = m.group(5)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


def text_of(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer() and abs(v) < 1e16:
        return repr(v)
    return str(v)


def param(key, name):
    for part in (key or "").split("&"):
        if part.startswith(name + "="):
            return part[len(name) + 1:]
    return None


def port_records(responses):
    out = []
    for r in responses:
        if r["source"] != "port_ops" or r["http_status"] != 200:
            continue
        body, ok = strict_json(r["body"])
        if not ok:
            continue
        items = list(enumerate(body)) if isinstance(body, list) else [(0, body)] if isinstance(body, dict) else []
        for pos, item in items:
            if isinstance(item, dict):
                out.append(dict(response_id=r["response_id"], request_date=r["request_date"],
                                port_id=param(r["request_key"], "port_id"), position=pos, record=item))
    return out


PORT_DOUBLES = ("teu_total", "avg_vessel_wait_hours", "terminal_dwell_days", "rail_dwell_days", "truck_turn_time_min")


def normalize_port(rec):
    r = rec["record"]
    if "port_name" in r:
        name = text_of(r["port_name"])
    elif "port" in r:
        name = text_of(r["port"])
    else:
        name = ""
    return (rec["request_date"], name, to_double(r.get("teu_total")), to_int(r.get("vessel_calls")),
            to_double(r.get("avg_vessel_wait_hours")), to_double(r.get("terminal_dwell_days")),
            to_double(r.get("rail_dwell_days")), to_double(r.get("truck_turn_time_min")),
            1 if "source_record_count" not in r else to_int(r["source_record_count"]),
            to_ts(r.get("source_min_ts")), to_ts(r.get("source_max_ts")))


def _integer_valued(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v) if float(v).is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def trade_records(responses, months, reporters=("USA",)):
    codes = {REPORTERS[x] for x in reporters if x in REPORTERS}
    out = []
    for r in responses:
        if r["source"] != "comtrade" or r["http_status"] != 200:
            continue
        if (r["request_date"].year, r["request_date"].month) not in months:
            continue
        m = re.fullmatch(r"reporter=([0-9]+)&flow=([^&]*)", r["request_key"] or "")
        if not m or int(m.group(1)) not in codes or m.group(2) not in ("M", "X"):
            continue
        body, ok = strict_json(r["body"])
        if not ok:
            continue
        data = body.get("data") if isinstance(body, dict) else body if isinstance(body, list) else None
        if not isinstance(data, list):
            continue
        for pos, item in enumerate(data):
            if isinstance(item, dict):
                out.append(dict(response_id=r["response_id"], reporter_m49=int(m.group(1)), flow_code=m.group(2),
                                position=pos, record=item))
    return out


def normalize_trade_row(r):
    y, mo = _integer_valued(r.get("refYear")), _integer_valued(r.get("refMonth"))
    period = y * 100 + mo if y is not None and mo is not None else _integer_valued(r.get("period"))
    if period is None:
        return None

    def measure(k):
        v = to_double(r.get(k), nan_text=False)
        return None if v is None or math.isnan(v) else v

    flow = r.get("flowCode")
    return (period, text_of(r.get("reporterISO")), text_of(r.get("partnerISO")),
            text_of(r.get("cmdCode")) if r.get("cmdCode") is not None else "",
            "import" if flow == "M" else "export", measure("primaryValue"), measure("netWgt"), measure("qty"),
            text_of(r.get("qtyUnitAbbr")) if r.get("qtyUnitAbbr") is not None else "")


def export_rows(lines, code_pos=26, tone_pos=34, country_pos=53, min_fields=55):
    widest = defaultdict(int)
    for ln in lines:
        widest[ln["file_name"]] = max(widest[ln["file_name"]], len(ln["line"].split("\t")))
    out = []
    for ln in lines:
        if widest[ln["file_name"]] < min_fields:
            continue
        f = ln["line"].split("\t")

        def at(i):
            return f[i] if i < len(f) else None
        code, country, tone = at(code_pos), at(country_pos), at(tone_pos)
        if code is None or code.strip() == "":
            code = ""
        elif len(code) == 1:
            code = "0" + code
        if country is not None and country.strip() == "":
            country = None
        tone_v = float(tone.strip()) if tone is not None and DECIMAL.fullmatch(tone.strip()) else None
        out.append((ln["file_name"], ln["file_date"], ln["line_no"], code, country, tone_v))
    return out


def aggregate(rows):
    groups = defaultdict(list)
    for _, day, _, code, country, tone in rows:
        if country is not None:
            groups[(day, country, code)].append(tone)
    out = []
    for (day, country, code), tones in groups.items():
        vals = [t for t in tones if t is not None]
        out.append((day, country, code, len(tones), sum(vals) / len(vals) if vals else None))
    return out


def weather(responses):
    obs = []
    for r in responses:
        if r["source"] != "noaa" or r["http_status"] != 200:
            continue
        body, ok = strict_json(r["body"])
        if not ok or not isinstance(body, dict):
            continue
        results = body.get("results")
        if not isinstance(results, list):
            continue
        for pos, item in enumerate(results):
            if isinstance(item, dict):
                obs.append((r["fetched_at"], r["response_id"], pos, r["request_date"],
                            param(r["request_key"], "station_id"), item))
    obs.sort(key=lambda o: (o[0], o[1], o[2]))
    rows = {}
    for _, _, _, day, tag, item in obs:
        key = (day, tag)
        if key not in rows:
            name = text_of(item["station_name"]) if "station_name" in item else tag
            rows[key] = [day, tag, name, None, None, None]
        value = to_double(item.get("value"))
        slot = {"TAVG": 3, "PRCP": 4, "AWND": 5}.get(item.get("datatype") if isinstance(item.get("datatype"), str) else None)
        if slot and value is not None:
            rows[key][slot] = value
    out = []
    for day, tag, name, t, p, w in rows.values():
        wv = 0.0 if w is None or math.isnan(w) else w
        pv = 0.0 if p is None or math.isnan(p) else p
        out.append((day, tag, name, t, p, w, wv > 15 or pv > 50))
    return out
