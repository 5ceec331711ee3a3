"""A plain Python implementation of the trace rules, used only to check the Spark one.

It reads records on the driver, so it is for test-sized tables only.
"""

import datetime as dt
import json
import re

KINDS = [("app_request", "DeString", 0, "app", "req."), ("app_response", "responseToapp", 1, "app", "rep."),
         ("partner_request", "requestToMucfc", 2, "partner", "req."),
         ("partner_response", "respFromMucfc", 3, "partner", "rep.")]
CHILDREN = ["idCardInfo", "basicInfo", "emergRelativesInfo", "permanentAddress"]


def _reject_constant(name):
    raise ValueError(name)


def loads_object(text):
    """The pairs of `text` when it is exactly one JSON object, else None."""
    try:
        v = json.loads(text, object_pairs_hook=lambda pairs: pairs, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, list) else None


def _plain(v):
    if isinstance(v, list) and all(isinstance(p, tuple) for p in v):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _obj(v):
    return v if isinstance(v, list) and all(isinstance(p, tuple) for p in v) else None


def _get(pairs, key):
    out = None
    for k, v in pairs:
        if k == key:
            out = v
    return out


def _liftable(v):
    if _obj(v) is not None:
        return _obj(v)
    if isinstance(v, str):
        return loads_object(v)
    return None


def epoch_text(v):
    t = text_of(v)
    if t is None or not re.fullmatch(r"-?[0-9]{1,19}", t):
        return ""
    ms = int(t)
    if not -62135596800000 <= ms <= 253402300799999:
        return ""
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%d %H:%M:%S")


def frame(value, kind, marker):
    if kind == "app_request":
        pieces = value.split("=")
        if len(pieces) < 4 or pieces[3] == "" or len(pieces[1]) < 5:
            return None
        return pieces[3], pieces[1][1:len(pieces[1]) - 4]
    n = len(value)
    start = value.index(marker) + len(marker) + 1
    if n < 36 or n - 44 <= start:
        return None
    return value[-36:], value[start:n - 44]


def entries(kind, pairs):
    if kind == "app_request":
        args = _obj(_get(pairs, "args")) or []
        out = [("dateTime", epoch_text(_get(pairs, "timestamp"))), ("connector", text_of(_get(pairs, "call")))]
        out += [(k, text_of(v)) for k, v in (_obj(_get(args, "deviceInfo")) or [])]
        out += [(k, text_of(v)) for k, v in (_obj(_get(args, "body")) or [])]
    elif kind == "app_response":
        out = [(k, text_of(_get(pairs, k))) for k in ("cost", "returnCode", "returnMsg")]
        resp = _obj(_get(pairs, "response"))
        if resp is not None:
            for c in CHILDREN:
                lifted = _liftable(_get(resp, c))
                out += [(k, text_of(v)) for k, v in (lifted or [])]
            out += [(k, text_of(v)) for k, v in resp
                    if not (k in CHILDREN and _liftable(v) is not None) and k != "encryptedData"]
    elif kind == "partner_request":
        lifted = _liftable(_get(pairs, "bizContent"))
        out = [(k, text_of(v)) for k, v in (lifted or [])]
        out += [(k, text_of(v)) for k, v in pairs if not (k == "bizContent" and _liftable(v) is not None)]
    else:
        out = [(k, text_of(v)) for k, v in pairs if k not in ("encryptKey", "sign")]
    last = {}
    for k, v in out:
        if v is not None:
            last[k] = v
    return last


def trace(records):
    """(cells, rejects) of records given as (topic, partition, offset, value) tuples."""
    seen, cells, rejects = set(), set(), set()
    for topic, part, off, value in records:
        if (topic, part, off) in seen:
            continue
        seen.add((topic, part, off))
        if not (any(m in value for _, m, *_ in KINDS) and "flowNo" in value
                and "facePhoto" not in value and "backPhoto" not in value):
            continue
        for kind, marker, _, family, prefix in KINDS:
            if marker not in value:
                continue
            framed = frame(value, kind, marker)
            if framed is None:
                rejects.add((topic, part, off, kind, "bad_frame"))
                continue
            key, payload = framed
            if "=" in key:
                rejects.add((topic, part, off, kind, "bad_key"))
                continue
            pairs = loads_object(payload)
            if pairs is None:
                rejects.add((topic, part, off, kind, "bad_json"))
                continue
            for q, v in entries(kind, pairs).items():
                cells.add((topic, part, off, kind, key, family, prefix + q, v))
    return cells, rejects


def same_value(a, b):
    if a == b:
        return True
    try:
        return json.loads(a) == json.loads(b)
    except (ValueError, TypeError):
        return False
