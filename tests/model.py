"""A brute-force model of the tracker in plain Python, used to check the
Spark plans row by row. It decodes JSON with the standard library, walks
events one at a time and keeps its state in dictionaries.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

INT = re.compile(r"[+-]?[0-9]+\Z")
WS = " \t\n\r"
I64 = (-(2 ** 63), 2 ** 63 - 1)
I32 = (-(2 ** 31), 2 ** 31 - 1)


class Bad(Exception):
    pass


def _no_dupes(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise Bad("duplicate key")
        out[k] = v
    return out


def _reject_constant(name):
    raise Bad(name)


_decoder = json.JSONDecoder(object_pairs_hook=_no_dupes, parse_constant=_reject_constant)


def parse(text):
    """First JSON value of ``text`` (trailing text ignored); raises Bad."""
    try:
        value, _ = _decoder.raw_decode(text.lstrip(WS))
    except (ValueError, Bad, RecursionError) as e:
        raise Bad(str(e))
    return value


def strict_int(s, bounds=I64):
    if not isinstance(s, str) or not INT.match(s):
        return None
    v = int(s)
    return v if bounds[0] <= v <= bounds[1] else None


def absent(d, k):
    return k not in d or d[k] is None


def decode_frame(value: str):
    """(reason, character_id, event_name, world_id, event_time_text)."""
    try:
        v = parse(value)
    except Bad:
        return ("bad_json", None, None, None, None)
    if not isinstance(v, dict):
        return ("bad_type", None, None, None, None)
    if absent(v, "payload"):
        return (None, 0, "", 0, None)
    p = v["payload"]
    if not isinstance(p, dict):
        return ("bad_type", None, None, None, None)
    for f in ("character_id", "event_name", "timestamp", "world_id"):
        if not absent(p, f) and not isinstance(p[f], str):
            return ("bad_type", None, None, None, None)
    cid = None if absent(p, "character_id") else strict_int(p["character_id"])
    if cid is None:
        return ("bad_character_id", None, None, None, None)
    wid = None if absent(p, "world_id") else strict_int(p["world_id"])
    if wid is None:
        return ("bad_world_id", None, None, None, None)
    name = "" if absent(p, "event_name") else p["event_name"]
    stamp = None if absent(p, "timestamp") else p["timestamp"]
    return (None, cid, name, wid, stamp)


def decode_frames(rows):
    """rows: iterable of (seq, received_at, value) -> dict seq -> decoded tuple + received_at."""
    out = {}
    for seq, at, value in rows:
        out[seq] = (at,) + decode_frame(value)
    return out


def valid_events(decoded):
    """Sorted list of (seq, received_at, character_id, event_name, world_id, event_time_text)."""
    ev = []
    for seq, (at, reason, cid, name, wid, stamp) in decoded.items():
        if reason is None and cid != 0:
            ev.append((seq, at, cid, name, wid, stamp))
    return sorted(ev)


def presence_fold(events, online=None):
    """Apply login/logout events in seq order to a set."""
    online = set(online or ())
    for seq, at, cid, name, wid, stamp in sorted(events):
        if name == "PlayerLogin":
            online.add(cid)
        elif name == "PlayerLogout":
            online.discard(cid)
    return online


def sessions(events):
    """(character_id, start_seq, started_at, ended_at) in seq order per character."""
    state = {}
    out = []
    for seq, at, cid, name, wid, stamp in sorted(events):
        if name == "PlayerLogin" and cid not in state:
            state[cid] = (seq, at)
        elif name == "PlayerLogout" and cid in state:
            s, a = state.pop(cid)
            out.append((cid, s, a, at))
    for cid, (s, a) in state.items():
        out.append((cid, s, a, None))
    return out


# ---------------------------------------------------------------- profiles

OUTFIT_TEXT = ("alias", "alias_lower", "name", "name_lower")
OUTFIT_NUM = ("leader_character_id", "member_count", "outfit_id", "outfit_id_merged", "time_created")


def decode_character(rec):
    """(status, character_id, faction_id, world_id, name)."""
    err = ("error", None, None, None, None)
    if not isinstance(rec, dict):
        return err
    for f in ("character_id", "faction_id", "world_id"):
        if not absent(rec, f) and not isinstance(rec[f], str):
            return err
    cid = strict_int(rec.get("character_id"))
    fid = strict_int(rec.get("faction_id"), I32)
    if cid is None or fid is None:
        return err
    w = None if absent(rec, "world_id") else rec["world_id"]
    no_world = w is None or w == ""
    wid = None if no_world else strict_int(w, I32)
    if not no_world and wid is None:
        return err
    if not absent(rec, "name") and not isinstance(rec["name"], dict):
        return err
    name = rec.get("name")
    first = ""
    if isinstance(name, dict) and not absent(name, "first"):
        if not isinstance(name["first"], str):
            return err
        first = name["first"]
    if no_world:
        return ("no_world", cid, fid, 0, "")
    return ("ok", cid, fid, wid, first)


def decode_outfit(rec):
    """(status, outfit_id, merged_id, leader_id, member_count, alias, name, time_created_seconds)."""
    err = ("error",) + (None,) * 7
    o = rec.get("outfit") if isinstance(rec, dict) else None
    if o is None:
        return ("absent", 0, 0, 0, 0, "", "", None)
    if not isinstance(o, dict):
        return err
    for f in OUTFIT_TEXT + OUTFIT_NUM:
        if not absent(o, f) and not isinstance(o[f], str):
            return err
    texts = tuple("" if absent(o, f) else o[f] for f in ("alias", "name"))
    leader = None if absent(o, "leader_character_id") else o["leader_character_id"]
    if leader is None or leader == "":
        return ("no_leader", 0, 0, 0, 0) + texts + (None,)
    nums = {f: strict_int(None if absent(o, f) else o[f]) for f in OUTFIT_NUM}
    if any(v is None for v in nums.values()):
        return err
    return ("ok", nums["outfit_id"], nums["outfit_id_merged"], nums["leader_character_id"],
            nums["member_count"]) + texts + (nums["time_created"],)


def body_records(body):
    """(body_error, records or None)."""
    try:
        v = parse(body)
    except Bad:
        return "body", None
    if not isinstance(v, dict):
        return "body", None
    ret = None if absent(v, "returned") else v["returned"]
    if ret is not None and (isinstance(ret, bool) or not isinstance(ret, (int, float))):
        return "returned", v.get("character_list") if isinstance(v.get("character_list"), list) else None
    cl = None if absent(v, "character_list") else v["character_list"]
    if cl is not None and not isinstance(cl, list):
        return "character_list", None
    return None, cl


def normalize(responses):
    """responses: iterable of (response_seq, fetched_at, body). Returns (records, usable map).

    records: list of dicts for records of usable responses, in (response_seq, pos) order.
    """
    seen = {}
    for rseq, at, body in responses:
        seen[rseq] = (at, body)
    records, usable = [], {}
    for rseq in sorted(seen):
        at, body = seen[rseq]
        err, recs = body_records(body)
        recs = recs or []
        decoded = [(decode_character(r), decode_outfit(r)) for r in recs]
        ok = err is None and all(c[0] != "error" and o[0] != "error" for c, o in decoded)
        usable[rseq] = ok
        if not ok:
            continue
        for pos, (c, o) in enumerate(decoded):
            records.append(dict(response_seq=rseq, pos=pos, fetched_at=at, character_id=c[1], name=c[4],
                                faction_id=c[2], world_id=c[3], outfit_id=o[1], outfit_alias=o[5],
                                outfit_name=o[6], outfit_merged_id=o[2], leader_id=o[3], member_count=o[4]))
    return records, usable


def upsert_first(current: dict, records, key, fields):
    out = dict(current)
    for r in records:
        k = r[key]
        if k not in out:
            out[k] = tuple(r[f] for f in fields)
    return out


def upsert_last(current: dict, records, key, fields):
    out = dict(current)
    for r in records:
        out[r[key]] = tuple(r[f] for f in fields)
    return out


def utc(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def refresh_schedule(times, ttl=timedelta(hours=48)):
    out = []
    last = None
    for t in sorted(times):
        if last is None or t >= last + ttl:
            out.append(t)
            last = t
    return out
