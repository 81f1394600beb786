"""A plain-Python reading of landed lines, used as the brute-force reference in tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

PRICE_MARKERS = {"NaN", "N/A", "NULL", "null", "None", "nan", "NA"}
TIME_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?( UTC)?")


def split_csv(text: str):
    """Fields of a CSV line, or None when the quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            fields.append(text[i:j])
            if j == n:
                return fields
            i = j + 1


def _blank(v):
    return None if v == "" else v


def _digits(v):
    if v is None:
        return True, None
    if not v.isascii() or not v.isdigit():
        return False, None
    return True, int(v)


def parse_event(text: str):
    """(good, row) for one data line of an event file."""
    f = split_csv(text)
    if f is None or len(f) != 6:
        return False, None
    f = [_blank(x) for x in f]
    t = None
    if f[0] is not None:
        m = TIME_RE.fullmatch(f[0])
        if not m:
            return False, None
        try:
            frac = m.group(7) or ""
            micros = int((frac[1:] + "000000")[:6]) if frac else 0
            t = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)),
                            int(m.group(5)), int(m.group(6)), micros)
        except ValueError:
            return False, None
    ok_p, pid = _digits(f[2])
    ok_u, uid = _digits(f[4])
    price = None
    if f[3] is not None and f[3] not in PRICE_MARKERS:
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[3]):
            return False, None
        price = float(f[3])
    if not (ok_p and ok_u) or (pid is not None and pid >= 2**63) or (uid is not None and uid >= 2**63):
        return False, None
    return True, (t, f[1], pid, price, uid, f[5])


def parse_item(text: str):
    f = split_csv(text)
    if f is None or len(f) != 4:
        return False, None
    f = [_blank(x) for x in f]
    ok_p, pid = _digits(f[0])
    ok_c, cid = _digits(f[1])
    if not (ok_p and ok_c):
        return False, None
    return True, (pid, None if cid is None else Decimal(cid), f[2], f[3])


def judge(landing_rows, folder: str):
    """[(file_name, line_no, kind, row)] for the landed rows of ``folder``."""
    out = []
    for r in landing_rows:
        if r["folder"] != folder:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1:
            out.append((r["file_name"], r["line_no"], "header", None))
        elif text == "":
            out.append((r["file_name"], r["line_no"], "empty", None))
        else:
            ok, row = (parse_event if folder == "customer" else parse_item)(text)
            out.append((r["file_name"], r["line_no"], "good" if ok else "bad", row))
    return out
