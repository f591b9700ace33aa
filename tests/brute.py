"""Plain-Python statements of the log-format rules, used to check the Spark expressions."""

from __future__ import annotations

import re

FIELD, BAG, MAP, KV = "\x01", "\x02", "\x03", "\x04"


class Malformed(ValueError):
    pass


def parts(text: str, sep: str) -> list[str]:
    """Split with trailing empty parts dropped; ``""`` has no parts."""
    p = text.split(sep)
    while p and p[-1] == "":
        p.pop()
    return p


def decode_map(text: str | None) -> dict[str, str]:
    m: dict[str, str] = {}
    for entry in parts(text or "", MAP):
        kv = parts(entry, KV)
        if len(kv) < 2:
            raise Malformed(entry)
        m[kv[0]] = kv[1]
    return m


def decode_bag(text: str | None) -> list[dict[str, str]]:
    out = []
    for m in parts(text or "", BAG):
        if m == "":
            raise Malformed("empty map before a later one")
        out.append(decode_map(m))
    return out


def malformed(fn, text) -> bool:
    try:
        fn(text)
        return False
    except Malformed:
        return True


def is_int(text: str) -> bool:
    if text == "":
        return True
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return False
    return -(2 ** 31) <= int(text.strip()) < 2 ** 31


def is_decimal(text: str) -> bool:
    return text == "" or re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*",
                                      text) is not None


def fields(line: str, n: int = 9) -> list[str]:
    f = line.split(FIELD)
    return (f + [""] * n)[:n]


def reason(line: str) -> str | None:
    f = fields(line)
    if not is_int(f[2]):
        return "bad_timespent"
    if not is_int(f[5]):
        return "bad_day_second"
    if not is_decimal(f[6]):
        return "bad_revenue"
    if malformed(decode_map, f[7]):
        return "bad_page_info"
    if malformed(decode_bag, f[8]):
        return "bad_page_links"
    return None
