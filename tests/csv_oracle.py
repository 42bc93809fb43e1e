"""An independent, character-by-character CSV record checker used as the tests' oracle."""

from __future__ import annotations

import datetime as dt
import re

LIMITS = {"gender": 1, "zip_code": 25, "title": 255, "release_year": 4, "tags": 4000}
KINDS = {
    "ratings.csv": ["int:id", "int:user_id", "int:movie_id", "int:rating", "time:rated_at"],
    "tags.csv": ["int:id", "int:user_id", "int:movie_id", "text:tags", "time:created_at"],
    "users.csv": ["int:id", "int:age", "text:gender", "int:occupation_id", "text:zip_code"],
    "movies.csv": ["int:id", "text:title", "text:release_year"],
}


def split_record(line: str):
    """Fields as (value, quoted) pairs, or None when quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append(("".join(buf), True))
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append((line[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


def parse_int(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError
    value = int(text)
    if not -(2**63) <= value < 2**63:
        raise ValueError
    return value


def parse_time(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", text)
    if not m:
        raise ValueError
    y, mo, d, h, mi, s, frac = m.groups()
    micro = int((frac or "0").ljust(6, "0"))
    return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)


def check(file_name: str, line: str):
    """(typed values, None) for an accepted record, or (None, reason)."""
    fields = split_record(line)
    if fields is None:
        return None, "quoting"
    kinds = KINDS[file_name]
    if len(fields) != len(kinds):
        return None, "count"
    out = []
    for (value, quoted), kind in zip(fields, kinds):
        k, name = kind.split(":")
        empty = value == ""
        if k == "text":
            v = value if (quoted or not empty) else None
            if v is not None and len(v) > LIMITS[name]:
                return None, "length"
            out.append(v)
            continue
        if empty:
            out.append(None)
            continue
        try:
            out.append(parse_int(value) if k == "int" else parse_time(value))
        except ValueError:
            return None, k
    return tuple(out), None


def is_record(line_no: int, line: str) -> bool:
    return line_no != 1 and line.strip() != "" and not re.fullmatch(r"\s*", line)
