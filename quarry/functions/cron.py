"""Five-field cron schedules (minute hour day-of-month month day-of-week).

Only the schedule text is expanded here, into small integer sets; the ticks themselves are
generated by Spark over a day spine (see :func:`quarry.operators.partitions.cron_ticks`).
"""

from __future__ import annotations

from dataclasses import dataclass

# Field bounds, in field order: minute, hour, day of month, month, day of week (0 and 7 = Sunday).
FIELD_BOUNDS = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 7)]
MONTH_NAMES = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
DAY_NAMES = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]


@dataclass(frozen=True)
class CronSpec:
    minutes: tuple[int, ...]
    hours: tuple[int, ...]
    days: tuple[int, ...]
    months: tuple[int, ...]
    weekdays: tuple[int, ...]      # 0 = Sunday ... 6 = Saturday
    days_restricted: bool
    weekdays_restricted: bool


def _value(token: str, index: int) -> int:
    t = token.upper()
    if index == 3 and t in MONTH_NAMES:
        return MONTH_NAMES.index(t) + 1
    if index == 4 and t in DAY_NAMES:
        return DAY_NAMES.index(t)
    return int(t)


def _field(text: str, index: int) -> set[int]:
    lo, hi = FIELD_BOUNDS[index]
    out: set[int] = set()
    for part in text.split(","):
        step = 1
        if "/" in part:
            part, step_text = part.split("/", 1)
            step = int(step_text)
            if step <= 0:
                raise ValueError(f"bad cron step in {text!r}")
        if part == "*":
            start, end = lo, hi
        elif "-" in part:
            a, b = part.split("-", 1)
            start, end = _value(a, index), _value(b, index)
        else:
            start = _value(part, index)
            end = hi if step != 1 else start
        if start < lo or end > hi or start > end:
            raise ValueError(f"cron field {text!r} out of range")
        out.update(range(start, end + 1, step))
    return out


def parse_cron(expr: str) -> CronSpec:
    fields = expr.split()
    if len(fields) != 5:
        raise ValueError(f"expected five cron fields, got {expr!r}")
    sets = [_field(f, i) for i, f in enumerate(fields)]
    weekdays = {d % 7 for d in sets[4]}
    return CronSpec(
        tuple(sorted(sets[0])), tuple(sorted(sets[1])), tuple(sorted(sets[2])), tuple(sorted(sets[3])),
        tuple(sorted(weekdays)), fields[2] != "*", fields[4] != "*",
    )
