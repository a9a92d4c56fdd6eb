"""A control chart that adds up small but lasting rises, in exact arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

BASE_WEEKS = 52
#: In standard deviations: half of what counts as a rise in one week, and the sum that raises an alert.
SLACK_HALVES, LIMIT = 1, 5


def _exceeds(a: int, b: int, square: int) -> bool:
    """Whether a > b * sqrt(square), for b >= 0."""
    return a > 0 and a * a > b * b * square


def alerts(counts: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, float]]:
    """(week, count, expected) of each alert in the ``counts`` (week number, count) of weeks with any, in order.

    The first 52 weeks give mean m and standard deviation s. From then on a score
    starts at 0 and becomes max(0, score + count - m - s / 2) each week. Above 5 s it
    is an alert, and a new chart starts with the next week.

    With 52 m = total and 52 s = sqrt(square), the score after n weeks above 0 is
    (52 * sum - n * total - n / 2 * sqrt(square)) / 52, which whole numbers can compare.
    """
    known = dict(counts)
    if not known:
        return
    week, end = min(known), max(known)
    while week + BASE_WEEKS <= end:
        base = [known.get(w, 0) for w in range(week, week + BASE_WEEKS)]
        total = sum(base)
        square = BASE_WEEKS * sum(x * x for x in base) - total * total
        week += BASE_WEEKS
        above = n = 0
        while week <= end:
            above, n = above + BASE_WEEKS * known.get(week, 0) - total, n + SLACK_HALVES
            week += 1
            if not _exceeds(2 * above, n, square):
                above = n = 0
            elif _exceeds(2 * above, n + 2 * LIMIT, square):
                yield week - 1, known.get(week - 1, 0), total / BASE_WEEKS
                break
