"""Usage totals add up at every level, and distinct queries are estimated within bounds."""

from collections import defaultdict

from compare import duck
from termweave.plans import usage


def test_usage_totals_against_exact_counts(spark, sf001):
    requests, queries = defaultdict(int), defaultdict(set)
    for caller, at, query in duck(sf001).sql("SELECT DISTINCT ON (request_id) user_token, issued_at, query FROM search_log").fetchall():
        at = at.replace(tzinfo=None)
        hour = at.replace(minute=0, second=0, microsecond=0)
        for key in (("hour", hour, None), ("day", hour.replace(hour=0), None), ("caller", None, caller), ("total", None, None)):
            requests[key] += 1
            queries[key] |= {query} - {None}
    found = {(r.level, r.period_start, r.user_token): r for r in usage.search_usage_totals_job(spark, sf001).collect()}
    assert {key: r.requests for key, r in found.items()} == requests
    assert all(abs(r.queries_estimate - len(queries[key])) <= 0.05 * len(queries[key]) + 1 for key, r in found.items())
