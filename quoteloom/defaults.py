"""Default ticker and series id for queries."""

BENCHMARK_TICKER = "^ZEVQA"
POLICY_RATE_SERIES = "ANCHORATE"
