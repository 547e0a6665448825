"""DataFrame -> DataFrame steps: staging, deduplication, history, ticks, payloads, expiries."""
