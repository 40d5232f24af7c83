"""Structured Streaming jobs: order exports merged as they arrive, daily order
counts with a lateness limit, and incremental processing of completed snapshots."""
