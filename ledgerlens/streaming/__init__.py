"""Structured Streaming versions of the landing and raw-row jobs.

Each job reads its table as a file stream, keeps its progress and state in a
checkpoint folder, and writes to a sink that readers can query at any time.
All run with ``trigger(availableNow=True)`` by default: each start processes
everything that has arrived and stops, and a restart on the same checkpoint
continues exactly where the last committed micro-batch ended.
"""
