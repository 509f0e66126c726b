"""Structured Streaming jobs over landing order rows and CSV drops.

The order stream is processed in two layers. The clean layer keeps exactly the
first arrival of every order (a state-store aggregation on the lowest arrival
sequence, within and across micro-batches) and appends each new order once to
a clean table. Roll-ups then read the clean table as a file stream
and keep their running totals in Spark's checkpointed state store, writing
changed keys to versioned keyed tables. Every sink is idempotent per micro-batch,
so a query that stops at any point resumes from its checkpoint without losing or
double counting rows.
"""
