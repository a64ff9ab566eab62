"""Streaming jobs that maintain tables from change data capture (CDC) events arriving in any order.

The jobs do not use event-time watermarks, which would drop late-arriving changes that the warehouse
must retain. State is kept in tables rather than a state store, so it can grow with the data.
Every micro-batch is idempotent and can be retried after a restart.
"""
