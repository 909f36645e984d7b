"""Structured Streaming jobs that update warehouse tables as files arrive.

Rows can arrive arbitrarily late, so in general no watermark can bound executor state. State is
stored in warehouse tables instead, and every micro-batch is merged idempotently: results do not
depend on batch boundaries, arrival order, duplicates or batch replays after a restart.
"""
