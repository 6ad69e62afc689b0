"""Structured Streaming jobs over incoming order rows, fulfillment rows and order changes.

Results are independent of arrival order, micro-batch boundaries and restarts. Duplicates and corrections can arrive
arbitrarily late, so jobs cannot use watermarks and must retain state for every line or change indefinitely.

Spark's stateful operators fix the number of state partitions on the first run and use neither adaptive execution nor
map-side deduplication, so one hot line or change would stall a task. Instead, each job keeps its state in tables that
are sorted by key and published atomically with its result. Each micro-batch runs a batch plan against only the stored
rows in its key ranges and adds the missing rows. Replays are idempotent because they find no new rows.
"""
