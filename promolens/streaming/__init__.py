"""Incremental maintenance of the daily fact table and the offer catalog.

Raw rows (or export files) arrive over time.  The maintained state keeps
what can be merged exactly: unrounded decimal sums per offer and day, and
per attribute the earliest non-null value tagged with its export order.
Rounding and attribute selection happen when the fact table is produced from
the state, so any batching of the input gives the same final table.
"""
