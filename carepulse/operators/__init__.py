"""Reusable DataFrame operators: latest row per key, positions within a group,
declarative data checks, incremental upsert, size-checked broadcast, salted
lookups for hot keys, one-pass checkpoints and concurrent independent jobs."""
