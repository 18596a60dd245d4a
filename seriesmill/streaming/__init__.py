"""Structured Streaming jobs that update tables incrementally and never drop late data.

Duplicate or late records can arrive at any time, so no watermark could safely evict state. The jobs
keep state in their tables instead of a state store, and a batch updates only what it can affect.
Each batch is pre-aggregated before the shuffle, so heavily duplicated input does not cause skew.
"""
