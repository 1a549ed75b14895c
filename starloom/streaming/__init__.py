"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data must be counted however late it arrives, so no job uses a watermark. State is kept in
the tables rather than in the state store, from which it could never be evicted.
"""
