"""Structured Streaming jobs that incrementally update tables as files arrive.

No stream uses a watermark: arbitrarily late data must still be processed, so the state store keeps
one entry per key indefinitely. Every job resumes from its checkpoint on restart.
"""
