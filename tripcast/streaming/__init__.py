"""Structured Streaming jobs: quotes answered as requests arrive, and new
monthly files curated as their storage events arrive."""
