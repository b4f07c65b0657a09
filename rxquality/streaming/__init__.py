"""Structured Streaming versions of the continuous jobs (claims, search terms,
audit monitoring, audit logging)."""
