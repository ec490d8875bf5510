"""Publish the log to downstream consumers as profiles, a star schema, and replayable messages."""
