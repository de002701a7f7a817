"""Rookery loads online chess histories with Spark and relates results to time of day, sleep and health."""

from rookery.history import GameHistory
from rookery.session import build_session
from rookery.sources.store import GameStore
from rookery.workflows.ingest import ingest

__all__ = ["GameHistory", "GameStore", "build_session", "ingest"]
