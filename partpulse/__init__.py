"""Catalogue alerts, sales rankings and contact-centre reports for a parts retailer, on Spark."""

from partpulse.session import build_session
from partpulse.settings import Settings

__all__ = ["Settings", "build_session"]
