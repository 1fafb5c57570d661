"""Pagetide: referral traffic reports and impact studies for wiki articles."""

__version__ = "0.1.0"
