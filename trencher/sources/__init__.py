"""Typed scans, snapshot writes and report exports."""
