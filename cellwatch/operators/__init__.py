"""Reusable DataFrame operators: score attachment, latest rows, series scans."""
