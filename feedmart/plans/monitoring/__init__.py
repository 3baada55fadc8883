"""Operational monitoring reports for the feed and the load process."""
