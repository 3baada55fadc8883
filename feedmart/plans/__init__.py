"""Batch jobs grouped by domain. Each domain's ``queries`` module runs them on a snapshot folder."""
