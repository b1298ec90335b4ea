"""Readers and writers for tables, workbooks, reports and predictions."""
