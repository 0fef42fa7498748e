"""Readers and writers for input tables, merchant CSV exports, report files, stored tables and scratch storage."""
