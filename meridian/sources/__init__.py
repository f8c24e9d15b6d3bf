"""Readers and writers: CSV, workbook and ZIP inputs, CSV exports and published table sets."""
