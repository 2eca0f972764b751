"""Readers and writers at the edges: tables, the export file, change messages,
the change log, the committed snapshot store and JSON publishing."""
