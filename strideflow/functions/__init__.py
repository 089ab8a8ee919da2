"""Column expressions shared by the jobs: codecs, time parsing and text rules."""
