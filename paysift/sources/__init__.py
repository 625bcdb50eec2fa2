"""Readers and writers: the stored table, the topic (batch and stream), run
records, saved anchors, and the window exports and reports."""
