"""Data sources and sinks: input tables, topics, the quote store, output tables and scratch space."""
