"""Readers and writers: input tables, the message transport, the storage zones and the catalog."""
