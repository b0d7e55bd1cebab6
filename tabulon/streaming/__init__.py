"""Structured Streaming versions of the keyed aggregates: results stay current as input files arrive."""
