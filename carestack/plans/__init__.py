"""Composed jobs: entry points over a folder of source tables and the
warehouse jobs that write layers."""
