"""Command-line interface for running jobs against a persistent warehouse."""
