"""End-to-end jobs that read input files and write results, and their command-line interface."""
