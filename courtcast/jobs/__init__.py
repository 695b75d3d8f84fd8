"""Job entry points that read tables from an input directory and write results. All jobs are safe to rerun."""
