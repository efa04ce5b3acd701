"""End-to-end jobs, from input paths to stored results. No job overwrites the output of an earlier run."""
