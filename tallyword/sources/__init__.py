"""Input readers and persistence of outputs and intermediate results on shared storage."""
