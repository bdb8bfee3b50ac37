"""Analysis of parameter sweeps: timed runs of a cluster job over a grid of settings, and their logs."""
