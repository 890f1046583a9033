"""Restartable batch jobs that read inputs and publish results to an output directory."""
