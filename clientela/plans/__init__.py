"""Batch jobs that move customer data from raw files to Bronze, and from Bronze to Silver."""
