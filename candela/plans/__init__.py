"""Stateful plans: stored tables, merges, the batch ETL run, incremental
maintenance and restatement reports."""
