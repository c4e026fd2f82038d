"""Spark analytics for bank statement exports: ingestion, categorisation and monthly reports."""
