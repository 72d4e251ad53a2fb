"""Ingestion of both feeds from overlapping CSV files, where later files revise earlier ones."""
