"""Spark jobs that turn messy epidemic count feeds into validated warehouse tables."""
