"""The warehouse: two dimension tables and two fact tables, loaded in atomic batches."""
