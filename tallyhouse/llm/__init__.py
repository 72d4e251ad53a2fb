"""Jobs that turn raw documents, pages and embeddings into training data for language models.

Nothing else in the library imports this subpackage. Operators resolve inputs by column name
(``doc_id``, ``text``, ``vec_id``, etc.) and ignore all other columns, regardless of name.
When an operator passes all columns through, its output columns overwrite any with the same name.
"""
