"""The warehouse built from the generic operators.

``silver`` cleanses the six feeds, ``gold`` builds the star schema, ``reports``
and ``explore`` answer the business questions, ``checks`` holds the quality
checks and audits, ``warehouse`` runs the layer loads, ``merge`` upserts a new
customer extract, ``jobs`` exposes one ``(spark, source_dir)`` function per
query, and ``reference_sql`` with ``sql/`` states the expected results in SQL
for the tests.
"""
