"""kiln: feature engineering, validation and scoring jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   - reading raw tables, typed ingest with quarantine, score files and text corpora.
* ``functions`` - column-expression builders (time parsing, text normalisation, list literals, vectors).
* ``operators`` - reusable DataFrame -> DataFrame operators (aggregates, windows, encoders, folds,
  metrics, spans, TF-IDF, word vectors, models).
* ``plans``     - the end-to-end jobs of the four domains (account risk, customer behaviour,
  paper membership, clinical-note spans), each a function of ``(spark, data_dir)``.
* ``streaming`` - incrementally maintained tables built with Structured Streaming.
"""
