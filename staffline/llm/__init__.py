"""Preparing training corpora: personal data, duplicates, quality, toxicity,
language-model scores, benchmark leaks and source mixing, as Spark jobs.

Every operator takes a DataFrame of documents and the names of its id and text
columns. ``queries`` holds the runnable jobs over the ``documents``, ``pages``,
``benchmark`` and ``labels`` tables of a data folder.
"""
