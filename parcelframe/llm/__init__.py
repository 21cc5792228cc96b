"""Preparation of a text corpus for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any further
columns): tokenised storage, toxicity and quality scoring, removal of repeated text, exact and
near duplicates, language-model scores, benchmark decontamination, token counts and packing.
:mod:`parcelframe.llm.queries` applies them to the tables of a folder.
"""
