"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame with a ``text`` column (or an ``embedding`` column for hard negative
mining). There are two kinds.

*Scorers* score each row against a model of the corpus and add columns, overwriting any with the
same name. They preserve nulls and duplicate rows.

*Corpus operators* compare documents with each other, so they also require an integer ``doc_id``.
They drop rows with a null ID and treat rows that share an ID as a single document; see
``documents.deduplicate_by_id``. They read only the columns they reference.

All operators treat null text as an empty string and return an empty result for empty input.
"""

from tallyloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)
