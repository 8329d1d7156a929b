"""Operators that prepare text corpora for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and long texts are never truncated;
- every input row gets a result, including duplicate rows and rows with duplicate or null ids;
- extra columns are ignored regardless of their names, and filters pass them through unchanged;
- an empty input produces an empty result with the usual schema.
"""

from finpanel.workers import register_pickle_by_value

register_pickle_by_value(__name__)
