"""Text corpus preprocessing for language model training.

Documents have the columns ``doc_id`` and ``text``. Web pages have ``page_id``, ``url`` and
``html``. Nothing else in the library depends on this package.
"""
