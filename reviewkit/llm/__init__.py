"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface;
``reviewkit.llm.queries`` applies them to whole tables of a data folder.
Nothing else in the library imports this subpackage.

* ``toxicity``       - recurrent toxicity classifier over overlapping windows
* ``html_text``      - main text of web pages by tag-path ratios
* ``jaccard_join``   - near-duplicate groups by the Jaccard similarity of shingle sets
* ``vector_graph``   - nearest neighbours by search graphs
* ``quality``        - document quality by random-indexing word vectors
* ``line_templates`` - removal of lines that recur across documents
* ``curriculum``     - mixing of sources to target weights over training
* ``token_files``    - token ids in columnar files
* ``language_id``    - language identification by subword embeddings
* ``winnowing``      - benchmark passages found by winnowed fingerprints
* ``phrases``        - words that belong together, counted by phrase indexes of text shards
* ``merkle``         - digests of rows, groups and the whole, with a proof for every row
* ``secret_scan``    - passwords, keys and random strings
"""
