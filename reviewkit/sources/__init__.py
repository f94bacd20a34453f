"""Readers for the input tables, the delimited exports, and the sinks."""

from reviewkit.sources.tables import (
    BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, LEXICON_SCHEMA, REVIEW_LANDING_SCHEMA,
    STOPWORD_SCHEMA, InputTables, decode_reviews, load_businesses, load_friendships,
    load_lexicon, load_stopwords, review_quarantine,
)

__all__ = [
    "BUSINESS_SCHEMA", "FRIENDSHIP_SCHEMA", "LEXICON_SCHEMA", "REVIEW_LANDING_SCHEMA",
    "STOPWORD_SCHEMA", "InputTables", "decode_reviews", "load_businesses",
    "load_friendships", "load_lexicon", "load_stopwords", "review_quarantine",
]
