"""Prepare text for language model training: extract, filter, deduplicate, tokenize and pack."""

from ferryline.session import register_pickle_by_value

register_pickle_by_value(__name__)
