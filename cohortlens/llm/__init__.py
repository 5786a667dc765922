"""Preparing text corpora for language-model training: filtering, removing repeats and
benchmark leaks, counting tokens, packing, sharding and archiving.

Each module holds one operator with a general interface; ``queries`` applies them to the
tables ``documents``, ``labels``, ``benchmark`` and ``pages`` of a folder.
"""
