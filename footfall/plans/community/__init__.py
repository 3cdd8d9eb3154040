"""Conversation, network and topic analyses.

All analyses expect the latest version of each comment, with one row per id. If the input may
contain duplicate ids, deduplicate it with `comments.dataset.get_latest_versions` first.
"""
