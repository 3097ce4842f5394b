"""Text-corpus jobs: quality, language, extraction, deduplication, decontamination, tokenising.

Every module holds one operator with a general interface and, at its end, the job that applies it
to a folder of tables. Nothing outside this subpackage imports it.
"""
