"""Preparation of text corpora for language-model training: quality rules,
deduplication, decontamination, language identification, personal data, web
text, chat formatting, token counts and packing."""
