"""Preparing text for language-model training: quality and toxicity scoring,
deduplication, decontamination, chat formatting, URL filtering, language-model
scoring and sequence packing, each as Spark jobs over whole tables."""
