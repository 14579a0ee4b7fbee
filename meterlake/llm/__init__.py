"""Preparing text and vectors for training language models: duplicate removal,
language identification, search, decontamination, token counts, packing,
language-model scores and secret scans, each as a distributed Spark job."""
