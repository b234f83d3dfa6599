"""Preparation of training text for language models: formatting, scanning,
de-duplication, decontamination and tokenisation as Spark jobs."""
