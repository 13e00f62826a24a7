"""Preparing text corpora for language-model training: extraction, cleaning, de-duplication,
decontamination, mixing and sharding of documents, each as Spark jobs."""
