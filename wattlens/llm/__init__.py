"""Preparing text for training language models: archives, extraction, filters, near
copies, decontamination, mixing, token counts and token files, each as a Spark job."""
