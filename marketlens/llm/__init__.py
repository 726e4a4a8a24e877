"""Preparation of text corpora for training language models: language
identification, removal of exact, near and partial copies, decontamination,
mixing, license and toxicity scans, page extraction and model scoring."""
