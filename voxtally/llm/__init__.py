"""Text corpus preparation for language model training.

* Extraction: ``warc`` (web archives) and ``boilerplate`` (the main content of web pages).
* Scoring and filtering: ``quality_rules``, ``toxicity``, ``suffix_tree`` (language-model scores) and ``token_counts``.
* Deduplication and decontamination: ``jaccard_join``, ``substring_dedup`` and ``decontamination``.
* Dataset mixing: ``mixing``.

``queries`` applies each module to the tables in a data directory. Nothing else in the library imports this package.
"""
