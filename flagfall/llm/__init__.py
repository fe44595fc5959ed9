"""Text corpus preprocessing for language model training.

========================  ==================================================================
``language``              Identify languages with a byte-level recurrent network
``quality``               Filter with adaptive thresholds per language and source
``url_filter``            Filter URLs with rules and learned path templates
``personal_data``         Detect PII with patterns and weak supervision
``line_templates``        Remove boilerplate lines whose template recurs across documents
``near_duplicates``       Cluster near-duplicate documents by shingle set similarity
``passages``              Remove exact or edited copies of passages in earlier documents
``decontamination``       Detect documents that leak benchmark items, even when reordered
``packing``               Pack lexically related documents into training sequences
``token_store``           Write token ids with succinctly encoded document boundaries
========================  ==================================================================

``plans`` runs each operator on a directory of input tables. ``kernels`` contains the array routines that
their tasks apply to one bounded batch at a time. Nothing else in Flagfall imports this package.
"""
