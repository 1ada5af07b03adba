"""Detection and redaction of personally identifiable information (PII).

Strict patterns (``patterns``) find unambiguous matches. High-recall generators (``candidates``) propose many more
spans, boosted trees (``boosting``) score them on format and context, and calibrated thresholds select the final
detections (``detector``). If no annotated texts are available, ``examples`` generates them from the corpus.
"""
