"""Detect and redact personal data (PII) and secrets.

Matches of four strict patterns are always accepted. High-recall generators also propose overlapping
spans, boosted trees score each by format and context, and calibrated thresholds select those to add.
"""

from apron.llm.pii.detector import Detector, find_personal_data, fit_detector, redact
from apron.llm.pii.examples import planted_examples
from apron.llm.pii.patterns import BASE_KINDS, KINDS

__all__ = [
    "BASE_KINDS",
    "KINDS",
    "Detector",
    "find_personal_data",
    "fit_detector",
    "planted_examples",
    "redact",
]
