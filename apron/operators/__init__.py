"""Reusable DataFrame transformations.

``loading``, ``cleaning``, ``analysis`` and ``facts`` implement the pipeline layers. ``joins``,
``intervals``, ``sequences``, ``ranking`` and ``graphs`` are domain-independent operators that
handle data skew by keeping a hot key from being processed in a single task.
"""
