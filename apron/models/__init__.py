"""Predictive models for flights, sessions, gates and devices.

Models are trained on data before a cutoff date. The ``backtest`` functions evaluate predictions on
data from the cutoff onward; the ``predict`` functions apply a saved model to new rows.
"""
