"""Predictive models trained on historical orders, payments and links.

Per-shop, per-agent and per-centre parameters are stored as tables and joined in, so no model has
to fit on a single machine.
"""
