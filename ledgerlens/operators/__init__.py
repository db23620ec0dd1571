"""Relational building blocks composed by the jobs in ``ledgerlens.plans``."""
