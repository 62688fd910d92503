"""Pricing and review models: claim frequency and severity, lapses, rating factors and payment anomalies."""
