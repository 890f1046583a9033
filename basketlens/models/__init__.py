"""Recommendation models: content-based, SVD, their hybrids, and alternative learned models."""
