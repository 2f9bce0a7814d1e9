"""Segmentation, prediction and recommendation models."""
