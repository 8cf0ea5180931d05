"""Tip prediction: training, monitoring, and scoring with saved or remote models."""
