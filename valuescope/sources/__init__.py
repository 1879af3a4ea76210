"""Readers for the raw inputs: ticker list, documents, prices, responses, folder listing."""
