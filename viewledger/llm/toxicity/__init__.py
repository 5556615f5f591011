"""Toxic span tagging with a conditional random field (CRF), and span-based document scoring.

`scoring` provides the two Spark steps: train on a bounded sample, then score every document.
`model` defines the model they fit and apply, and `chain` implements its forward-backward pass.
"""
