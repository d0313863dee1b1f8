"""Shared stages of the set-similarity operators.

``sets`` converts texts to signatures with a few blocking keys each, ``candidates`` scans each key's posting list
for candidate pairs, ``verification`` compares their texts, ``crowds`` detects hot keys, and ``join`` runs these
stages in order. The operators differ in how they choose keys and how they use the matched pairs.
"""
